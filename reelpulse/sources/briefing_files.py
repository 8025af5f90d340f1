"""Read and write briefings as plain-text ``<document_id>.txt`` files that can be reviewed, edited or created by hand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions.text import strip
from reelpulse.sources import files
from reelpulse.sources.schemas import INPUT_SCHEMAS
from reelpulse.sources.text_files import read_text_files, write_text_files


def write_briefing_files(briefings: DataFrame, folder: str) -> int:
    """Write each ``text`` to ``<report_date>/<document_id>.txt`` and return the number of files changed.

    Expects at most one row per ``document_id``. Other files are left untouched.
    """
    file_contents = briefings.selectExpr(
        "concat(report_date, '/', document_id, '.txt') AS path", "text"
    )
    return write_text_files(file_contents, folder)


def read_briefing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``folder`` into the ``briefings`` schema. Return an empty DataFrame if it does not exist.

    Line endings are converted to LF and surrounding whitespace is stripped. ``written_at`` is the file's modification
    time, or the epoch for an empty file so that it sorts as oldest. Files not named ``<document_id>.txt`` are ignored.
    """
    if not files.exists(spark, folder):
        return spark.read.schema(INPUT_SCHEMAS["briefings"]).parquet()
    briefings = read_text_files(spark, folder, "*.txt").select(
        F.expr("xxhash64(path) AS briefing_id"),
        F.expr(
            r"try_cast(regexp_extract(path, r'(?<![^/])(-?[0-9]+)\.txt\z') AS BIGINT) AS document_id"
        ),
        F.expr("coalesce(modified_at, timestamp_seconds(0)) AS written_at"),
        strip(F.expr(r"regexp_replace(coalesce(text, ''), '\r\n?', '\n')")).alias(
            "text"
        ),
    )
    return briefings.filter("document_id IS NOT NULL")
