"""Corpus preparation pipeline: quality filtering, line and near deduplication, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All but the last return the
``documents`` schema and drop extra columns. Null texts fail the quality rules, nulls in other columns pass through,
and later stages treat a null text as having no words. Ties between duplicates go to the lowest id, identical rows
are kept or dropped together, long texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse import cli
from reelpulse.llm import mixing, near_duplicates, repeated_lines, repetition, tokens
from reelpulse.llm.frames import read, text_bytes
from reelpulse.sources import files
from reelpulse.sources.workspace import resolve_output_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or too repetitive."""
    return (
        repetition.evaluate_repetition(docs.select(COLUMNS))
        .filter("kept")
        .select(COLUMNS)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and drop documents reduced to a fragment."""
    deduplicated_df = repeated_lines.delete_repeats_and_drop_fragments(
        docs.select(COLUMNS)
    )
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long")).select(
        COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the corpus to half its word count, downweighting dominant sources, languages and topics."""
    return mixing.resample_documents(
        mixing.with_mixing_features(docs.select(COLUMNS))
    ).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token ids and flag whether they decode back to the original."""
    decoded_df = tokens.round_trip(docs.select(COLUMNS))
    is_lossless = (F.col("decoded") == text_bytes("text")).alias("round_trip")
    return decoded_df.select(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids", is_lossless
    )


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet for the next stage.

    Tables are written to ``output_dir``, which defaults to a new subdirectory of the shared directory. Pass the
    output directory of an interrupted run to resume after its last completed stage.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        table_path = f"{output_root}/{name}.parquet"
        if not files.exists(spark, table_path):
            with files.temporary_folder(spark, output_root) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/rows")
                files.rename(spark, f"{staging_dir}/rows", table_path)
        docs = spark.read.parquet(table_path)
    return docs


if __name__ == "__main__":
    raise SystemExit(cli.main(jobs={"run": run}))
