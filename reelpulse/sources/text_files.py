"""Batch reads, streaming reads and writes of small text files as DataFrames of ``path`` and ``text``.

Paths are relative to the folder. Names starting with a dot or an underscore are ignored, so a file can be written
under such a name and renamed once complete. Spark's scans skip zero-byte files, but empty files are meaningful
here. They are recovered from Spark's file listing and have null ``text`` and ``modified_at``.

``*.gz`` files are decompressed here rather than by Spark's text source, where one corrupt file fails the whole scan
and would block a stream at the same batch after every restart. I/O errors still fail the task.
"""

import json
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.sources import files

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
)
_CONTENT_COLUMNS = (
    "_metadata.file_path AS path",
    "_metadata.file_modification_time AS modified_at",
    "content",
)


def read_text_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return one row per file under ``folder`` whose name matches the glob ``pattern``.

    Truncated gzip files yield whatever text is recoverable, and invalid gzip data is passed through unchanged.
    Invalid UTF-8 bytes become U+FFFD. Filtering on ``path`` avoids opening the other files.
    """
    scan_df = (
        spark.read.format("binaryFile")
        .options(**_build_read_options(pattern))
        .load(folder)
    )
    contents_df = _relativize_paths(scan_df.selectExpr(*_CONTENT_COLUMNS), folder)
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(files.list_input_files(scan_df), pa.string())})
    )
    return _decode_contents(contents_df, _relativize_paths(paths_df, folder))


def read_file_stream(
    spark: SparkSession, folder: str, pattern: str, options: Mapping[str, object]
) -> DataFrame:
    """Stream the files landing in ``folder`` as bytes, regardless of age. Decode with :func:`decode_file_batch`."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    scan_df = reader.options(
        **_build_read_options(pattern), maxFileAge="36500d", **options
    ).load(folder)
    return _relativize_paths(scan_df.selectExpr(*_CONTENT_COLUMNS), folder)


def decode_file_batch(
    batch_df: DataFrame, batch_id: int, folder: str, checkpoint: str
) -> DataFrame:
    """Decode a :func:`read_file_stream` batch like :func:`read_text_files`, finding empty files in the checkpoint."""
    spark = batch_df.sparkSession

    def read_log_offset(batch_number: int) -> int:
        offsets = files.read_bytes(spark, f"{checkpoint}/offsets/{batch_number}")
        return json.loads(offsets.splitlines()[-1])["logOffset"]

    start = read_log_offset(batch_id - 1) + 1 if batch_id else 0
    entries = (
        f"{checkpoint}/sources/0/{offset}"
        for offset in range(start, read_log_offset(batch_id) + 1)
    )
    logs = [
        entry if files.exists(spark, entry) else f"{entry}.compact" for entry in entries
    ]
    paths_df = (
        spark.read.schema("path STRING, batchId LONG")
        .json(logs)
        .filter(f"batchId >= {start}")
        .select("path")
    )
    return _decode_contents(batch_df, _relativize_paths(paths_df.distinct(), folder))


def write_text_files(df: DataFrame, folder: str) -> int:
    """Write each row's ``text`` to its ``path`` as UTF-8 (empty if null) and return the number of files changed.

    Executors write through Arrow's file systems (local or mounted, HDFS, S3, GCS and Azure), because Spark's writers
    choose their own file names and append a newline to every row. Each file is written atomically and skipped if its
    content already matches, so task retries are idempotent.
    """
    folder_uri = re.sub(
        "^s3[an]:", "s3:", files.to_absolute_uri(df.sparkSession, folder)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)

        def write_if_changed(path: str, content: bytes) -> bool:
            if fs.get_file_info(path).size == len(content):
                with fs.open_input_file(path) as existing_file:
                    if existing_file.read() == content:
                        return False
            parent = path.rpartition("/")[0]
            fs.create_dir(parent)
            with fs.open_output_stream(
                temp_path := f"{parent}/.{uuid.uuid4().hex}"
            ) as file:
                file.write(content)
            fs.move(temp_path, path)
            return True

        for batch in batches:
            changed = sum(
                write_if_changed(f"{root}/{path.as_py()}", content.as_py())
                for path, content in zip(*batch.columns)
            )
            yield pa.record_batch({"changed": [changed]})

    files.make_folder(df.sparkSession, folder)
    counts_df = df.selectExpr(
        "path", "binary(coalesce(text, '')) AS content"
    ).mapInArrow(write_partition, "changed LONG")
    return counts_df.agg(F.expr("coalesce(sum(changed), 0)")).first()[0]


def _build_read_options(pattern: str) -> dict[str, object]:
    return {"recursiveFileLookup": True, "pathGlobFilter": pattern}


def _decode_contents(contents_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Return the text of every file in ``paths_df``. Only gzipped files are sent to Python workers."""
    is_gzip = F.col("path").endswith(".gz")
    decompressed_df = contents_df.filter(~is_gzip).union(
        contents_df.filter(is_gzip).withColumn("content", _gunzip("content"))
    )
    text_df = decompressed_df.selectExpr(
        "path", "modified_at", "nullif(make_valid_utf8(string(content)), '') AS text"
    )
    return text_df.unionByName(
        paths_df.join(contents_df, "path", "anti"), allowMissingColumns=True
    )


def _gunzip(column: str) -> Column:
    """Decompress and concatenate gzip members, even if truncated. Bytes from a corrupt member onward are kept as is."""

    def decompress(remaining: bytes) -> bytes:
        members = []
        while remaining:
            decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
            try:
                members.append(decompressor.decompress(remaining))
            except zlib.error:
                break
            remaining = decompressor.unused_data.lstrip(b"\0")
        return b"".join([*members, remaining])

    def decompress_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [decompress(content.as_py()) for content in contents], pa.binary()
        )

    return F.arrow_udf(decompress_batch, "BINARY")(column)


def _relativize_paths(df: DataFrame, folder: str) -> DataFrame:
    """Convert ``path`` from a percent-encoded URI to a path relative to ``folder``."""
    depth = (
        urlsplit(files.to_absolute_uri(df.sparkSession, folder))
        .path.rstrip("/")
        .count("/")
    )
    relative_path = F.regexp_replace(
        "path", rf"\A[^:]+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/", ""
    )
    return df.withColumn(
        "path", F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    )
