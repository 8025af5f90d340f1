"""Binary I/O for web archive files. Reads and writes go through Spark, so any file system it supports works."""

import gzip
import io
import math
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelpulse.llm.workers import ship_package
from reelpulse.sources import files

FILE_BYTES = 64 << 20

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 10_000
_READ_BYTES = 16 << 20


class DamagedArchiveError(ValueError):
    """An archive file is corrupt and the rest of it cannot be read."""


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under a directory or glob as ``path`` and ``content``. Each file is one value, so at most 2 GB."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )


def parse_files(
    archives_df: DataFrame,
    parser: Callable[[BinaryIO], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Parse each plain or gzipped file into records with ``parser``, adding ``path`` and ``problem`` columns.

    Files are decompressed as a stream. Parsing of a corrupt file ends with one error row that has ``problem`` set.
    """
    schema = StructType.fromDDL(f"path STRING, {schema_ddl}, problem STRING")
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _iter_records(content.as_py() or b"", parser):
                    rows.append(record | {"path": path})
                    buffered_bytes += len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    ship_package(archives_df.sparkSession)
    return archives_df.select("path", "content").mapInArrow(parse_partition, schema)


def read_exact(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes. Memory is allocated in chunks because a header's declared length is untrusted."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise DamagedArchiveError("the file ends before the declared length")
    return b"".join(chunks)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (including the blank line) and payload. Other blocks get an empty head."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    stream = io.BytesIO(block)
    while stream.readline().strip(b"\r\n"):
        pass
    return block[: stream.tell()], block[stream.tell() :]


def write_gzip_members(
    df: DataFrame,
    record: Column,
    output_dir: str,
    suffix: str,
    target_file_bytes: int = FILE_BYTES,
    compression_level: int = 1,
) -> None:
    """Write each ``record`` as a separate gzip member under ``output_dir``, which must not already exist.

    Each task rolls over to a new file after about ``target_file_bytes``, so a partition of any size can be read back.
    Members are written through Spark's text sink, whose commit protocol discards output from failed tasks. The sink
    limits files by row count, not bytes, so members are batched into size-bounded chunks; only a record larger than a
    chunk can push a file over the target. The sink appends a separator to every row, so each chunk's trailing NUL byte
    is stripped and then restored as the line separator.
    """
    chunks_per_file = math.ceil(target_file_bytes / _BATCH_BYTES)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (
            zlib.compress(value.as_buffer(), compression_level, wbits=31)
            for batch in batches
            for value in batch[0]
        )
        for chunk in _batch_members(members, target_file_bytes // chunks_per_file):
            padded = (
                chunk if chunk.endswith(b"\0") else chunk + zlib.compress(b"", wbits=31)
            )
            yield pa.record_batch({"run": [padded[:-1]]})

    spark = df.sparkSession
    ship_package(spark)
    chunks_df = (
        df.select(record.alias("record"))
        .mapInArrow(compress_partition, "run BINARY")
        .selectExpr("string(run)")
    )
    chunks_df.write.option("maxRecordsPerFile", chunks_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    for name in files.children(spark, output_dir):
        if name.startswith("part-"):
            files.rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{suffix}",
            )


def _batch_members(members: Iterator[bytes], max_bytes: int) -> Iterator[bytes]:
    """Concatenate consecutive gzip members into chunks of up to ``max_bytes``; an oversized one gets its own chunk."""
    chunk = bytearray()
    for member in members:
        if chunk and len(chunk) + len(member) > max_bytes:
            yield bytes(chunk)
            chunk.clear()
        chunk += member
    if chunk:
        yield bytes(chunk)


def _iter_records(
    content: bytes, parser: Callable[[BinaryIO], Iterator[dict]]
) -> Iterator[dict]:
    stream = io.BytesIO(content)
    try:
        yield from parser(
            gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream
        )
    except DamagedArchiveError as error:
        yield {"problem": str(error)}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"problem": "the compressed data is damaged"}
