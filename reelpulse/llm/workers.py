"""Helpers for running Arrow and NumPy code in the executors' Python workers."""

import io
import itertools
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.sources import files
from reelpulse.sources.workspace import resolve_output_folder

# Spark batches are split into slices of about this many bytes to limit the size of intermediate arrays.
SLICE_SIZE = 1 << 20

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = "reelpulse-modules.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors via the shared folder, unless it is already deployed as an archive."""
    context = spark.sparkContext
    with _ship_lock:
        if not _PACKAGE.is_dir() or any(
            name.endswith(_ARCHIVE) for name in context.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        path = f"{resolve_output_folder(spark)}/{_ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)


def apply_arrow_udf(
    df: DataFrame, function: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``function`` as an Arrow UDF to ``columns`` of ``df`` and return the result column.

    Batches are sliced by the byte size of the first column; an oversized value ends its slice. The UDF is marked
    non-deterministic only to prevent Spark from evaluating it twice when the result is filtered.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arrays[0]):
                yield function(*(array[row_slice] for array in arrays))

    ship_package(df.sparkSession)
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(*columns)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and its value offsets, including the final end offset."""
    _, offset_buffer, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offset_buffer, offset_dtype)[
        values.offset : values.offset + len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of whole numbers between each two consecutive ``bounds``, which span all of them; 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    nonempty = offsets[:-1] < offsets[1:]
    sums[nonempty] = np.add.reduceat(values, offsets[:-1][nonempty], dtype=np.int64)
    return sums


def build_struct_array(**fields) -> pa.StructArray:
    """Build a struct array with the given arrays as fields."""
    arrays = [
        values if isinstance(values, pa.Array) else pa.array(values)
        for values in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive row slices of a binary array, each about :data:`SLICE_SIZE` bytes."""
    starts = sizes_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(starts // SLICE_SIZE)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *split_indices.tolist(), len(values)])
    )
