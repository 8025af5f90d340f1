"""DataFrame helpers shared across operators."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HASH_RANGE = 2**53
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``, selecting the given columns (all by default)."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns or "*")


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into top-level columns, overwriting columns with the same name and preserving the rest."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def join_lookup(df: DataFrame, table: DataFrame, **keys: Column) -> DataFrame:
    """Left join the lookup ``table`` (one row per key) and add its non-key columns, overwriting same-named columns.

    ``keys`` maps each join key in ``table`` to an expression on ``df``. Null keys match each other, and unmatched
    rows get nulls. The join is null-safe so that adaptive query execution can always split a skewed key.
    """
    key_aliases = {name: temp_column_name() for name in keys}
    value_cols = [name for name in table.columns if name not in keys]
    join_conditions = [
        value.eqNullSafe(F.col(key_aliases[name])) for name, value in keys.items()
    ]
    return (
        df.drop(*value_cols)
        .join(table.withColumnsRenamed(key_aliases), join_conditions, "left")
        .drop(*key_aliases.values())
    )


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Deterministically sample about ``size`` rows by ``key``, never more. Return all rows if there are fewer."""
    sample_score = deterministic_uniform(seed, key)
    candidates_df = df.filter(sample_score * df.count() < 1.2 * size)
    return candidates_df.orderBy(sample_score, *df.columns).limit(size)


def text_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each query ends. Use for steps that materialize their results."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None):
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
