"""Storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

from reelpulse.errors import ConfigurationError
from reelpulse.functions.expressions import exprs
from reelpulse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="reelpulse-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating their lineage.

    A checkpoint inherits its plan's size estimate, and a join's estimate is the product of its inputs' estimates. A
    loop that joins its state to data derived from that state must use :func:`staged` on one side to get a measured
    size. Otherwise the estimate's digit count multiplies with each iteration, until planning dominates the runtime.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Return a checkpoint of ``rows`` and the values of named SQL aggregates computed in the same pass."""
    observation = Observation()
    return checkpoint(rows.observe(observation, *exprs(*metric_exprs))), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across query branches, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(
    rows: DataFrame,
    compression: str | None = None,
    dictionary: bool = True,
    statistics: bool = True,
) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table for reuse across query branches, and delete it on exit.

    Unlike a cache, the table needs no memory, survives executor loss, and lets each branch read only its own columns.
    Disabling ``dictionary`` encoding speeds up writes of high-cardinality columns. Disabling ``statistics`` also
    speeds up writes; they only enable data skipping when the rows are sorted.
    """
    spark = rows.sparkSession
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        writer = (
            rows.write
            if dictionary
            else rows.write.option("parquet.enable.dictionary", False)
        )
        if not statistics:
            writer.option("parquet.column.statistics.enabled", False).option(
                "parquet.size.statistics.enabled", False
            )
        writer.parquet(f"{folder}/rows", compression=compression)
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")
