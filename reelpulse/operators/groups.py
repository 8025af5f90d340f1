"""Multi-step aggregation of many small groups with a single shuffle.

Partial aggregation and early limits barely reduce a shuffle when a task holds only a row or two per group. Each small
group is therefore stored in a single table bucket, where Spark can group, rank and join it without another shuffle.
Large groups would cause skew, so they are salted and shuffled as usual, which partial aggregation makes cheap.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.operators.joins import BUCKET_KEY, union_by_name
from reelpulse.session import clone_session
from reelpulse.sources import files
from reelpulse.sources.workspace import get_shared_folder

ROWS_PER_BUCKET = 150_000
LARGEST_WHOLE_GROUP = 50_000

# Columns added by :meth:`GroupBuckets.deal`.
BUCKET_COLUMNS = (BUCKET_KEY, "scattered")


class GroupBuckets:
    """A bucketing layout for rows grouped on the ``by`` columns, with the bucket count scaled to the row count.

    Each row represents ``weight`` rows of its group, so the layout can be built from pre-aggregated counts.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], weight: str = "1"):
        self.spark, self.by = df.sparkSession, tuple(by)
        large_groups_expr = (
            f"collect_list(hash) FILTER (WHERE count > {LARGEST_WHOLE_GROUP})"
        )
        group_sizes = df.groupBy(F.xxhash64(*by).alias("hash")).agg(
            F.expr(f"sum({weight}) AS count")
        )
        total_rows, self.large = group_sizes.agg(
            *exprs("coalesce(sum(count), 0)", large_groups_expr)
        ).first()
        self.count = max(
            math.ceil(total_rows / ROWS_PER_BUCKET),
            self.spark.sparkContext.defaultParallelism,
        )

    def deal(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition by bucket. A group's rows with the same ``key`` are co-located, so deduplication needs no shuffle."""
        group_columns = ", ".join(self.by)
        is_salted = (
            f"xxhash64({group_columns}) IN ({', '.join(map(str, self.large))})"
            if self.large
            else "false"
        )
        bucket_key = f"xxhash64({group_columns}, IF({is_salted}, {key}, NULL))"
        keyed = df.selectExpr(
            "*", f"{bucket_key} AS {BUCKET_KEY}", f"{is_salted} AS scattered"
        )
        return keyed.repartition(self.count, BUCKET_KEY)

    @contextmanager
    def summarized(
        self,
        partitioned: DataFrame,
        summarize: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> Iterator[DataFrame]:
        """Yield the result of ``summarize(df, by)`` over all ``partitioned`` rows, valid until the context exits.

        ``summarize`` must process each group independently.
        """
        session = self._session()
        table = f"`{self.spark.catalog.currentDatabase()}`.groups_{uuid.uuid4().hex}"
        with files.temporary_folder(
            self.spark, get_shared_folder(self.spark)
        ) as folder:
            writer = partitioned.write.bucketBy(self.count, BUCKET_KEY).sortBy(
                "scattered", *self.by
            )
            writer.saveAsTable(
                table, "parquet", path=files.qualify_path(self.spark, f"{folder}/rows")
            )
            try:
                bucketed = session.table(table)
                parts = [
                    summarize(
                        bucketed.filter("NOT scattered"), (BUCKET_KEY, *self.by)
                    ).drop(BUCKET_KEY)
                ]
                if self.large:
                    parts.append(summarize(bucketed.filter("scattered"), self.by))
                summaries = union_by_name(*parts)
                summaries.write.parquet(f"{folder}/summaries")
            finally:
                self.spark.sql(f"DROP TABLE {table}")
            yield self.spark.read.schema(summaries.schema).parquet(
                f"{folder}/summaries"
            )

    def _session(self) -> SparkSession:
        """Create a session that uses bucketed joins and broadcasts only when runtime statistics show a table is small."""
        threshold_key = "spark.sql.autoBroadcastJoinThreshold"
        adaptive_conf = {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": self.spark.conf.get(
                threshold_key
            )
        }
        session = clone_session(
            self.spark,
            {"spark.sql.requireAllClusterKeysForCoPartition": "false", **adaptive_conf},
        )
        session.conf.set(threshold_key, -1)
        return session
