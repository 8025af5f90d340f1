"""Versioned report store with one current document per niche and date, regardless of its recency windows."""

from pyspark.sql import DataFrame, SparkSession

from reelpulse.errors import EmptyInputError
from reelpulse.functions.expressions import exprs
from reelpulse.operators.joins import union_by_name
from reelpulse.operators.niches import NICHE_DAY_KEYS
from reelpulse.operators.ordering import first_per_group
from reelpulse.operators.reports import LATEST_WRITE_ORDER
from reelpulse.sources.dated import get_distinct_days
from reelpulse.sources.schemas import STORED_INSIGHTS_FIELDS, to_ddl
from reelpulse.sources.versioned import Load, TableVersion, VersionedTable

_REPORT_SCHEMA = f"""niche STRING, report_date DATE, document_id BIGINT, written_at TIMESTAMP_LTZ, rebuilt BOOLEAN,
    figures MAP<STRING, DOUBLE>, {to_ddl(STORED_INSIGHTS_FIELDS)}"""
_INDEX_SCHEMA = "niche STRING, report_date DATE, report_days BIGINT, documents BIGINT"


class ReportStore:
    """Three versioned tables: the ``history`` of all documents, the current ``reports``, and an ``index`` of niches.

    The history is append-only. Each derived table commits the last history version it processed atomically with its
    data. If a write is interrupted, readers still see complete date partitions and the next write catches up.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.history = VersionedTable(spark, f"{folder}/report_history", _REPORT_SCHEMA)
        self.reports = VersionedTable(spark, f"{folder}/reports", _REPORT_SCHEMA)
        self.index = VersionedTable(spark, f"{folder}/report_index", _INDEX_SCHEMA)

    def add(self, documents: DataFrame) -> None:
        """Store deduplicated, parsed documents with their metrics and update the current report per niche and date.

        Documents ``rebuilt`` from the snapshots take precedence; ties go to the most recently written document.
        """
        existing = self.history.read(get_distinct_days(documents))
        self.history.append(
            documents.join(existing, "document_id", "anti").select(*existing.columns)
        )
        history = self.history.current()
        for table, update_table in (
            (self.reports, self._update_reports),
            (self.index, self._update_index),
        ):
            if new_loads := history.added_after(
                table.current().notes.get("history", -1)
            ):
                update_table(history, new_loads)

    def latest(self) -> DataFrame:
        """Return each niche's latest report by date, with its ``report_days`` and ``replaced_reports`` counts.

        The index is partitioned by those dates, so other report partitions are neither read nor listed.
        """
        index = self.index.current()
        if not index.loads:
            raise EmptyInputError(f"The store at {self.reports.path} holds no report.")
        entries = self.index.read_loads(index.loads).selectExpr(
            *NICHE_DAY_KEYS,
            "report_days",
            "documents - report_days AS replaced_reports",
        )
        return self.reports.read({load.day for load in index.loads}).join(
            entries, list(NICHE_DAY_KEYS)
        )

    def figures(self) -> DataFrame:
        """Explode each current report's metrics into one row per ``figure`` with its ``value``."""
        return self.reports.read().selectExpr(
            *NICHE_DAY_KEYS, "explode(figures) AS (figure, value)"
        )

    def _update_reports(self, history: TableVersion, new_loads: list[Load]) -> None:
        documents = self.history.read_loads(
            history.of({load.day for load in new_loads})
        )
        current_reports = first_per_group(
            documents, NICHE_DAY_KEYS, f"rebuilt DESC, {LATEST_WRITE_ORDER}"
        )
        self.reports.replace_days(current_reports, history=history.number)

    def _update_index(self, history: TableVersion, new_loads: list[Load]) -> None:
        previous_loads = set(history.of({load.day for load in new_loads})).difference(
            new_loads
        )
        documents = union_by_name(
            self.history.read_loads(new_loads).selectExpr(
                *NICHE_DAY_KEYS, "true AS is_new"
            ),
            self.history.read_loads(previous_loads).selectExpr(
                *NICHE_DAY_KEYS, "false AS is_new"
            ),
        )
        increments = documents.groupBy(*NICHE_DAY_KEYS).agg(
            *exprs(
                "bigint(every(is_new)) AS report_days", "count_if(is_new) AS documents"
            )
        )
        agg_exprs = (
            "max(report_date) AS report_date",
            "sum(report_days) AS report_days",
            "sum(documents) AS documents",
        )
        entries = (
            union_by_name(self.index.read(), increments)
            .groupBy("niche")
            .agg(*exprs(*agg_exprs))
        )
        self.index.replace_days(entries, self.index.days(), history=history.number)
