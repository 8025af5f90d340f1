"""End-to-end report pipeline for all niches: snapshots to documents, charts, deck, briefing and digest."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.errors import MissingInputError
from reelpulse.operators import briefings, reports
from reelpulse.operators.insights import build_niche_documents
from reelpulse.operators.joins import union_by_name
from reelpulse.operators.niches import NICHE_DAY_KEYS, count_rows_per_search, with_niche
from reelpulse.session import run_concurrently
from reelpulse.settings import DEFAULT_SETTINGS, WATCH_URL_PREFIX, Settings
from reelpulse.sources.dated import JSON, DatePartitionedTable, get_distinct_days
from reelpulse.sources.outputs import publish_days
from reelpulse.sources.tables import Dates, read_snapshots, read_table
from reelpulse.sources.workspace import resolve_output_folder, staged

_BRIEFINGS_SCHEMA = (
    "niche STRING, report_date DATE, prompt_digest STRING, text STRING, status STRING"
)


def niche_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    model: briefings.LanguageModel | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    url_prefix: str = WATCH_URL_PREFIX,
) -> DataFrame:
    """Build each niche's daily insights document and reports, and return the charts, deck tables and digests.

    Each stage reads the stored output of earlier stages. Only the given ``dates`` are read and overwritten; a date
    with no document raises ``MissingInputError``. ``model`` generates the briefings for the digests' news section.
    Briefings are reused for unchanged documents, so repeated or resumed runs are idempotent.
    """
    output = f"{resolve_output_folder(spark, output_dir)}/niche_reports"
    snapshots = read_snapshots(spark, data_dir, dates)
    keywords = read_table(spark, data_dir, "search_keywords")
    with staged(count_rows_per_search(snapshots)) as search_counts:
        days = get_distinct_days(search_counts) if dates is None else sorted(dates)
        with build_niche_documents(
            snapshots, keywords, settings, search_counts
        ) as new_docs:
            stored_docs = publish_days(new_docs, f"{output}/insights", days, JSON)
        # Every JSON scan parses the full input, so stage the parsed documents once for all reports.
        with staged(stored_docs) as documents:
            _require_documents(
                documents, with_niche(search_counts, keywords), dates or ()
            )
            return _store_reports(
                documents, keywords, output, days, model, settings, url_prefix
            )


def _store_reports(
    documents: DataFrame,
    keywords: DataFrame,
    output: str,
    days: Collection[date],
    model: briefings.LanguageModel | None,
    settings: Settings,
    url_prefix: str,
) -> DataFrame:
    spark = documents.sparkSession

    def publish_table(name: str, df: DataFrame) -> DataFrame:
        return publish_days(df, f"{output}/{name}", days)

    charts, deck, briefing_texts, *_ = run_concurrently(
        spark,
        partial(
            publish_table,
            "chart_series",
            reports.chart_series(documents, NICHE_DAY_KEYS),
        ),
        partial(
            publish_table, "deck_tables", reports.deck_tables(documents, NICHE_DAY_KEYS)
        ),
        partial(
            _store_briefings,
            documents,
            model or briefings.get_configured_model(spark),
            f"{output}/briefings",
            days,
        ),
        partial(
            publish_table,
            "deck_summary",
            reports.deck_summary(documents, NICHE_DAY_KEYS, settings),
        ),
        partial(
            publish_table,
            "deck_recommendations",
            reports.deck_recommendations(documents, NICHE_DAY_KEYS),
        ),
        partial(
            publish_table,
            "deck_methodology",
            reports.deck_methodology(documents, keywords, settings),
        ),
    )
    digest = publish_table(
        "digest", reports.digest(documents, briefing_texts, url_prefix)
    )
    publish_table("digest_messages", reports.digest_messages(digest))

    display_columns = [
        *NICHE_DAY_KEYS,
        "section",
        "position",
        "label AS headline",
        "value_text AS detail",
    ]
    return union_by_name(
        charts.selectExpr("'charts' AS output", *display_columns),
        deck.selectExpr("'deck' AS output", *display_columns),
        digest.filter("section IS NOT NULL").withColumn("output", F.lit("digest")),
    ).select(
        *NICHE_DAY_KEYS,
        "output",
        "section",
        "position",
        "headline",
        "detail",
        "link",
        "thumbnail_url",
    )


def _require_documents(
    documents: DataFrame, searches: DataFrame, dates: Collection[date]
) -> None:
    if (
        missing := searches.select(*NICHE_DAY_KEYS)
        .distinct()
        .join(documents, list(NICHE_DAY_KEYS), "anti")
        .first()
    ):
        raise MissingInputError(
            f"The insights document of {missing['niche']} for {missing['report_date']} is missing."
        )
    if dates and (missing_dates := set(dates).difference(get_distinct_days(documents))):
        raise MissingInputError(
            f"There is no insights document for {min(missing_dates)}: no niche has a video on that day."
        )


def _store_briefings(
    documents: DataFrame,
    model: briefings.LanguageModel | None,
    path: str,
    days: Collection[date],
) -> DataFrame:
    table = DatePartitionedTable(documents.sparkSession, path, _BRIEFINGS_SCHEMA)
    join_keys = [*NICHE_DAY_KEYS, "prompt_digest"]
    prompts = briefings.prompt_inputs(documents, *NICHE_DAY_KEYS).selectExpr(
        *NICHE_DAY_KEYS, "sha2(prompt, 256) AS prompt_digest", "prompt"
    )
    existing = table.read(days).filter("status = 'written'")
    # The semi join recomputes every prompt, so skip it when there are no existing briefings.
    reusable = (
        existing.limit(0)
        if existing.isEmpty()
        else existing.join(prompts, join_keys, "semi")
    )
    generated = briefings.generate_briefings(
        prompts.join(reusable, join_keys, "anti"), model
    )
    return table.read(table.replace_days(union_by_name(reusable, generated), days))
