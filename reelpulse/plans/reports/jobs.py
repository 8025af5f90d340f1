"""Jobs that build the report tables. Rendering, layout and email delivery are handled by downstream tools."""

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.errors import MissingInputError
from reelpulse.operators import briefings, deliveries, metrics, reports
from reelpulse.operators.insights import (
    DOCUMENT_INPUT_COLUMNS,
    build_niche_documents,
    build_top_lists,
)
from reelpulse.operators.joins import union_by_name
from reelpulse.operators.niches import NICHE_DAY_KEYS
from reelpulse.operators.ordering import first_per_group
from reelpulse.plans.reports.store import ReportStore
from reelpulse.session import run_concurrently
from reelpulse.settings import DAY_KEYS, DEFAULT_SETTINGS, WATCH_URL_PREFIX, Settings
from reelpulse.sources import documents
from reelpulse.sources.briefing_files import read_briefing_files, write_briefing_files
from reelpulse.sources.dated import DatePartitionedTable, get_distinct_days
from reelpulse.sources.outputs import (
    get_output_table,
    overwrite_table,
    publish_days,
    upsert_rows,
    report_skipped_inputs,
)
from reelpulse.sources.schemas import INSIGHTS_ARRAY_FIELDS, get_recency_fields
from reelpulse.sources.tables import Dates, read_snapshots, read_table
from reelpulse.sources.workspace import checkpoint, resolve_output_folder, staged

log = logging.getLogger(__name__)

_BRIEFINGS_SCHEMA = """document_id BIGINT, niche STRING, report_date DATE, text STRING, status STRING,
    briefing_id BIGINT, written_at TIMESTAMP_LTZ"""


def read_insights_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check the stored documents for completeness and explode each array field into a table under ``sections``.

    With ``strict``, a missing or malformed document raises ``MissingInputError`` and nothing is written.
    """
    output = resolve_output_folder(spark, output_dir)
    with staged(_read_parsed_documents(spark, data_dir)) as parsed:
        unreadable = (
            documents.unreadable_documents(parsed).orderBy("document_id").first()
            if strict
            else None
        )
        if unreadable:
            raise MissingInputError(
                f"Insights document {unreadable['document_id']} is {unreadable['verdict']}."
            )
        sections = {
            f"{output}/sections/{name}": documents.explode_list_entries(parsed, name)
            for name in INSIGHTS_ARRAY_FIELDS
        }
        run_concurrently(
            spark,
            *(
                partial(overwrite_table, entries, path)
                for path, entries in sections.items()
            ),
        )
        return overwrite_table(
            documents.check_documents(parsed), f"{output}/document_checks"
        )


def chart_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled series for each document's five charts to ``document_chart_series``."""
    output = resolve_output_folder(spark, output_dir)
    with _read_valid_documents(spark, data_dir, output) as valid_docs:
        return overwrite_table(
            reports.chart_series(valid_docs, ["document_id"]),
            f"{output}/document_chart_series",
        )


def deck_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Write the three slide tables for each niche and date to ``deck_tables``."""
    output = resolve_output_folder(spark, output_dir)
    with _read_valid_documents(spark, data_dir, output, dates) as valid_docs:
        tables = reports.deck_tables(
            reports.get_current_documents(valid_docs), NICHE_DAY_KEYS
        )
        return publish_days(
            tables,
            f"{output}/deck_tables",
            _read_stored_documents(spark, data_dir, dates),
        )


def deck_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the deck's summary metrics for each niche and date to ``deck_summary``.

    Each recency window in ``settings`` gets a column. The stored table also includes ``recency_segments``, which holds
    all of a document's windows. Logs a warning if a document has a window with no corresponding column.
    """
    stored_docs = _read_stored_documents(spark, data_dir, dates)
    current_docs = reports.get_current_documents(
        documents.parse_readable_documents(stored_docs)
    )
    path = f"{resolve_output_folder(spark, output_dir)}/deck_summary"
    summary = publish_days(
        reports.deck_summary(
            current_docs, [*NICHE_DAY_KEYS, "recency_segments"], settings
        ),
        path,
        stored_docs,
    )
    extra_windows = F.array_except(
        F.map_keys("recency_segments"),
        F.lit(list(get_recency_fields(settings.recency_days))),
    )
    if (
        sample_row := summary.select(extra_windows)
        .filter(F.size(extra_windows) > 0)
        .first()
    ):
        log.warning(
            "Some documents count %s, which only recency_segments in %s shows.",
            ", ".join(sample_row[0]),
            path,
        )
    return summary.drop("recency_segments")


def deck_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Write the numbered recommendation cards for each niche and date to ``deck_recommendations``."""
    stored_docs = _read_stored_documents(spark, data_dir, dates)
    current_docs = reports.get_current_documents(
        documents.parse_readable_documents(stored_docs)
    )
    path = f"{resolve_output_folder(spark, output_dir)}/deck_recommendations"
    return publish_days(
        reports.deck_recommendations(current_docs, NICHE_DAY_KEYS), path, stored_docs
    )


def deck_methodology(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = None,
) -> DataFrame:
    """Upsert the time window and search list for each niche and date into ``deck_methodology``, preserving other niches."""
    output = resolve_output_folder(spark, output_dir)
    keywords = read_table(spark, data_dir, "search_keywords")
    with _read_valid_documents(spark, data_dir, output, dates) as valid_docs:
        slides = reports.deck_methodology(
            reports.get_current_documents(valid_docs), keywords, settings
        )
        return upsert_rows(slides, f"{output}/deck_methodology", ["niche"])


def briefing_prompt_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a news briefing prompt for each document and write the prompts to ``briefing_prompts``."""
    output = resolve_output_folder(spark, output_dir)
    with _read_valid_documents(spark, data_dir, output) as valid_docs:
        return overwrite_table(
            briefings.prompt_inputs(valid_docs, "document_id"),
            f"{output}/briefing_prompts",
        )


def generate_briefing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: briefings.LanguageModel | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Generate a briefing for each document with a language model and upsert it into ``generated_briefings``.

    ``model`` is any callable that maps a prompt to a response; it defaults to the one configured in
    ``spark.reelpulse.briefingModel``. The text is empty if there is no model, the call fails or the document
    is unreadable; ``status`` gives the reason. Reruns skip documents that already have a successful briefing.
    Briefings for documents outside this run are preserved.
    """
    model = model or briefings.get_configured_model(spark)
    table = get_output_table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/generated_briefings",
        _BRIEFINGS_SCHEMA,
    )
    days = get_distinct_days(_read_stored_documents(spark, data_dir, dates))
    completed_ids = table.read(days).filter("status = 'written'").select("document_id")
    with staged(
        _read_parsed_documents(spark, data_dir, dates).join(
            completed_ids, "document_id", "anti"
        )
    ) as pending:
        prompts = briefings.prompt_inputs(
            pending.filter(documents.READABLE_CONDITION), "document_id", *NICHE_DAY_KEYS
        )
        generated = briefings.generate_briefings(
            prompts.select("document_id", *NICHE_DAY_KEYS, "prompt"), model
        )
        skipped = documents.unreadable_documents(pending).withColumnRenamed(
            "verdict", "status"
        )
        results = union_by_name(generated, skipped).fillna("", "text")
        updates = results.selectExpr(
            "*", "document_id AS briefing_id", "now() AS written_at"
        )
        upsert_rows(updates, table.path, ["document_id"])
    run_briefings = table.read(days).join(
        _read_stored_documents(spark, data_dir, dates), "document_id", "semi"
    )
    return run_briefings.drop("briefing_id", "written_at")


def briefing_file_handover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Export each document's latest briefing to a text file in ``briefing_files`` and read the files back as news.

    Other files in the folder, including hand-written ones, are preserved. A missing or blank file yields no news.
    The digest jobs accept such a folder in place of the ``briefings`` table.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/briefing_files"
    document_keys = (
        _read_stored_documents(spark, data_dir, dates)
        .select("document_id", "report_date")
        .distinct()
    )
    latest_briefings = briefings.get_latest_briefings(
        read_table(spark, data_dir, "briefings")
    )
    write_briefing_files(latest_briefings.join(document_keys, "document_id"), folder)
    news = briefings.get_news_by_document(
        document_keys, read_briefing_files(spark, folder)
    )
    return news.withColumnRenamed("briefed", "has_file")


def briefing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each briefing into news items with a headline and a body."""
    return briefings.parse_news_items(
        read_table(spark, data_dir, "briefings"), "briefing_id"
    )


def briefing_keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which news items mention a trending keyword from their source document."""
    valid_docs = documents.parse_readable_documents(
        _read_stored_documents(spark, data_dir)
    )
    return briefings.compute_keyword_coverage(
        read_table(spark, data_dir, "briefings"), valid_docs
    )


def latest_dated_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Dates = None,
) -> DataFrame:
    """Add the valid documents to the report store and return the latest report for each niche."""
    store = ReportStore(spark, resolve_output_folder(spark, output_dir))
    input_docs = _read_stored_documents(spark, data_dir, dates).withColumn(
        "rebuilt", F.lit(False)
    )
    with staged(
        _prepare_for_store(input_docs).filter(documents.READABLE_CONDITION)
    ) as valid_docs:
        store.add(valid_docs)
    return store.latest().select(
        *NICHE_DAY_KEYS,
        "document_id",
        "written_at",
        "total_videos",
        "report_days",
        "replaced_reports",
    )


def report_figure_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(recency_days=(3, 14, 60)),
    dates: Dates = None,
) -> DataFrame:
    """Add existing and rebuilt reports to the store and track each niche's summary metrics across reports.

    Reports rebuilt from the snapshots use the recency windows in ``settings``; existing reports keep their own.
    Each window is a separate metric. The history of the entire store is written to ``figure_history``.
    """
    output = resolve_output_folder(spark, output_dir)
    store = ReportStore(spark, output)
    snapshots = read_snapshots(spark, data_dir, dates)
    keywords = read_table(spark, data_dir, "search_keywords")
    existing_docs = _read_stored_documents(spark, data_dir, dates).withColumn(
        "rebuilt", F.lit(False)
    )
    with build_niche_documents(snapshots, keywords, settings) as niche_docs:
        rebuilt_docs = documents.to_insight_document_rows(niche_docs).withColumn(
            "rebuilt", F.lit(True)
        )
        with _quarantine_unreadable(
            _prepare_for_store(union_by_name(existing_docs, rebuilt_docs)), output
        ) as valid_docs:
            store.add(valid_docs)
    return overwrite_table(
        reports.with_metric_changes(store.figures()), f"{output}/figure_history"
    )


def email_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url_prefix: str = WATCH_URL_PREFIX,
) -> DataFrame:
    """Build the daily digest entries from each niche's latest report and its briefing.

    The stored ``email_digest`` table also includes thumbnails and repeats the report's four summary metrics on
    every row; a niche with no entries gets a single row for those metrics. Niches with no readable report are
    listed in ``niches_without_report``.
    """
    entries = _build_and_store_digests(
        spark, data_dir, resolve_output_folder(spark, output_dir), url_prefix
    ).filter("section IS NOT NULL")
    return entries.select(
        *NICHE_DAY_KEYS, "section", "position", "headline", "detail", "link"
    )


def digest_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url_prefix: str = WATCH_URL_PREFIX,
) -> DataFrame:
    """Write each niche's digest to ``digest_messages`` as an email subject and plain-text body."""
    output = resolve_output_folder(spark, output_dir)
    messages = reports.digest_messages(
        _build_and_store_digests(spark, data_dir, output, url_prefix)
    )
    return overwrite_table(messages, f"{output}/digest_messages")


def digest_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url_prefix: str = WATCH_URL_PREFIX,
) -> DataFrame:
    """Validate the mailing lists and join each address to its niche's digest. No email is sent.

    Ready deliveries are appended to ``outbox`` unless already present. All others go to ``delivery_quarantine``.
    """
    output = resolve_output_folder(spark, output_dir)
    digests = _build_and_store_digests(spark, data_dir, output, url_prefix)
    messages = reports.digest_messages(digests).join(
        digests.select("niche", "document_id").distinct(), "niche"
    )
    deliveries_df = checkpoint(
        deliveries.deliveries(
            read_table(spark, data_dir, "digest_recipients"), messages
        )
    )

    ready = deliveries_df.filter("status = 'ready'")
    outbox = DatePartitionedTable(spark, f"{output}/outbox", deliveries_df.schema)
    outbox.append(
        ready.join(
            outbox.read(get_distinct_days(ready)),
            ["list_id", "address", "document_id"],
            "anti",
        )
    )
    report_skipped_inputs(
        deliveries_df.filter("status != 'ready'"),
        f"{output}/delivery_quarantine",
        "deliveries",
    )
    return deliveries_df


def video_display_columns(
    spark: SparkSession, data_dir: str, url_prefix: str = WATCH_URL_PREFIX
) -> DataFrame:
    """Build the formatted display columns that reports use for each archived video."""
    input_columns = ("title", "view_count", "engagement_rate", "days_since_published")
    return reports.display_columns(
        metrics.get_daily_videos(read_snapshots(spark, data_dir), *input_columns),
        url_prefix,
    )


def report_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    dates: Dates = None,
) -> DataFrame:
    """Write each archived day's top-N lists, truncated per report profile, to the dashboard table ``report_feed``."""
    path = f"{resolve_output_folder(spark, output_dir)}/report_feed"
    with staged(
        metrics.get_daily_videos(
            read_snapshots(spark, data_dir, dates), *DOCUMENT_INPUT_COLUMNS
        )
    ) as videos:
        return publish_days(
            reports.build_report_feed(
                build_top_lists(videos, DAY_KEYS, settings), DAY_KEYS
            ),
            path,
        )


def _read_stored_documents(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    return read_table(spark, data_dir, "insight_documents", dates)


def _read_parsed_documents(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    return documents.parse_documents(
        _read_stored_documents(spark, data_dir, dates).dropDuplicates(["document_id"])
    )


def _prepare_for_store(stored: DataFrame) -> DataFrame:
    return documents.parse_documents(
        documents.with_figures(stored.dropDuplicates(["document_id"]))
    )


def _read_valid_documents(
    spark: SparkSession, data_dir: str, output: str, dates: Dates = None
) -> AbstractContextManager[DataFrame]:
    return _quarantine_unreadable(
        _read_parsed_documents(spark, data_dir, dates), output
    )


@contextmanager
def _quarantine_unreadable(distinct: DataFrame, output: str) -> Iterator[DataFrame]:
    """The readable ones of the parsed documents. The others are listed by day in ``unreadable_documents``."""
    with staged(distinct) as parsed:
        unreadable = documents.unreadable_documents(parsed)
        report_skipped_inputs(
            unreadable,
            f"{output}/unreadable_documents",
            "missing or malformed documents",
            parsed,
        )
        yield parsed.filter(documents.READABLE_CONDITION)


@contextmanager
def _get_latest_reports(stored: DataFrame) -> Iterator[DataFrame]:
    """Yield each niche's latest readable document, falling back to an unreadable one if it has none.

    Older documents are parsed only for niches whose latest document is unreadable.
    """
    with staged(
        documents.parse_documents(reports.get_latest_documents(stored))
    ) as latest_docs:
        fallback_niches = latest_docs.filter(
            f"NOT {documents.READABLE_CONDITION}"
        ).select("niche")
        if fallback_niches.isEmpty():
            yield latest_docs
            return
        candidates = union_by_name(
            latest_docs,
            documents.parse_documents(stored.join(fallback_niches, "niche", "semi")),
        )
        order = f"{documents.READABLE_CONDITION} DESC, report_date DESC, {reports.LATEST_WRITE_ORDER}"
        with staged(first_per_group(candidates, ["niche"], order)) as selected_docs:
            yield selected_docs


def _build_and_store_digests(
    spark: SparkSession, data_dir: str, output: str, url_prefix: str
) -> DataFrame:
    with _get_latest_reports(_read_stored_documents(spark, data_dir)) as latest_docs:
        valid_docs = latest_docs.filter(documents.READABLE_CONDITION)
        skipped_niches = latest_docs.filter(
            f"NOT {documents.READABLE_CONDITION}"
        ).select("niche")
        briefing_texts = reports.get_latest_briefing_texts(
            valid_docs, read_table(spark, data_dir, "briefings")
        )
        digests, _ = run_concurrently(
            spark,
            partial(
                overwrite_table,
                reports.digest(valid_docs, briefing_texts, url_prefix, "document_id"),
                f"{output}/email_digest",
            ),
            partial(
                report_skipped_inputs,
                skipped_niches,
                f"{output}/niches_without_report",
                "niches without a report",
            ),
        )
    return digests
