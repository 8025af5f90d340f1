"""End-to-end tests of the report pipeline, from snapshots to digests. The stub model's responses are synthetic."""

import json
import uuid

import pytest

from reelpulse.errors import MissingInputError
from reelpulse.operators import briefings
from reelpulse.plans import niche_run
from reelpulse.plans.analysis.jobs import niche_insights_documents
from reelpulse.plans.niche_run import niche_report_run
from reelpulse.plans.reports import jobs as reports
from reelpulse.settings import Settings
from tests.support import (
    with_read_counter,
    day,
    append_input_tables,
    make_snapshot,
    list_data_files,
    collect_sorted_tuples,
)


@pytest.fixture
def data(spark, tmp_path):
    robot_fields = {
        "title": "Robot arms",
        "channel_title": "Alpha",
        "search_keyword": "robot",
        "days_since_published": 12.0,
    }
    snapshots = [
        make_snapshot(
            "r1",
            1,
            **robot_fields,
            view_count=2500,
            like_count=50,
            thumbnail_url="https://img.example/r1",
        ),
        make_snapshot("r1", 2, **robot_fields, view_count=900, thumbnail_url=""),
        make_snapshot("c1", 1, title="Chess openings", search_keyword="chess"),
        make_snapshot("unfiled", 1, search_keyword="other"),
    ]
    keywords = [(1, "robot", "robots"), (2, "chess", "games")]
    return append_input_tables(
        tmp_path / "in", video_snapshots=snapshots * 2, search_keywords=keywords
    )


def test_digest_includes_model_bullets_and_single_day_rerun_is_idempotent(
    spark, data, tmp_path
):
    def stub_model(prompt):
        return (
            f"• **{'Robots' if 'Robot arms' in prompt else 'Chess'}** — {uuid.uuid4()}"
        )

    rows = collect_sorted_tuples(
        niche_report_run(spark, data, tmp_path, model=stub_model)
    )
    assert [row[:2] + row[5:6] for row in rows if row[3] == "news"] == [
        ("games", day(1), "Chess"),
        ("robots", day(1), "Robots"),
        ("robots", day(2), "Robots"),
    ]
    link = "https://video.example/watch?v=r1"
    assert [
        row[1:3] + row[5:] for row in rows if row[0] == "robots" and row[3] == "views"
    ] == [
        (day(1), "charts", "Robot arms", "2K", None, None),
        (day(1), "deck", "Robot arms", "2K", None, None),
        (
            day(1),
            "digest",
            "Robot arms",
            "Alpha · 2K views · 12d ago",
            link,
            "https://img.example/r1",
        ),
        (day(2), "charts", "Robot arms", "900", None, None),
        (day(2), "deck", "Robot arms", "900", None, None),
        (day(2), "digest", "Robot arms", "Alpha · 900 views · 12d ago", link, None),
    ]

    files_before = list_data_files(tmp_path / "niche_reports")
    assert collect_sorted_tuples(
        niche_report_run(spark, data, tmp_path, [day(2)], stub_model)
    ) == [row for row in rows if row[1] == day(2)]
    replaced_files = files_before - list_data_files(tmp_path / "niche_reports")
    assert {path.parent.name for path in replaced_files} == {
        "report_date=2025-06-02"
    } and len(replaced_files) >= 9


def test_recency_windows_and_bucket_width_are_configurable(spark, data, tmp_path):
    settings = Settings(recency_days=(3, 14), trend_bucket_days=10)
    report_df = niche_report_run(spark, data, tmp_path, [day(2)], settings=settings)
    assert collect_sorted_tuples(
        report_df.filter("section IN ('uploads', 'news')"), "headline", "detail"
    ) == [("10-19d ago", "1")]
    (document_path,) = list_data_files(tmp_path / "niche_reports" / "insights")
    assert json.loads(document_path.read_text())["recency_segments"] == {
        "last_3_days": 0,
        "last_14_days": 1,
    }
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/niche_reports/deck_summary"), "last_14_days"
    ) == [(1,)]


def test_date_without_document_raises(spark, data):
    with pytest.raises(MissingInputError, match="no insights document for 2025-06-09"):
        niche_report_run(spark, data, dates=[day(9)])


def test_reads_snapshots_twice_and_documents_and_prompts_once(spark, data, monkeypatch):
    def track_reads(module, function_name, should_count=lambda *args: True):
        read_counter = spark.sparkContext.accumulator(0)
        original = getattr(module, function_name)

        def wrapper(*args):
            df = original(*args)
            return with_read_counter(df, read_counter) if should_count(*args) else df

        monkeypatch.setattr(module, function_name, wrapper)
        return read_counter

    snapshot_reads = track_reads(niche_run, "read_snapshots")
    document_reads = track_reads(
        niche_run, "publish_days", lambda df, path, *args: path.endswith("/insights")
    )
    prompt_reads = track_reads(briefings, "prompt_inputs")
    niche_report_run(spark, data)
    assert (snapshot_reads.value, document_reads.value, prompt_reads.value) == (
        2 * 8,
        3,
        3,
    )


def test_rerun_clears_partition_when_no_videos_match_a_niche(spark, data, tmp_path):
    niche_report_run(spark, data, tmp_path)
    snapshots = [
        make_snapshot(None, 1, search_keyword="robot"),
        make_snapshot("r1", 2),
        make_snapshot("r2", 2, search_keyword=""),
    ]
    keywords = [(1, "robot", "robots"), (2, "robot", "games"), (3, "", "blank")]
    edge_case_dir = append_input_tables(
        tmp_path / "odd", video_snapshots=snapshots * 2, search_keywords=keywords
    )
    assert set(
        collect_sorted_tuples(
            niche_report_run(spark, edge_case_dir, tmp_path), "niche", "report_date"
        )
    ) == {("robots", day(1))}
    summaries_df = spark.read.parquet(f"{tmp_path}/niche_reports/deck_summary")
    assert collect_sorted_tuples(
        summaries_df, "niche", "report_date", "videos_text"
    ) == [("robots", day(1), "1")]


def test_unpublished_document_raises(spark, data, monkeypatch):
    original_publish = niche_run.publish_days
    monkeypatch.setattr(
        niche_run,
        "publish_days",
        lambda df, *args: original_publish(df.filter("niche != 'games'"), *args),
    )
    with pytest.raises(
        MissingInputError, match="document of games for 2025-06-01 is missing"
    ):
        niche_report_run(spark, data)


def test_standalone_jobs_read_upstream_output(spark, data, tmp_path):
    output_dir = str(tmp_path / "out")
    niche_insights_documents(spark, data, output_dir, dates=[day(2)])
    reports.generate_briefing(
        spark, output_dir, output_dir, lambda prompt: "• **Arms** — are back"
    )
    ((niche, body),) = collect_sorted_tuples(
        reports.digest_messages(spark, output_dir, output_dir), "niche", "body"
    )
    assert (
        niche == "robots"
        and "News\n1. Arms\n   are back" in body
        and "1. Robot arms" in body
    )


def test_small_niches_need_no_extra_shuffle(spark, data, document_shuffles):
    report_keys_df = (
        niche_report_run(spark, data).select("niche", "report_date").distinct()
    )
    assert collect_sorted_tuples(report_keys_df) == [
        ("games", day(1)),
        ("robots", day(1)),
        ("robots", day(2)),
    ]
    assert document_shuffles == [0]
