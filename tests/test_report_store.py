"""Tests for custom recency windows, the latest-report index and briefing files. All text is synthetic."""

import json
import os

import pytest

from reelpulse.plans.analysis.jobs import niche_insights_documents
from reelpulse.plans.reports import jobs
from reelpulse.plans.reports.store import ReportStore
from reelpulse.settings import Settings
from tests.support import (
    day,
    instant,
    append_input_tables,
    make_snapshot,
    list_data_files,
    collect_sorted_tuples,
)

CUSTOM_RECENCY_SETTINGS = Settings(recency_days=(3, 14, 60))
KEYWORDS = [(1, "robot", "robots")]


def document(document_id, niche, on, body, written=1):
    return (
        document_id,
        niche,
        day(on),
        instant(written),
        body if isinstance(body, str) else json.dumps(body),
    )


def make_snapshots_with_ages(on: int, *ages: float) -> list[dict]:
    return [
        make_snapshot(f"v{age}", on, search_keyword="robot", days_since_published=age)
        for age in ages
    ]


def test_custom_recency_windows_propagate_through_report_jobs_and_store(
    spark, tmp_path, caplog
):
    data_dir = append_input_tables(
        tmp_path / "in",
        video_snapshots=make_snapshots_with_ages(1, 3, 20, 40, 60),
        search_keywords=KEYWORDS,
    )
    output_dir = str(tmp_path)
    niche_insights_documents(spark, data_dir, output_dir, CUSTOM_RECENCY_SETTINGS)
    counts = [("last_3_days", 1), ("last_14_days", 1), ("last_60_days", 4)]
    assert collect_sorted_tuples(
        jobs.deck_summary(spark, output_dir, settings=CUSTOM_RECENCY_SETTINGS),
        *dict(counts),
    ) == [(1, 1, 4)]
    assert "last_3_days" not in caplog.text

    jobs.deck_summary(spark, output_dir, output_dir)
    assert "last_3_days, last_14_days, last_60_days" in caplog.text
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/deck_summary"), "recency_segments"
    ) == [(counts,)]
    jobs.latest_dated_report(spark, output_dir, output_dir)
    assert collect_sorted_tuples(
        ReportStore(spark, output_dir).latest(), "recency_segments"
    ) == [(counts,)]


def test_figure_history_tracks_metrics_across_old_and_new_reports(spark, tmp_path):
    windows = {
        "last_14_days": 5,
        "last_7_days": "6",
        "last_1_days": [1],
        "last_2_days": 0.5,
        "other": 1,
    }
    duplicate_keys_body = '{"total_videos": 1, "total_videos": 9, "recency_segments": {"last_9_days": 1, "last_9_days": 2}}'
    mixed_types_body = {
        "recency_segments": windows,
        "total_videos": 8,
        "summary_stats": {"max_views": True},
    }
    non_numeric_body = {
        "summary_stats": [4],
        "total_videos": "7",
        "recency_segments": {"last_14_days": None},
    }
    documents = [
        document(1, "robots", 1, mixed_types_body),
        document(2, "robots", 2, non_numeric_body),
        document(3, "robots", 3, duplicate_keys_body),
        document(4, "robots", 3, '{"total_videos": 1', written=2),
        document(5, "robots", 4, {"total_videos": 99}, written=99_999),
        document(
            6,
            "Robots",
            4,
            {
                "recency_segments": 3,
                "summary_stats": {"avg_views": {}, "max_views": 1e3},
            },
        ),
    ]
    tables = {
        "video_snapshots": make_snapshots_with_ages(4, 2, 10) * 2,
        "search_keywords": KEYWORDS,
    }
    data_dir = append_input_tables(
        tmp_path / "in", insight_documents=documents * 2, **tables
    )
    history_df = jobs.report_figure_history(spark, data_dir, tmp_path)
    assert collect_sorted_tuples(history_df.filter("value > 0")) == [
        ("Robots", day(4), "max_views", 1000, None, None),
        ("robots", day(1), "last_14_days", 5, None, None),
        ("robots", day(1), "last_2_days", 0.5, None, None),
        ("robots", day(1), "total_videos", 8, None, None),
        ("robots", day(3), "last_9_days", 2, None, None),
        ("robots", day(3), "total_videos", 9, day(1), 1),
        ("robots", day(4), "last_14_days", 2, day(1), -3),
        ("robots", day(4), "last_3_days", 1, None, None),
        ("robots", day(4), "last_60_days", 2, None, None),
        ("robots", day(4), "total_videos", 2, day(3), -7),
    ]
    assert history_df.filter("value = 0").count() == 5
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/unreadable_documents"), "document_id"
    ) == [(4,)]

    expected_rows = collect_sorted_tuples(history_df)
    first_day_files = list_data_files(tmp_path / "reports" / "report_date=2025-06-01")
    rerun_df = jobs.report_figure_history(
        spark,
        append_input_tables(tmp_path / "again", insight_documents=[], **tables),
        tmp_path,
    )
    assert (
        collect_sorted_tuples(rerun_df) == expected_rows
        and list_data_files(tmp_path / "reports" / "report_date=2025-06-01")
        == first_day_files
    )


def test_reads_only_latest_partitions_and_recovers_from_failed_index_update(
    spark, tmp_path, monkeypatch
):
    def ingest_documents(batch_name, *documents):
        return jobs.latest_dated_report(
            spark,
            append_input_tables(tmp_path / batch_name, insight_documents=documents),
            tmp_path,
        )

    def fail_index_update(*args):
        raise OSError("stopped")

    columns = "niche", "document_id", "report_days", "replaced_reports"
    ingest_documents(
        "first",
        *(document(day_number, "a", day_number, {}) for day_number in range(1, 6)),
        document(6, "b", 2, {}),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ReportStore, "_update_index", fail_index_update)
        ingest_documents(
            "stopped", document(7, "b", 3, {}), document(8, "a", 1, {}, written=2)
        )
    assert collect_sorted_tuples(ReportStore(spark, tmp_path).latest(), *columns) == [
        ("a", 5, 5, 0),
        ("b", 6, 1, 0),
    ]

    latest_df = ingest_documents("other", document(9, "c", 5, {}))
    assert collect_sorted_tuples(latest_df, *columns) == [
        ("a", 5, 5, 1),
        ("b", 7, 2, 0),
        ("c", 9, 1, 0),
    ]
    scanned_partitions = {
        tuple(path.split("/")[-4:-2]) for path in latest_df.inputFiles()
    }
    assert scanned_partitions == {
        (table, f"report_date={day(day_number)}")
        for table in ("reports", "report_index")
        for day_number in (3, 5)
    }


def test_briefing_files_contain_raw_text_and_are_replaced_individually(spark, tmp_path):
    def read_file_states() -> dict:
        return {
            path.stem: (path.read_bytes(), path.stat().st_ino)
            for path in tmp_path.rglob("*.txt")
        }

    texts = [
        (1, 1, "old"),
        (2, 1, "\xa0• **Né** — one\r\n• Two.\rend\n"),
        (3, 2, None),
        (4, 3, " \n"),
        (5, None, "x"),
    ]
    briefings = [
        (briefing_id, document_id, instant(1), text)
        for briefing_id, document_id, text in [*texts, (6, 99, "unknown")]
    ]
    documents = [document(document_id, "a", 1, "{") for document_id in (1, 2, 3, 4)]
    data_dir = append_input_tables(
        tmp_path / "in", insight_documents=documents * 2, briefings=briefings
    )
    items = [{"headline": "Né", "body": "one"}, {"headline": "Two.", "body": ""}]
    assert collect_sorted_tuples(
        jobs.briefing_file_handover(spark, data_dir, tmp_path)
    ) == [
        (1, True, "• **Né** — one\n• Two.\nend", items),
        (2, True, "", []),
        (3, True, "", []),
        (4, False, "", []),
    ]
    initial_states = read_file_states()
    assert {name: state[0] for name, state in initial_states.items()} == {
        "1": texts[1][2].encode(),
        "2": b"",
        "3": b" \n",
    }

    jobs.briefing_file_handover(
        spark,
        append_input_tables(tmp_path / "in", briefings=[(0, 2, instant(2), "later")]),
        tmp_path,
    )
    assert [
        (name, state[0])
        for name, state in read_file_states().items()
        if state != initial_states[name]
    ] == [("2", b"later")]


def test_digest_reads_manual_briefings_and_uses_separate_plain_text_formatting(
    spark, tmp_path
):
    top_videos = [
        {"video_id": "v", "title": "Old", "view_count": 5, "days_since_published": 45.9}
    ]
    body = {
        "top_videos_by_views": top_videos,
        "trending_keywords": [{"word": f"w{rank}"} for rank in range(1, 14)],
    }
    data_dir = append_input_tables(
        tmp_path, insight_documents=[document(7, "a", 1, body), document(8, "b", 1, {})]
    )
    (tmp_path / "briefing_files" / "drafts").mkdir(parents=True)
    texts = {"drafts/7.txt": "Draft", "7.txt": "• Mine\r\n", "notes.txt": "No"}
    for mtime, (name, text) in enumerate(texts.items()):
        (tmp_path / "briefing_files" / name).write_text(text)
        os.utime(tmp_path / "briefing_files" / name, (0, mtime + 1))

    entries_df = jobs.email_digest(spark, data_dir).filter(
        "section != 'keywords' OR position > 11"
    )
    assert collect_sorted_tuples(entries_df, "headline", "detail") == [
        ("Mine", ""),
        ("Old", " · 5 views · 6w ago"),
        ("w12", None),
    ]
    (_, message), (_, message_without_briefing) = collect_sorted_tuples(
        jobs.digest_messages(spark, data_dir), "niche", "body"
    )
    assert (
        "1. Mine" in message
        and "45d ago" in message
        and message.endswith("10. w10")
        and "News" not in message_without_briefing
    )


def test_new_reports_do_not_reshuffle_videos(spark, tmp_path, document_shuffles):
    data_dir = append_input_tables(
        tmp_path,
        video_snapshots=make_snapshots_with_ages(1, 2.0, 20.0) * 2,
        search_keywords=KEYWORDS,
        insight_documents=[],
    )
    metrics = dict(
        collect_sorted_tuples(
            jobs.report_figure_history(spark, data_dir), "figure", "value"
        )
    )
    assert (
        metrics["total_videos"],
        metrics["last_3_days"],
        metrics["last_60_days"],
    ) == (2, 1, 2)
    assert document_shuffles == [0]
