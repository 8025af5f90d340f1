"""Tests that the daily run matches the chained reference queries and resumes after a failure."""

import json

import pytest

from reelpulse.errors import EmptyInputError
from reelpulse.plans import daily_run
from reelpulse.sources.dated import DatePartitionedTable
from reelpulse.sources.progress import ProgressTracker
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    day,
    make_df,
    instant,
    append_input_tables,
    response,
    search,
    list_data_files,
    collect_sorted_tuples,
    video,
)


def expected_series(data_dir, work_dir):
    raw_dir = append_input_tables(
        work_dir / "raw",
        video_snapshots=run_reference_sql("collect_raw_videos", data_dir),
    )
    documents = run_reference_sql("insights_figures", raw_dir)
    report_dates = [document.pop("report_date") for document in documents]
    document_rows = [
        (index, "all", report_dates[index], instant(1), json.dumps(document))
        for index, document in enumerate(documents)
    ]
    series = run_reference_sql(
        "chart_series",
        append_input_tables(work_dir / "documents", insight_documents=document_rows),
    )
    return [
        {"report_date": report_dates[row.pop("document_id")], **row} for row in series
    ]


def test_chart_series_match_reference_sql(spark, sample_dir, tmp_path):
    assert_same_rows(
        daily_run.daily_report_run(spark, sample_dir),
        expected_series(sample_dir, tmp_path),
    )


def test_resumes_after_failure_and_handles_late_responses(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    input_dir = append_input_tables(
        tmp_path / "in",
        search_responses=[
            search(day_number, 1, ["a"], on=day_number) for day_number in (1, 2, 3)
        ],
        video_responses=[
            response(day_number, [video("a", title="robot")], on=day_number)
            for day_number in (1, 2)
        ],
        channel_responses=[],
    )

    def run(**options):
        return collect_sorted_tuples(
            daily_run.daily_report_run(spark, input_dir, output_dir, **options)
            .select("report_date")
            .distinct()
        )

    def read_statuses():
        return [
            status
            for _, status in collect_sorted_tuples(
                spark.read.parquet(f"{output_dir}/run_status"), "report_date", "status"
            )
        ]

    def list_partition_files(day_number):
        stage_outputs = list_data_files(output_dir) - list_data_files(
            output_dir / "run_status"
        )
        return {
            path
            for path in stage_outputs
            if f"report_date={day(day_number)}" in path.parts
        }

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(daily_run, "insights_documents", None)
        run()
    day1_files = list_partition_files(1)
    assert {path.parent.parent.name for path in day1_files} == {"raw", "analyzed"}

    assert run() == [(day(1),), (day(2),)]
    assert day1_files < list_partition_files(1)
    assert read_statuses() == ["ok", "ok", "failed"]

    day1_files = list_partition_files(1)
    append_input_tables(
        tmp_path / "in",
        search_responses=[search(4, 1, [], on=2)],
        video_responses=[response(3, [video("a")], on=3)],
    )
    assert run() == run() == [(day(1),), (day(3),)]
    assert list_partition_files(1) == day1_files
    assert (
        spark.read.parquet(f"{output_dir}/chart_series")
        .filter("report_date = '2025-06-02'")
        .isEmpty()
    )

    day3_files = list_partition_files(3)
    assert run(dates=[day(1)], redo=True) == [(day(1),)]
    assert (
        list_partition_files(1).isdisjoint(day1_files)
        and list_partition_files(3) == day3_files
    )
    assert read_statuses() == ["ok", "failed", "ok"]


def test_reading_stage_with_deleted_data_files_raises(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), "report_date DATE, views INT")
    progress = ProgressTracker({day(1): "first"})
    progress.store(table, make_df(spark, table.schema, [(day(1), 7)]), [day(1)])
    assert progress.pending(table) == [] and ProgressTracker(
        {day(1): "second"}
    ).pending(table) == [day(1)]
    for path in list_data_files(tmp_path):
        path.unlink()
    with pytest.raises(EmptyInputError, match="has lost its rows"):
        progress.read(table, [day(1)])


def test_empty_response_tables_raise(spark, tmp_path):
    with pytest.raises(EmptyInputError, match="No responses"):
        daily_run.daily_report_run(
            spark,
            append_input_tables(
                tmp_path, search_responses=[], video_responses=[], channel_responses=[]
            ),
        )
