"""Tables bucketed by video ID return the same rows as unbucketed tables while avoiding shuffles."""

import re

import pyarrow.parquet as pq
import pytest

from reelpulse.errors import ConfigurationError
from reelpulse.plans.archive.jobs import bucket_snapshot_archive
from reelpulse.plans.collection.jobs import collect_into_buckets, collect_raw_videos
from reelpulse.plans.collection.store import CollectionStore
from reelpulse.registry import discover_jobs
from reelpulse.settings import Settings
from reelpulse.sources.tables import read_snapshots
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    day,
    append_input_tables,
    response,
    search,
    make_snapshot,
    list_data_files,
    collect_sorted_tuples,
    video,
)


@pytest.fixture(scope="module")
def session(spark):
    """Create a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def bucketed_dir(session, odd_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("bucketed") / "with space")
    bucket_snapshot_archive(session, odd_dir, output_dir, buckets=4)
    return output_dir


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["video_metrics", "title_words", "video_daily_gains", "title_changes"]
)
def test_deduplication_and_per_video_windows_avoid_shuffle(
    session, odd_dir, bucketed_dir, capsys, name
):
    result_df = discover_jobs()[name](session, bucketed_dir)
    assert "Exchange" not in capture_query_plan(result_df, capsys)
    assert_same_rows(result_df, run_reference_sql(name, odd_dir))


def test_video_id_filter_prunes_to_one_bucket(session, bucketed_dir, capsys):
    snapshot_counts_df = (
        read_snapshots(session, bucketed_dir)
        .filter("video_id = 'a'")
        .groupBy("video_id")
        .count()
    )
    assert "SelectedBucketsCount: 1 out of 4" in capture_query_plan(
        snapshot_counts_df, capsys
    )


def test_rerun_overwrites_only_its_partitions_and_rejects_bucketing_mismatch(
    spark, tmp_path
):
    data_dir = append_input_tables(
        tmp_path / "in", video_snapshots=[make_snapshot("a", 1), make_snapshot("a", 2)]
    )
    bucket_snapshot_archive(spark, data_dir, tmp_path, buckets=2)
    result_df = bucket_snapshot_archive(
        spark,
        append_input_tables(
            tmp_path / "new", video_snapshots=[make_snapshot("b", 2)] * 2
        ),
        tmp_path,
    )
    assert collect_sorted_tuples(result_df, "video_id", "last_date") == [
        ("a", day(1)),
        ("b", day(2)),
    ]
    with pytest.raises(ConfigurationError, match="has 2 buckets"):
        bucket_snapshot_archive(spark, data_dir, tmp_path, buckets=3)
    with pytest.raises(ConfigurationError, match="without buckets"):
        bucket_snapshot_archive(spark, data_dir, data_dir)


def test_hits_details_join_avoids_shuffle_and_pushes_down_lookback_filter(
    session, odd_dir, tmp_path, capsys
):
    collect_into_buckets(session, odd_dir, tmp_path, buckets=2)
    store = CollectionStore(session, tmp_path)
    settings = Settings(lookback_days=20, hits_per_keyword=70)
    plan = capture_query_plan(store.found_videos(settings), capsys)
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    assert re.search(
        r"PushedFilters: .*Or\(LessThanOrEqual\(age,20.0\),IsNull\(age\)\)", plan
    )

    raw_df = store.raw_videos(settings)
    assert_same_rows(raw_df, collect_raw_videos(session, odd_dir, settings=settings))
    assert not raw_df.filter("days_since_published = 0").isEmpty()
    for path in list_data_files(tmp_path / "collected" / "details"):
        timestamps = (
            pq.read_table(path, coerce_int96_timestamp_unit="us")["published_ts"]
            .drop_null()
            .to_pylist()
        )
        assert timestamps == sorted(timestamps)


def test_later_empty_search_clears_stored_partition(spark, tmp_path):
    response_tables = {
        "search_responses": [search(1, 1, ["a"])],
        "video_responses": [response(1, [video("a")])],
    }
    assert (
        collect_into_buckets(
            spark,
            append_input_tables(
                tmp_path / "in", **response_tables, channel_responses=[]
            ),
            tmp_path,
        ).count()
        == 1
    )
    assert collect_into_buckets(
        spark,
        append_input_tables(tmp_path / "in", search_responses=[search(2, 1, [])]),
        tmp_path,
    ).isEmpty()
