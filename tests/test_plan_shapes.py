"""Tests for the physical plan properties required to scale to large inputs."""

import re

import pytest

from reelpulse.operators import collection, metrics
from reelpulse.operators.insights import DOCUMENT_INPUT_COLUMNS, insights_documents
from reelpulse.operators.joins import lookup_join
from reelpulse.registry import discover_jobs
from reelpulse.sources.responses import read_parsed_responses
from reelpulse.sources.tables import read_snapshots
from tests.support import day, append_input_tables, make_snapshot, collect_sorted_tuples

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, *, run=False):
        if run:
            df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_plan


def test_core_plans_stay_in_the_jvm_and_use_equi_joins(spark, sample_dir, plan_of):
    videos_df = metrics.get_daily_videos(
        read_snapshots(spark, sample_dir), *DOCUMENT_INPUT_COLUMNS, "views_per_day"
    )
    raw_df = collection.raw_videos(read_parsed_responses(spark, sample_dir))
    for df in (
        insights_documents(videos_df),
        metrics.with_video_ranks(videos_df),
        raw_df,
    ):
        assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan_of(df))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("upload_trend", {"report_date", "video_id", "days_since_published"}),
        ("quota_usage", {"response_id", "fetched_at", "http_status"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, plan_of, name, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", plan_of(JOBS[name](spark, sample_dir))
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


@pytest.mark.parametrize(
    "name",
    [
        "summary_stats",
        "video_ranks",
        "engagement_outlier",
        "rank_movers",
        "channel_leaderboard",
    ],
)
def test_branches_reuse_deduplication_shuffle(spark, sample_dir, plan_of, name):
    shuffles = re.findall(
        r"- Exchange hashpartitioning\((.*)",
        plan_of(JOBS[name](spark, sample_dir), run=True),
    )
    assert sum("report_date" in keys and "video_id" in keys for keys in shuffles) == 1


def test_insights_use_six_scans_and_hash_aggregation(spark, sample_dir, plan_of):
    plan = plan_of(
        insights_documents(metrics.with_metrics(read_snapshots(spark, sample_dir)))
    )
    assert plan.count("FileScan") == 6
    assert set(re.findall(r"(\w+)Aggregate.*partial_sum\(cast\(view_count", plan)) == {
        "Hash"
    }


def test_responses_are_parsed_once_and_limited_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["video_details"](spark, sample_dir))
    (parse_step,) = (step for step in plan.splitlines() if "from_json" in step)
    assert parse_step.count("StructField(unread") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "EqualTo(report_date,2025-06-01)" in plan_of(
        read_snapshots(spark, sample_dir, [day(1)])
    )


def test_channel_leaderboard_uses_hash_aggregation(spark, sample_dir, plan_of):
    aggregate_types = re.findall(
        r"(\w+)Aggregate.*sum\(",
        plan_of(JOBS["channel_leaderboard"](spark, sample_dir)),
    )
    assert set(aggregate_types) == {"Hash"}


def test_ranking_shuffles_text_columns_once(session, sample_dir, capsys):
    metrics.build_analyzed_table(
        metrics.with_metrics(read_snapshots(session, sample_dir))
    ).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert sum(" title#" in columns for columns in shuffle_inputs) == 1


def test_video_ranks_split_skewed_partitions(session, tmp_path, plan_of):
    session.range(0, 90_000, numPartitions=8).selectExpr(
        "DATE '2025-06-01' AS report_date",
        "md5(string(id)) AS video_id",
        "IF(id % 3 = 0, 0, id) AS view_count",
        "pmod(xxhash64(id), 9999) AS like_count",
    ).write.parquet(f"{tmp_path}/video_snapshots.parquet")
    assert (
        plan_of(JOBS["video_ranks"](session, str(tmp_path)), run=True).count(
            "skew=true"
        )
        == 3
    )


@pytest.fixture
def session(spark):
    """Return a session configured to plan small inputs as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.shuffle.partitions", 40)
    return session


def test_skew_join_applies_when_lookup_is_grouped_by_join_key(session, plan_of):
    skewed_df = session.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    assert "skew=true" in plan_of(
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"]), run=True
    )


def test_cube_computes_subtotals_after_last_shuffle(spark, tmp_path, plan_of):
    snapshots = [
        make_snapshot(
            "a",
            channel_title="Alpha",
            search_keyword="robot",
            days_since_published=1.0,
            view_count=1,
        ),
        make_snapshot(
            "b",
            channel_title="Alpha",
            search_keyword="robot",
            days_since_published=20.0,
            view_count=2,
        ),
        make_snapshot(
            "c", channel_title="Alpha", days_since_published=1.0, view_count=4
        ),
        make_snapshot("d", days_since_published=99.0, view_count=8),
    ]
    cube_df = JOBS["performance_cube"](
        spark, append_input_tables(tmp_path, video_snapshots=snapshots * 2)
    )
    plan = plan_of(cube_df, run=True)
    assert (
        "Expand" not in plan
        and "ReusedExchange" in plan
        and plan.index("Generate inline") < plan.index("Exchange")
    )
    columns = (
        "level",
        "search_keyword",
        "recency",
        "video_count",
        "channel_count",
        "total_views",
    )
    assert set(
        collect_sorted_tuples(cube_df.filter("level IN (3, 5, 7)"), *columns)
    ) == {
        (3, "robot", None, 2, 1, 3),
        (3, None, None, 2, 1, 12),
        (5, None, "week", 2, 1, 5),
        (5, None, "month", 1, 1, 2),
        (5, None, "older", 1, 0, 8),
        (7, None, None, 4, 1, 15),
    }
