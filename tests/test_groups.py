"""Tests that bucketing splits only large groups across partitions and does not change the documents."""

import pytest

from reelpulse.operators import groups, insights
from reelpulse.operators.insights import (
    DOCUMENT_INPUT_COLUMNS,
    insights_documents,
    build_niche_documents,
)
from reelpulse.operators.niches import (
    NICHE_DAY_KEYS,
    niche_videos,
    count_rows_per_search,
    with_niche,
)
from reelpulse.settings import Settings
from tests.support import (
    assert_same_rows,
    make_df,
    make_snapshot,
    collect_sorted_tuples,
)


@pytest.fixture
def tables(spark, monkeypatch):
    """Return synthetic snapshots and keywords: 54 videos in a large niche and 6 in a small one, each duplicated."""
    monkeypatch.setattr(groups, "LARGEST_WHOLE_GROUP", 20)
    monkeypatch.setattr(groups, "ROWS_PER_BUCKET", 30)
    rows = [
        make_snapshot(
            f"v{index}",
            search_keyword="robot" if index % 10 else "chess",
            title=("Robot arms tutorial", "Opening moves", "Arms race", None)[
                index % 4
            ],
            channel_title=f"Channel {index % 13}" if index % 7 else None,
            view_count=index % 9 * 500,
            like_count=index,
            subscriber_count=index,
            days_since_published=index * 2.0,
        )
        for index in range(60)
    ]
    keywords = [(1, "robot", "robots"), (2, "chess", "games")]
    return make_df(spark, "video_snapshots", rows * 2), make_df(
        spark, "search_keywords", keywords
    )


def test_only_large_groups_are_split_across_partitions(tables):
    df = with_niche(*tables)
    bucketed_df = groups.GroupBuckets(df, NICHE_DAY_KEYS).deal(df, "video_id")
    partition_niches = [
        niche
        for niche, _ in set(
            collect_sorted_tuples(
                bucketed_df.selectExpr("niche", "spark_partition_id()")
            )
        )
    ]
    assert (
        partition_niches.count("games") == 1 and partition_niches.count("robots") >= 4
    )


def test_preaggregated_counts_give_same_bucket_layout_as_raw_rows(tables):
    snapshots_df, keywords_df = tables
    row_buckets = groups.GroupBuckets(
        with_niche(snapshots_df, keywords_df), NICHE_DAY_KEYS
    )
    count_buckets = groups.GroupBuckets(
        with_niche(count_rows_per_search(snapshots_df), keywords_df),
        NICHE_DAY_KEYS,
        "row_count",
    )
    assert (count_buckets.count, count_buckets.large) == (
        row_buckets.count,
        row_buckets.large,
    ) and len(count_buckets.large) == 1


def test_bucketed_documents_match_unbucketed_for_small_and_large_niches(spark, tables):
    expected_df = insights_documents(
        niche_videos(*tables, *DOCUMENT_INPUT_COLUMNS), NICHE_DAY_KEYS
    )
    catalog_before = spark.catalog.listTables()
    with build_niche_documents(*tables) as documents_df:
        assert_same_rows(
            documents_df.drop("generated_at"), expected_df.drop("generated_at")
        )
        assert len(set(collect_sorted_tuples(documents_df, "generated_at"))) == 1
    assert spark.catalog.listTables() == catalog_before


def test_unsplit_groups_scan_titles_once_and_break_ties_like_split_groups(
    spark, monkeypatch, capsys
):
    def record_scan_count(
        group_keys, stats_df, top_videos_df, words_df, original=insights.side_by_side
    ):
        words_df.explain()
        scan_counts.append(capsys.readouterr().out.count("FileScan"))
        return original(group_keys, stats_df, top_videos_df, words_df)

    # Synthetic videos covering one ID with two titles, null IDs, and missing titles and view counts.
    videos = [
        ("z", "Zebra yak zebra", 9),
        ("b", "Owl newt", 5),
        ("a", "Wolf bee", 5),
        ("a", "The viper ant", 5),
        (None, "Cat asp", 5),
        (None, "Dog", 5),
        ("c", "Eel cat", None),
        ("d", None, 7),
        ("e", "", 7),
    ]
    rows = [
        make_snapshot(video_id, search_keyword="zoo", title=title, view_count=views)
        for video_id, title, views in videos
    ]
    tables = make_df(spark, "video_snapshots", rows * 2), make_df(
        spark, "search_keywords", [(1, "zoo", "animals")]
    )
    settings = Settings(top_keywords=10)
    scan_counts = []
    split_df = insights_documents(
        niche_videos(*tables, *DOCUMENT_INPUT_COLUMNS), NICHE_DAY_KEYS, settings
    )
    monkeypatch.setattr(insights, "side_by_side", record_scan_count)
    with build_niche_documents(*tables, settings) as unsplit_df:
        assert_same_rows(
            unsplit_df.select("trending_keywords"), split_df.select("trending_keywords")
        )
        assert collect_sorted_tuples(unsplit_df, "trending_keywords.word") == [
            ("zebra cat yak wolf bee viper ant owl newt dog".split(),)
        ]
    assert scan_counts == [1]


def test_empty_snapshots_produce_no_documents(spark, tables):
    with build_niche_documents(
        make_df(spark, "video_snapshots", []), tables[1]
    ) as documents_df:
        assert documents_df.isEmpty()
