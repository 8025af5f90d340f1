"""Tests that distributed ranks and quantiles match in-memory reference results."""

import random
import statistics

import numpy as np
import pytest

from reelpulse.operators import ordering
from tests.support import make_df, records, collect_sorted_tuples


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {
        "long tail": [int(rng.lognormvariate(8, 3)) for _ in range(3001)],
        "one hot value": [0] * 1000 + [rng.randint(-50, 50) for _ in range(2000)],
        "one band": [10**12 + rng.randint(0, 500) for _ in range(400)],
        "far apart": [1, 10**15],
        "extremes": [-(2**63), 2**63 - 1, 2**63 - 2, None],
        None: [7],
        "only nulls": [None, None],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    pairs = [(name, value) for name, values in groups.items() for value in values]
    return make_df(spark, "name STRING, views BIGINT", pairs).repartition(5)


def test_ranks_match_sorted_list(rows, groups):
    sorted_values = {
        name: sorted((value for value in values if value is not None), reverse=True)
        for name, values in groups.items()
    }
    ranked = collect_sorted_tuples(ordering.with_ranks(rows, ["name"], rank="views"))
    assert len(ranked) == sum(map(len, groups.values()))
    assert all(
        rank == (None if value is None else sorted_values[name].index(value) + 1)
        for name, value, rank in ranked
    )


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.9, 1.0])
def test_quantiles_match_numpy(rows, groups, fraction):
    quantiles_by_group = {
        row["name"]: row
        for row in records(ordering.quantile(rows, ["name"], "views", fraction))
    }
    assert quantiles_by_group.pop("only nulls", {}).get("quantile") is None
    assert len(quantiles_by_group) == len(groups) - 1
    for name, row in quantiles_by_group.items():
        values = [value for value in groups[name] if value is not None]
        assert row["quantile"] == pytest.approx(
            np.quantile(np.array(values, float), fraction), rel=1e-12
        )
        assert (row["total"], row["above"]) == (
            len(values),
            sum(value > row["lower"] for value in values),
        )


def test_weighted_median(spark):
    weighted_rows = [("a", 0.0, 3), ("a", 2.5, 1), ("a", 900.0, 2)]
    expected = statistics.median(
        value for _, value, weight in weighted_rows for _ in range(weight)
    )
    df = make_df(spark, "name STRING, gap DOUBLE, times BIGINT", weighted_rows)
    assert collect_sorted_tuples(
        ordering.compute_median(df, ["name"], "gap", "middle", weight="times")
    ) == [("a", expected)]


def test_top_values_limit_counts_distinct_values(spark):
    df = make_df(
        spark, "name STRING, views BIGINT", [("a", 9)] * 50 + [("a", 8), ("a", 7)]
    )
    assert collect_sorted_tuples(
        ordering.filter_top_values(df, ["name"], "views", 2).distinct()
    ) == [("a", 8), ("a", 9)]
