"""Tests that skew-aware windows and joins match the standard ones and distribute hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, last, struct, zeroifnull

from changeloom.operators import running, skew
from changeloom.storage import stage
from tests.support.results import assert_same_rows, collect_rows

N_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Stage skewed rows: a third with key 0, a quarter with a null key, and long runs of null values."""
    return stage(
        spark.range(N_ROWS).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 4 <> 1 THEN id % 500 END AS key",
            "IF(id % 7 = 0 AND id NOT BETWEEN 1000 AND 4500, hash(id) % 100, NULL) AS value",
        )
    )


@pytest.fixture(scope="module")
def names(spark):
    return stage(spark.range(0, 500, 2).selectExpr("id AS key", "string(id) AS name"))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_standard_windows(skewed, keys):
    value = col("value")
    preceding, following = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("id"), desc("id"))
    )
    window_aggs = {
        "last_before": last(value, ignorenulls=True).over(preceding),
        "first_after": last(value, ignorenulls=True).over(following),
        "max_before": F.max(value).over(preceding),
        "min_after": F.min(value).over(following),
        "sum_before": zeroifnull(F.sum(value).over(preceding)),
        "sum_after": zeroifnull(F.sum(value).over(following)),
    }
    chunked_aggs = {name: getattr(running, name)(value) for name in window_aggs}
    actual = running.with_running_aggregates(skewed.rows, keys, ["id"], **chunked_aggs)
    assert_same_rows(
        collect_rows(actual), collect_rows(skewed.rows.withColumns(window_aggs))
    )


def test_hot_key_is_split_across_chunks(skewed):
    sort_key = struct("key", "id")
    chunk_sizes = (
        skew.compute_chunk_bounds(skewed, sort_key)
        .number(skewed.rows, sort_key, "no")
        .groupBy("no")
        .count()
    )
    assert max(row["count"] for row in chunk_sizes.collect()) < N_ROWS / 6


def test_salted_join_matches_unsalted_join(skewed, names):
    hot_keys = skew.hot_keys(skewed, ["key"])
    assert 1 <= hot_keys.count() <= 2
    expected = skewed.rows.join(names.rows, "key", "left")
    assert_same_rows(
        collect_rows(skew.salted_lookup(skewed, names.rows, ["key"])),
        collect_rows(expected),
    )


@pytest.mark.parametrize("limit", [0, 1000])
def test_lookup_matches_left_join_above_and_below_broadcast_threshold(
    skewed, names, limit, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    expected = skewed.rows.join(names.rows, "key", "left")
    assert_same_rows(
        collect_rows(skew.lookup_with_auto_broadcast(skewed.rows, names, ["key"])),
        collect_rows(expected),
    )


def test_quantile_ranges_are_contiguous_and_balanced(skewed):
    ranges = skew.compute_quantile_bounds(skewed, col("id"), 4).number(
        skewed.rows, col("id"), "no"
    )
    range_stats = sorted(
        ranges.groupBy("no").agg(F.min("id"), F.max("id"), count("*")).collect()
    )
    assert [range_no for range_no, *_ in range_stats] == [0, 1, 2, 3]
    for range_no, min_id, max_id, row_count in range_stats:
        assert row_count == max_id - min_id + 1
        assert min_id == pytest.approx(range_no * N_ROWS / 4, abs=5)
