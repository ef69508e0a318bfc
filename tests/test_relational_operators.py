"""Tests for correctness and skew handling of joins, running aggregates, quantiles and intervals."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import LARGE_INPUT_SETTINGS
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    largest_task_share,
    rows,
)
from tierwatch.operators import ordered
from tierwatch.operators.intervals import asof_join, sum_over_ranges, with_run_start
from tierwatch.operators.joins import skew_join, tiled_join
from tierwatch.operators.quantiles import exact_quantiles


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with enough shuffle partitions to expose data skew."""
    session = spark.newSession()
    for key, value in {
        **LARGE_INPUT_SETTINGS,
        "spark.sql.shuffle.partitions": "32",
    }.items():
        session.conf.set(key, value)
    return session


def skewed_rows(spark, num_rows):
    """Build a DataFrame where a third of the rows have key 0 and a third have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 500).cast("int")
    return spark.range(num_rows, numPartitions=32).withColumn("key", key)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark_at_scale, how, nulls_match):
    fact_df = skewed_rows(spark_at_scale, 900)
    labels = [
        (0, "hot"),
        (0, "hot again"),
        (None, "none"),
        (4, "cold"),
        (9999, "unused"),
    ]
    dim_df = create_df(spark_at_scale, "key long, label string", labels)
    condition = (
        fact_df.key.eqNullSafe(dim_df.key) if nulls_match else fact_df.key == dim_df.key
    )

    joined_df = skew_join(fact_df, dim_df, "key", how, nulls_match=nulls_match)

    assert_same_rows(
        rows(joined_df), rows(fact_df.join(dim_df, condition, how).drop(dim_df.key))
    )


def test_skew_join_balances_partitions(wide_spark):
    fact_df = skewed_rows(wide_spark, 60_000)
    counts_df = fact_df.groupBy("key").count()
    assert largest_task_share(fact_df.join(counts_df, "key")) > 0.5
    assert largest_task_share(skew_join(fact_df, counts_df, "key")) < 0.12


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be spread"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_tiled_join_handles_skew_on_both_sides(wide_spark):
    left = skewed_rows(wide_spark, 600)
    right = skewed_rows(wide_spark, 450).withColumnRenamed("id", "other")
    joined_df = tiled_join(left, right, "key", tile_rows=15)
    assert sorted(rows(joined_df, "id", "other")) == sorted(
        rows(left.join(right, "key"), "id", "other")
    )
    assert largest_task_share(joined_df) < 0.12


def test_tiled_join_distributes_large_output_of_small_inputs(spark):
    hot_rows = [(row_id, 0) for row_id in range(300)]
    left, right = (
        create_df(spark, f"{name} int, key int", hot_rows).coalesce(1) for name in "ab"
    )
    assert largest_task_share(tiled_join(left, right, "key", tile_rows=20)) < 0.4


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(either_spark, keys):
    value = F.nullif(F.hash("id") % 7, F.lit(3))
    df = skewed_rows(either_spark, 1500)
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.count("*").over(preceding_window),
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value * F.col("id")).over(preceding_window),
        F.min(value).over(preceding_window),
        F.zeroifnull(F.sum(value).over(Window.partitionBy(*keys))),
    )

    actual_df = ordered.with_running_aggregates(
        df,
        keys,
        [F.desc("id")],
        position=ordered.rows_before(),
        total=ordered.sum_before(value),
        greatest=ordered.max_before(value * F.col("id")),
        least=ordered.min_before(value),
        whole=ordered.group_sum(value),
    )

    assert_same_rows(rows(actual_df), rows(expected_df))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_split_large_groups_across_tasks(wide_spark, keys):
    df = skewed_rows(wide_spark, 60_000)
    ranked_df = ordered.with_running_aggregates(
        df, keys, ["id"], position=ordered.rows_before()
    )
    assert largest_task_share(ranked_df.filter("position >= 0")) < 0.2


@pytest.mark.parametrize("count", [3, 1001])
def test_top_per_group(spark_at_scale, count):
    top = ordered.top_per_group(
        skewed_rows(spark_at_scale, 6000), ["key"], ["id"], count, "rank"
    )
    assert sorted(
        rows(top.filter("key = 0 AND id % 3 = 0 AND id < 9"), "id", "rank")
    ) == [
        (0, 1),
        (3, 2),
        (6, 3),
    ]
    assert top.filter("key IS NULL").count() == count


def test_exact_quantiles_match_numpy(either_spark):
    rng = Random(1)
    groups = {
        size: [rng.randint(-5, size) for _ in range(size)]
        for size in (1, 2, 3, 8, 9, 400)
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"low": 0, "q1": 0.25, "median": 0.5, "high": 1}
    actual_df = exact_quantiles(
        create_df(either_spark, "key int, x int", data), ["key"], "x", **quantiles
    )
    assert collect_by_key(actual_df, "key", "value_count", *quantiles) == {
        key: (key, *np.quantile(values, list(quantiles.values())))
        for key, values in groups.items()
    }


def test_with_run_start_merges_overlapping_or_touching_intervals(either_spark):
    rng = Random(2)
    starts = [rng.randrange(900) for _ in range(300)]
    spans = [
        (n % 2, start, start + rng.choice((0, 1, 3, 25)))
        for n, start in enumerate(starts)
    ]
    spans += spans[:40]

    def find_run_start(key, start):
        earlier_starts = [
            a for span_key, a, b in spans if span_key == key and a < start <= b
        ]
        return find_run_start(key, min(earlier_starts)) if earlier_starts else start

    actual_df = with_run_start(
        create_df(either_spark, "key int, a int, b int", spans), ["key"], "a", "b"
    )
    assert_same_rows(
        rows(actual_df), [(*span, find_run_start(*span[:2])) for span in spans]
    )


def test_sum_over_ranges_matches_brute_force(either_spark):
    rng = Random(3)
    days = [
        date(1, 1, 1),
        date(9999, 12, 31),
        *(date(2025, 1, 1) + timedelta(n) for n in range(20)),
    ]
    events = [(rng.choice((None, "a")), rng.choice(days), n - 50) for n in range(200)]
    ranges = [
        (n, rng.choice((None, "a", "b")), *rng.choices(days, k=2)) for n in range(150)
    ]

    actual_df = sum_over_ranges(
        create_df(
            either_spark, "id int, key string, first_day date, last_day date", ranges
        ),
        create_df(either_spark, "key string, day date, amount int", events),
        ["key"],
        "id",
        ["amount"],
    )

    assert collect_by_key(actual_df, "id", "amount") == {
        range_id: sum(
            amount
            for event_key, day, amount in events
            if event_key == key and first <= day <= last
        )
        for range_id, key, first, last in ranges
    }


def test_asof_join_returns_effective_version(either_spark):
    versions = [
        ("a", date(2019, 5, 1), 1),
        ("a", date(2024, 1, 1), 2),
        ("b", date(2020, 2, 2), 3),
    ]
    expected = {
        ("a", date(2019, 4, 30)): None,
        ("a", date(2019, 5, 1)): 1,
        ("a", date(2023, 12, 31)): 1,
        ("a", date(2024, 1, 1)): 2,
        ("b", date(9999, 1, 1)): 3,
        ("a", None): None,
        (None, date(2024, 1, 1)): None,
    }
    df = asof_join(
        create_df(either_spark, "key string, day date", list(expected) * 20),
        create_df(either_spark, "key string, valid_from date, level int", versions),
        "key",
        "day",
    )
    assert_same_rows(
        rows(df, "key", "day", "level"), [(*k, v) for k, v in expected.items()] * 20
    )
