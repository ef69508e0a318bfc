"""Test source mixing against a reference scheduler and check the error bound on every prefix."""

import re
from collections import Counter
from contextlib import redirect_stdout
from fractions import Fraction
from io import StringIO
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import assert_extra_columns_survive, with_clashing_columns
from tests.support import create_df, largest_task_share
from tierwatch.llm.mixing import (
    earliest_deadline_order,
    mix_sources,
    temperature_weights,
    to_integer_shares,
)

SCHEMA = "doc_id long, source string, text string"


def reference_schedule(weights, num_slots):
    """Return the (source, release, deadline) of each slot in an earliest-deadline-first schedule."""
    counts, schedule = Counter(), []
    for slot in range(num_slots):
        windows = [
            (
                ceil((counts[source] + 1) / weight),
                source,
                floor(counts[source] / weight),
            )
            for source, weight in enumerate(weights)
        ]
        deadline, source, release = min(
            window for window in windows if window[2] <= slot
        )
        counts[source] += 1
        schedule.append((source, release, deadline))
    return schedule


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_target_share(shares):
    period = sum(shares)
    schedule = list(earliest_deadline_order(shares, 0, period))
    for source, share in enumerate(shares):
        slots = [slot for slot_source, *_, slot in schedule if slot_source == source]
        for end in range(period + 1):
            assert (
                abs(sum(slot < end for slot in slots) * period - end * share) < period
            )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 999), min_size=1, max_size=8),
    st.integers(0, 99),
)
def test_schedule_can_be_computed_from_any_offset(shares, start):
    expected = reference_schedule(
        [Fraction(share, sum(shares)) for share in shares], start + 20
    )
    actual = earliest_deadline_order(shares, start, start + 20)
    assert [
        (source, release, due) for source, _, release, due, _ in actual
    ] == expected[start:]


def test_long_mixture_stays_within_one_block_of_target_weights(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "string(id % 2) AS source", "'' AS text"
    )
    weights = {"0": 0.3000049, "1": 0.6999951}
    length = 500_000
    mixture = mix_sources(docs, weights, length, block_size=1)
    actual = (
        mixture.select("position", "source", "target_weight")
        .toArrow()
        .sort_by("position")
    )
    assert actual["position"].to_pylist() == list(range(length))
    running_count = (actual["source"].to_numpy() == "0").cumsum()
    assert (
        abs(running_count - weights["0"] * (actual["position"].to_numpy() + 1)).max()
        < 1
    )
    assert set(actual["target_weight"].to_pylist()) == set(weights.values())


def test_integer_shares_are_exact_and_never_round_to_zero():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2] and to_integer_shares(
        [1 / 3] * 3
    ) == [1, 1, 1]
    assert to_integer_shares([1, 1e-9]) == [10**9, 1]


def test_mixture_follows_schedule_and_upsamples_small_sources(either_spark):
    docs = [(n, "big", "text") for n in range(200)] + [(300, "unwanted", "text")]
    docs += [(None, "small", None), (201, "small", ""), (201, "small", "")]
    docs += [(202, None, "x" * 10**6)]
    df = with_clashing_columns(create_df(either_spark, SCHEMA, docs)).withColumn(
        "slot", F.lit(0)
    )
    weights = {"big": 5, "small": 3, None: 2, "unwanted": 0, "absent": 9}

    actual = (
        mix_sources(df, weights, length=100, block_size=3).orderBy("position").collect()
    )

    schedule = reference_schedule([Fraction(n, 10) for n in (5, 3, 2)], 34)
    schedule = [
        (("big", "small", None)[source], *window) for source, *window in schedule
    ]
    assert [
        (row.position, row.slot, (row.source, row.release, row.deadline))
        for row in actual
    ] == [(n, n // 3, schedule[n // 3]) for n in range(100)]
    big_ids = [row.doc_id for row in actual if row.source == "big"]
    assert len(set(big_ids)) == len(big_ids) and big_ids != sorted(big_ids)
    small_rows = [(row.doc_id, row.epoch) for row in actual if row.source == "small"]
    assert Counter(small_rows[:3]) == {(None, 0): 1, (201, 0): 2}
    assert small_rows == [
        (small_rows[n % 3][0], n // 3) for n in range(len(small_rows))
    ]
    assert_extra_columns_survive(actual)


def test_skewed_source_is_downweighted_and_spread_across_partitions(spark_at_scale):
    source_expr = "if(id < 3600, 'hot', 'cold') AS source"
    docs = spark_at_scale.range(4000).selectExpr(
        "id AS doc_id", source_expr, "'' AS text"
    )
    mixture = mix_sources(docs, temperature_weights(docs))
    assert dict(mixture.groupBy("source").count().collect()) == {
        "hot": 3000,
        "cold": 1000,
    }
    assert largest_task_share(mixture) < 0.5


def test_texts_are_shuffled_and_sorted_once(spark_at_scale):
    docs = create_df(
        spark_at_scale, SCHEMA, [(n, f"s{n % 3}", "text") for n in range(30)]
    )
    mixture = mix_sources(docs, temperature_weights(docs))
    with redirect_stdout(StringIO()) as plan:
        mixture.explain("formatted")
    operators = re.findall(
        r"\(\d+\) (Sort|Exchange)\b.*\nInput.*\brow#", plan.getvalue()
    )
    assert operators == ["Exchange", "Sort"]


def test_empty_input_returns_no_rows_and_negative_weights_raise(spark):
    empty_df = create_df(spark, SCHEMA, [])
    assert mix_sources(empty_df, temperature_weights(empty_df)).collect() == []
    with pytest.raises(ValueError, match="weights"):
        mix_sources(empty_df, {"a": -1})
