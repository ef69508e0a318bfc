"""Test column expressions against exact arithmetic in Python."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df, rows
from tierwatch.functions import dates, labels, numbers, text

amounts = st.decimals(-(10**15), 10**15, places=2) | st.decimals(-9, 9, places=2)


def evaluate(spark, expression, schema, *inputs):
    """Evaluate an expression for each input row. Single-column rows may be passed as scalars."""
    data = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [value for (value,) in rows(create_df(spark, schema, data), expression)]


def round_half_away(value, digits):
    magnitude = Fraction(floor(abs(value) * 10**digits + Fraction(1, 2)), 10**digits)
    return magnitude if value >= 0 else -magnitude


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.tuples(amounts, amounts), min_size=20, max_size=40), st.integers(0, 4)
)
@example([(Decimal("49999999.99"), Decimal(10**10)), (Decimal(-1), Decimal(200))], 2)
def test_rounded_ratio_is_exact(spark, pairs, digits):
    ratio = numbers.rounded_ratio(F.col("a"), F.col("b"), digits)
    expected = [
        round_half_away(Fraction(a) / Fraction(b), digits) if b else None
        for a, b in pairs
    ]
    assert (
        evaluate(spark, ratio, "a decimal(18,2), b decimal(18,2)", *pairs) == expected
    )


def test_score_rounding_and_formatting_match_numpy_and_python(spark):
    value = F.col("id") / 1000
    actual = rows(
        spark.range(100_001),
        numbers.round_half_even(value, 2),
        text.format_one_decimal(value),
    )
    grid = np.arange(100_001) / 1000
    assert actual == [(r, f"{x:.1f}") for x, r in zip(grid, grid.round(2), strict=True)]


def test_exact_ratio_returns_identical_doubles_for_equal_means(spark):
    totals = [(Decimal("80.10") * count, count) for count in range(1, 200)]
    mean = numbers.exact_ratio(F.col("total"), F.col("count"))
    assert set(evaluate(spark, mean, "total decimal(18,2), count long", *totals)) == {
        80.1
    }


@pytest.mark.parametrize(("invert", "wanted"), [(False, 25.0), (True, 75.0)])
def test_minmax_scale(spark, invert, wanted):
    scaled = numbers.minmax_scale(F.col("x"), F.col("low"), F.col("high"), invert)
    cases = [(3, 2, 6), (None, 2, 6), (4, 4, 4), (None, 4, 4), (None, None, None)]
    actual = evaluate(spark, scaled, "x int, low int, high int", *cases)
    assert actual == [wanted, None, 50, 50, None]


def test_format_whole_dollars_rounds_half_to_even(spark):
    values = [*map(Decimal, ("1234567.50", "1234.50", "-1200.49", "0.50")), None]
    actual = evaluate(
        spark, text.format_whole_dollars(F.col("x")), "x decimal(28,2)", *values
    )
    assert actual == ["$1,234,568", "$1,234", "$-1,200", "$0", None]


def test_match_name_ignores_case_spacing_and_width_but_not_accents(spark):
    cases = {
        "A.C.M.E.  Co_1": "acmeco1",
        "ＡＣＭＥ Co ①": "acmeco1",
        "Acmé ﬁne": "acméfine",
        "化成 ٣\n": "化成٣",
        "…": "",
        None: None,
    }
    assert evaluate(spark, text.match_name(F.col("x")), "x string", *cases) == list(
        cases.values()
    )


def test_score_thresholds_are_inclusive_and_null_is_low(spark):
    scores = (60.0, 59.99, 40.0, 39.99, 25.0, 24.99, None)
    tiers = evaluate(spark, labels.risk_tier(F.col("x")), "x double", *scores)
    assert (
        " ".join(tier.split()[1] for tier in tiers)
        == "CRITICAL HIGH HIGH MEDIUM MEDIUM LOW LOW"
    )


def test_audit_thresholds_are_exclusive_and_null_is_not_uncertified(spark):
    flag = labels.compliance_flag(F.col("status"), F.col("age"))
    cases = [("None", 0), ("none", 366), (None, 365), ("FDA", 180), (None, None)]
    actual = evaluate(spark, flag, "status string, age int", *cases)
    assert actual == [*labels.COMPLIANCE_FLAGS, labels.COMPLIANT]


def test_durations_ignore_daylight_saving(spark_at_scale):
    seconds = dates.seconds_between(F.col("a"), F.col("b"))
    dst_transition = (datetime(2025, 3, 9, 1), datetime(2025, 3, 9, 4, 0, 0, 1))
    actual = evaluate(
        spark_at_scale, seconds, "a timestamp_ntz, b timestamp_ntz", dst_transition
    )
    assert actual == [Decimal("10800.000001")]


def test_month_ends_before_excludes_given_date():
    assert dates.month_ends_before(date(2024, 3, 31), 3) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
