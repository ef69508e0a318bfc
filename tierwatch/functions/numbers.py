"""Arithmetic that is deterministic regardless of partitioning.

Amounts and metrics are summed as decimals or integers and cast to double for the final division.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_PRECISION_DECIMAL = "decimal(38,2)"


def to_hundredths(score_col: str) -> Column:
    """Convert a two-decimal score to integer hundredths so that it sums exactly."""
    return F.rint(F.col(score_col) * 100).cast("long")


def exact_ratio(total: Column, count: Column) -> Column:
    """Return the double nearest to `total / count`, for a total with at most two decimal places.

    Both operands are scaled to integers before dividing, so equal ratios give identical doubles.
    """
    return F.try_divide(F.rint(total.cast("double") * 100), count * 100)


def exact_mean(column: str | Column) -> Column:
    """Aggregate an integer or two-decimal column to its mean, or null if there are no values."""
    return exact_ratio(F.sum(column), F.count(column))


def score_fraction(weight: Column | int = 1) -> tuple[Column, Column]:
    """Aggregate non-null scores to the integer numerator and denominator of their weighted mean."""
    valid_weight = F.when(F.col("composite_score").isNotNull(), weight)
    return F.sum(to_hundredths("composite_score") * weight), F.sum(valid_weight) * 100


def mean_score() -> Column:
    """Aggregate non-null scores to their mean, or null if there are none."""
    return F.try_divide(*score_fraction())


def sum_or_zero(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null if there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return F.try_divide(part.cast("double"), total.cast("double")) * 100


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double by scaling it first, as NumPy does; `bround` differs on near-ties."""
    return F.rint(value * 10**digits) / 10**digits


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the exact quotient as a decimal, rounded half away from zero to at most six places.

    Decimal division already rounds, and double rounding would misround values just below a tie.
    To avoid that, add half a step and truncate. Both inputs may have up to two decimal places.
    Returns null if the denominator is zero.
    """
    numerator = numerator.cast(_MAX_PRECISION_DECIMAL)
    denominator = denominator.cast(_MAX_PRECISION_DECIMAL)
    half_step = F.when(numerator < 0, -1).otherwise(1) * F.abs(denominator)
    shifted = numerator * (2 * 10**digits) + half_step
    step = denominator * 2
    return F.try_divide(shifted - F.try_mod(shifted, step), step * 10**digits)


def minmax_scale(
    value: Column, min_value: Column, max_value: Column, invert: bool = False
) -> Column:
    """Min-max scale a value to 0-100. Returns 50 if the bounds are equal, even for a null value."""
    scaled = (value - min_value) / (max_value - min_value) * 100
    return F.when(max_value == min_value, 50.0).otherwise(
        100 - scaled if invert else scaled
    )


def spend_share(spend: Column, total_spend: Column) -> Column:
    """Return the percentage of total spend to two decimal places, or null if the total is zero."""
    return rounded_ratio(spend * 100, total_spend, 2).cast("double")


def spend_risk_index(spend_col: str, score_col: str = "composite_score") -> Column:
    """Return spend in millions of dollars weighted by score / 100, to four decimal places."""
    return rounded_ratio(
        F.col(spend_col) * to_hundredths(score_col), F.lit(10**10), 4
    ).cast("double")


def score_bucket(score: Column) -> Column:
    """Return a score's five-point bucket (0 to 20), used as its bar length on the dashboard."""
    return F.floor(score / 5).cast("int")
