"""Compute supplier scores: min-max scale each factor, take the weighted sum, and assign a tier.

A *scored* DataFrame has one row per supplier with its factors, their contributions,
`composite_score`, `risk_tier` and `scored_on`. It is the input to most other plans. Scores are
relative: one new supplier can shift a bound and change every score, so always filter after scoring.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, lru_cache, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierwatch.functions.labels import risk_tier
from tierwatch.functions.numbers import minmax_scale, round_half_even
from tierwatch.functions.rows import named, explode_rows
from tierwatch.model import FACTORS, HIGH_SCORE, SNAPSHOT_DATE, Factor
from tierwatch.plans.scoring.factors import compute_supplier_factors
from tierwatch.sources.schemas import COUNT, DOUBLE, RISK_SCORES, TEXT, define_table
from tierwatch.sources.scratch import stage, stage_with_metrics

BOUND_COLUMNS = tuple(
    f"{factor.name}_{suffix}" for factor in FACTORS for suffix in ("min", "max")
)
CONTRIBUTION_COLUMNS = tuple(factor.contribution for factor in FACTORS)
SCORE_RESULT_COLUMNS = (
    "total_materials",
    "total_spend",
    "composite_score",
    "risk_tier",
)

# Metadata key on a scored DataFrame's `total_spend` column that stores the spend of all records.
SPEND_OF_ALL_RECORDS = "spend_of_all_records"

FACTOR_BOUNDS = define_table(
    "factor_bounds",
    factor=TEXT,
    min_value=DOUBLE,
    max_value=DOUBLE,
    supplier_count=COUNT,
    missing_count=COUNT,
)


@cache
def bound_aggregates() -> dict[str, Column]:
    """Return the min and max aggregate expressions for each factor, keyed by `BOUND_COLUMNS`."""
    agg_exprs = (agg_fn(factor.name) for factor in FACTORS for agg_fn in (F.min, F.max))
    return dict(zip(BOUND_COLUMNS, agg_exprs, strict=True))


def fixed_bounds(values: Mapping[str, float | None]) -> Callable[[str], Column]:
    """Wrap precomputed bounds as a lookup of literal columns for `with_scores`."""
    return lambda name: F.lit(values[name]).cast("double")


def collect_bounds(bounds_df: DataFrame) -> dict[str, float | None]:
    """Collect the output of `factor_bounds` into a dict keyed by `BOUND_COLUMNS`."""
    rows = {row.factor: row for row in bounds_df.take(len(FACTORS))}
    values = (
        rows[factor.name][name]
        for factor in FACTORS
        for name in ("min_value", "max_value")
    )
    return dict(zip(BOUND_COLUMNS, values, strict=True))


def scale_factor(factor: Factor, bound: Callable[[str], Column]) -> Column:
    """Min-max scale a factor from 0 (best in the population) to 100 (worst)."""
    low = bound(f"{factor.name}_min")
    high = bound(f"{factor.name}_max")
    return minmax_scale(F.col(factor.name), low, high, invert=factor.higher_is_better)


def unrounded_score() -> Column:
    """Sum the contributions from first to last. The summation order affects rounding ties."""
    return reduce(add, map(F.col, CONTRIBUTION_COLUMNS))


def round_score(unrounded: Column) -> Column:
    return round_half_even(unrounded, 2)


def with_scores(
    factors_df: DataFrame,
    bound: Callable[[str], Column] = F.col,
    factors: Sequence[Factor] = FACTORS,
) -> DataFrame:
    """Add the contribution, score and tier columns. Bounds default to the input's `BOUND_COLUMNS`.

    A supplier with a missing factor gets a null score and therefore the LOW tier, unless that
    factor is constant across all other suppliers, in which case all suppliers get half its weight.
    """
    for columns in _scoring_steps(bound, tuple(factors)):
        factors_df = factors_df.withColumns(columns)
    return factors_df


@lru_cache(maxsize=8)
def _scoring_steps(
    bound: Callable[[str], Column], factors: tuple[Factor, ...]
) -> list[dict[str, Column]]:
    return [
        {f.contribution: scale_factor(f, bound) * f.weight / 100 for f in factors},
        {"composite_score": round_score(unrounded_score())},
        {"risk_tier": risk_tier(F.col("composite_score"))},
    ]


def score_population(
    factors_df: DataFrame,
    run_date: date = SNAPSHOT_DATE,
    factors: Sequence[Factor] = FACTORS,
) -> DataFrame:
    """Score each row using bounds computed over the whole input.

    The input is staged and its bounds are computed in the same pass, so upstream data is read only
    once no matter how often the scores are reused.
    """
    staged, bounds = stage_with_metrics(factors_df, **bound_aggregates())
    bound_exprs = [
        f"try_cast('{value}' AS double) AS {name}" for name, value in bounds.items()
    ]
    scores = with_scores(staged.selectExpr("*", *bound_exprs), factors=factors).drop(
        *BOUND_COLUMNS
    )
    return scores.withColumn("scored_on", F.lit(run_date))


def score(
    suppliers: DataFrame,
    records: DataFrame,
    run_date: date = SNAPSHOT_DATE,
    factors: Sequence[Factor] = FACTORS,
) -> DataFrame:
    """Return the scored DataFrame for all known suppliers that have records."""
    return _stage_from_factors(
        suppliers, records, lambda df: score_population(df, run_date, factors)
    )


def with_stored_scores(
    suppliers: DataFrame, records: DataFrame, scores: DataFrame
) -> DataFrame:
    """Build a scored DataFrame from stored scores, tiers and dates, without the contributions."""
    stored_scores = scores.select(
        "supplier_id", "composite_score", "risk_tier", "scored_on"
    )
    return _stage_from_factors(
        suppliers.join(stored_scores, "supplier_id"), records, stage
    )


def _stage_from_factors(
    suppliers: DataFrame, records: DataFrame, stage_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `stage_fn` to the supplier factors and compute the total spend in the same pass.

    Unknown suppliers are filtered out only after the total is observed. This happens in the final
    stage, where task retries are not double-counted.
    """
    observation = Observation()
    factors_df = compute_supplier_factors(
        suppliers.withColumn("_known", F.lit(True)), records, "right"
    )
    spend = F.sum("total_spend").cast("string").alias(SPEND_OF_ALL_RECORDS)
    staged = stage_fn(
        factors_df.observe(observation, spend).filter("_known").drop("_known")
    )
    metadata = {
        name: total for name, total in observation.get.items() if total is not None
    }
    return staged.withMetadata("total_spend", metadata)


def select_score_columns(scored: DataFrame) -> DataFrame:
    """Select the columns stored in the `risk_scores` table."""
    return scored.select(RISK_SCORES.columns)


def filter_by_min_score(scores: DataFrame, min_score: float = HIGH_SCORE) -> DataFrame:
    """Return the suppliers with a score of at least `min_score`."""
    return scores.filter(F.col("composite_score") >= min_score)


def factor_bounds(factors_df: DataFrame) -> DataFrame:
    """Return one row per factor with its bounds and its non-null and null supplier counts."""
    counts = {f"{factor.name}_count": F.count(factor.name) for factor in FACTORS}
    summary = factors_df.agg(
        *named(suppliers=F.count("*"), **bound_aggregates(), **counts)
    )
    return summary.select(
        explode_rows(
            {
                "factor": F.lit(factor.name),
                "min_value": F.col(f"{factor.name}_min").cast("double"),
                "max_value": F.col(f"{factor.name}_max").cast("double"),
                "supplier_count": F.col(f"{factor.name}_count"),
                "missing_count": F.col("suppliers") - F.col(f"{factor.name}_count"),
            }
            for factor in FACTORS
        )
    )
