"""Supplier prioritization: Pareto analysis, risk rankings and audit sampling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.labels import CRITICAL, HIGH, LOW, MEDIUM
from tierwatch.functions.numbers import to_hundredths, percent
from tierwatch.operators.ordered import (
    group_sum,
    rows_before,
    sum_before,
    top_per_group,
    with_running_aggregates,
)

AUDIT_PERCENTAGES = {CRITICAL: 20, HIGH: 10, MEDIUM: 5, LOW: 1}


def spend_pareto(scored: DataFrame, core_pct: int = 80) -> DataFrame:
    """Rank suppliers with positive risk-weighted spend and compute the cumulative percentage.

    `in_core` flags suppliers up to and including the one that reaches `core_pct`. Amounts use exact
    arithmetic, so rounding affects neither the rank nor the flag.
    """
    weighted_spend = F.col("weighted")
    exposures = scored.select(
        "supplier_id",
        (F.col("total_spend") * to_hundredths("composite_score")).alias("weighted"),
    )
    ranked = with_running_aggregates(
        exposures.filter(weighted_spend > 0),
        [],
        [weighted_spend.desc(), "supplier_id"],
        position=rows_before(),
        earlier=sum_before(weighted_spend),
        total=group_sum(weighted_spend),
    )
    return ranked.select(
        "supplier_id",
        (weighted_spend / 10_000).cast("double").alias("exposure_usd"),
        (F.col("position") + 1).alias("exposure_rank"),
        percent(F.col("earlier") + weighted_spend, F.col("total")).alias(
            "cumulative_pct"
        ),
        (F.col("earlier") * 100 < F.col("total") * core_pct).alias("in_core"),
    )


def riskiest_per_country(scored: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` highest-scoring suppliers per non-null country, breaking ties by id."""
    order_by = [F.desc("composite_score"), "supplier_id"]
    eligible = scored.dropna(subset=["country", "composite_score"])
    return top_per_group(eligible, ["country"], order_by, count, "country_rank").select(
        "country",
        "country_rank",
        "supplier_id",
        "supplier_name",
        "composite_score",
        "risk_tier",
        F.col("total_spend").cast("double"),
    )


def audit_sample(
    scores: DataFrame, seed: int = 0, percentages: Mapping[str, int] = AUDIT_PERCENTAGES
) -> DataFrame:
    """Draw a stratified random sample with each tier's exact percentage, rounding row counts up.

    Suppliers are ordered by a seeded hash of their id, so the sample is deterministic for a given
    seed regardless of input order or partitioning.
    """
    columns = ["supplier_id", "country", "composite_score", "risk_tier"]
    ranked = with_running_aggregates(
        scores.select(columns),
        ["risk_tier"],
        [F.xxhash64(F.lit(seed), "supplier_id"), "supplier_id"],
        position=rows_before(),
        tier_size=group_sum(F.lit(1)),
    )
    pct_by_tier = F.create_map(
        *(F.lit(item) for entry in percentages.items() for item in entry)
    )
    scaled_quota = F.col("tier_size") * F.try_element_at(pct_by_tier, "risk_tier")
    return ranked.filter(F.col("position") * 100 < scaled_quota).select(columns)
