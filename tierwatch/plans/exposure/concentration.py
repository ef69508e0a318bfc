"""Spend and risk concentration by material, country and tier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.labels import RISK_TIERS
from tierwatch.functions.numbers import mean_score, percent, sum_or_zero
from tierwatch.functions.rows import as_doubles, named
from tierwatch.model import HIGH_SCORE
from tierwatch.plans.offers import material_records

_TIER_SPEND_COLUMNS = ("critical_spend", "high_spend", "medium_spend", "low_spend")


def rollup_depth(*keys: str) -> Column:
    """Return the number of keys a rollup row is grouped by, to distinguish subtotals from nulls."""
    return (len(keys) - F.bit_count(F.grouping_id(*keys))).alias("depth")


def material_concentration(suppliers: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each material's Herfindahl-Hirschman index (HHI) by supplier and by country.

    Only positive spend is included, and an HHI of 10000 means a single source. Squared shares equal
    squared amounts divided by the squared total, so three successively coarser aggregations are
    enough and no totals need to be joined back.
    """
    spend = F.col("spend")
    spend_squared = spend.cast("double") ** 2
    by_supplier = (
        material_records(
            records.filter(F.col("annual_spend_usd") > 0), suppliers, "country"
        )
        .groupBy("material", "country", "supplier_id")
        .agg(F.sum("annual_spend_usd").alias("spend"))
    )
    by_country = by_supplier.groupBy("material", "country").agg(
        F.sum(spend).alias("spend"),
        F.count("*").alias("suppliers"),
        F.sum(spend_squared).alias("supplier_squares"),
        F.min(F.struct((-spend).alias("negated_spend"), "supplier_id")).alias("top"),
    )
    total_squared = F.sum(spend).cast("double") ** 2
    return by_country.groupBy("material").agg(
        F.sum(spend).cast("double").alias("total_spend_usd"),
        F.sum("suppliers").alias("supplier_count"),
        F.count("*").alias("country_count"),
        (F.sum("supplier_squares") / total_squared * 10_000).alias("supplier_hhi"),
        (F.sum(spend_squared) / total_squared * 10_000).alias("country_hhi"),
        F.min("top").supplier_id.alias("top_supplier_id"),
        percent(-F.min("top").negated_spend, F.sum(spend)).alias("top_supplier_pct"),
    )


def material_tier_heatmap(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Pivot each material's spend by supplier risk tier and add the share in CRITICAL or HIGH."""
    tier_aggregates = [
        sum_or_zero(
            F.when(F.col("risk_tier") == tier, F.col("annual_spend_usd"))
        ).alias(column)
        for tier, column in zip(RISK_TIERS, _TIER_SPEND_COLUMNS, strict=True)
    ]
    critical, high, medium, low = map(F.col, _TIER_SPEND_COLUMNS)
    return (
        material_records(records, scores, "risk_tier")
        .groupBy("material")
        .agg(*tier_aggregates)
        .withColumn(
            "high_risk_pct", percent(critical + high, critical + high + medium + low)
        )
        .withColumns(as_doubles(*_TIER_SPEND_COLUMNS))
    )


def exposure_subtotals(scored: DataFrame) -> DataFrame:
    """Roll up supplier count, spend and mean score by region, country and tier, with subtotals."""
    keys = ["region", "country", "risk_tier"]
    high_risk_spend = F.when(
        F.col("composite_score") >= HIGH_SCORE, F.col("total_spend")
    )
    measures = {
        "supplier_count": F.count("*"),
        "total_spend_usd": sum_or_zero("total_spend").cast("double"),
        "high_risk_spend_usd": sum_or_zero(high_risk_spend).cast("double"),
        "avg_risk_score": mean_score(),
    }
    return (
        scored.rollup(keys)
        .agg(rollup_depth(*keys), *named(**measures))
        .filter(F.col("supplier_count") > 0)
        .select("depth", *keys, *measures)
    )
