"""Datasets for the supplier scorecard and the dashboard's four charts and headline KPI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions import labels
from tierwatch.functions.numbers import mean_score, score_bucket
from tierwatch.functions.text import format_one_decimal, format_whole_dollars
from tierwatch.operators.ordered import rows_before, with_running_aggregates

# Display names for the scorecard columns.
SCORECARD_CAPTIONS = {
    "supplier_name": "Supplier",
    "country": "Country",
    "composite_score": "Risk Score",
    "risk_tier": "Risk Tier",
    "total_materials": "# Materials",
    "total_spend": "Total Spend",
}


def with_position(scores: DataFrame) -> DataFrame:
    """Add a zero-based `position` by descending score, with nulls last and ties broken by id."""
    order_by = [F.desc("composite_score"), "supplier_id"]
    return with_running_aggregates(scores, [], order_by, position=rows_before())


def supplier_scorecard(scored: DataFrame, captions: bool = False) -> DataFrame:
    """Return all suppliers ranked by risk, with spend formatted as a currency string."""
    scorecard = (
        with_position(scored.select("supplier_id", *SCORECARD_CAPTIONS))
        .select("position", *SCORECARD_CAPTIONS)
        .orderBy("position")
        .withColumn("total_spend", format_whole_dollars(F.col("total_spend")))
    )
    return scorecard.withColumnsRenamed(SCORECARD_CAPTIONS) if captions else scorecard


def supplier_score_series(scores: DataFrame) -> DataFrame:
    """Return supplier scores and tiers for the bar chart, by ascending score with nulls last."""
    sorted_scores = scores.orderBy(F.asc_nulls_last("composite_score"), "supplier_id")
    return sorted_scores.select("supplier_name", "composite_score", "risk_tier")


def country_risk_summary(scores: DataFrame) -> DataFrame:
    """Return the unweighted mean supplier score per non-null country for the country chart."""
    avg_score = F.col("avg_risk_score")
    return (
        scores.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(mean_score().alias("avg_risk_score"))
        .withColumns(
            {
                "score_label": format_one_decimal(avg_score),
                "score_bucket": score_bucket(avg_score),
                "traffic_light": labels.traffic_light(avg_score),
                "risk_band": labels.risk_tier(avg_score),
            }
        )
        .orderBy(avg_score.desc(), "country")
    )


def tier_distribution(scores: DataFrame) -> DataFrame:
    """Return the count and percentage of suppliers in each non-empty tier for the pie chart."""
    per_mille = F.col("supplier_count") * 1000 / scores.agg(F.count("*")).scalar()
    return (
        scores.groupBy("risk_tier")
        .agg(F.count("*").alias("supplier_count"))
        .withColumn("supplier_pct", F.rint(per_mille) / 10)
        .orderBy(F.desc("supplier_count"), "risk_tier")
    )


def spend_vs_risk(scored: DataFrame) -> DataFrame:
    """Return each supplier's spend in millions and score for the scatter plot."""
    spend_millions = (F.col("total_spend").cast("double") / 1e6).alias("spend_millions")
    return scored.select("supplier_id", spend_millions, "composite_score", "risk_tier")


def average_risk(scores: DataFrame) -> DataFrame:
    """Return a single row with the mean score across all suppliers for the headline KPI."""
    return scores.agg(mean_score().alias("avg_risk_score"))
