"""The four datasets that BI tools load.

Unlike the analyst reports, the country and material summaries drop rows with null keys and coalesce
null spend totals to 0, because maps and heatmaps cannot display nulls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.numbers import mean_score, sum_or_zero
from tierwatch.operators.grouping import aggregate_by_key
from tierwatch.operators.skew import find_hot_keys
from tierwatch.plans.offers import scored_records
from tierwatch.plans.scoring.scores import select_score_columns
from tierwatch.sources.schemas import RECORD_MEASURES


def supply_chain_detail(
    records: DataFrame, scores: DataFrame, with_id: bool = False
) -> DataFrame:
    """Return all records of scored suppliers, enriched with supplier details, score and tier.

    `with_id` adds `supplier_id`, so BI models can join this dataset to the score summary.
    """
    supplier_cols = ["supplier_name", "country", "region"]
    score_cols = ["composite_score", "risk_tier"]
    detail = scored_records(records, scores, *supplier_cols, *score_cols)
    detail = detail.select(
        "supplier_id", *supplier_cols, "material", *RECORD_MEASURES, *score_cols
    )
    return detail if with_id else detail.drop("supplier_id")


def risk_scores_summary(scores: DataFrame) -> DataFrame:
    """Return the score table sorted by descending score, nulls last."""
    return select_score_columns(scores).orderBy(
        F.desc("composite_score"), "supplier_id"
    )


def country_risk_rollup(scored: DataFrame) -> DataFrame:
    """Return mean score, supplier count and spend per country and region."""
    return (
        scored.dropna(subset=["country", "region"])
        .groupBy("country", "region")
        .agg(
            mean_score().alias("avg_risk_score"),
            F.count("*").alias("supplier_count"),
            sum_or_zero("total_spend").cast("double").alias("total_spend"),
        )
        .orderBy("country", "region")
    )


def material_risk_view(
    detail: DataFrame, records: DataFrame | None = None
) -> DataFrame:
    """Aggregate `detail` to mean score, distinct supplier name count and spend per material.

    If `detail` is not materialized, pass its source `records` to make hot key detection cheaper.
    """

    def aggregate_by_material(df: DataFrame) -> DataFrame:
        return df.groupBy("material").agg(
            mean_score().alias("avg_risk_score"),
            F.count_distinct("supplier_name").alias("supplier_count"),
            sum_or_zero("annual_spend_usd").cast("double").alias("total_spend"),
        )

    hot_keys = find_hot_keys(detail if records is None else records, ["material"])
    view = aggregate_by_key(
        detail.filter(F.col("material").isNotNull()),
        "material",
        aggregate_by_material,
        hot_keys,
    )
    return view.orderBy(F.desc("avg_risk_score"), "material")
