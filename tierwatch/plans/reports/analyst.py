"""The six standard analyst reports.

All records of scored suppliers are included, without deduplication. Strings are compared exactly,
null keys form their own groups, and a sum or mean with no non-null values is null. `scored` is the
full scoring output; reports that take `scores` need only the stored score table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions import labels
from tierwatch.functions.numbers import (
    exact_mean,
    rounded_ratio,
    score_fraction,
    spend_risk_index,
    spend_share,
)
from tierwatch.functions.rows import as_doubles, named
from tierwatch.model import HIGH_SCORE
from tierwatch.operators.grouping import aggregate_by_key
from tierwatch.operators.skew import find_hot_keys, is_broadcastable
from tierwatch.plans.offers import scored_records
from tierwatch.plans.reports.shares import with_grand_total
from tierwatch.plans.scoring.factors import count_sole_source, widen_percentages
from tierwatch.plans.scoring.scores import filter_by_min_score
from tierwatch.sources.schemas import SUPPLIERS


def supplier_dashboard(scored: DataFrame) -> DataFrame:
    """Return operating measures, score and tier per supplier, highest score first."""
    measures = named(
        total_materials_supplied=F.col("total_materials"),
        total_annual_spend_usd=F.col("total_spend").cast("double"),
        avg_lead_time_days=F.col("avg_lead_time"),
        avg_on_time_delivery_pct=F.col("avg_on_time"),
        avg_quality_reject_pct=F.col("avg_quality_reject"),
        sole_source_count=F.col("sole_source_count"),
        avg_geo_risk_score=F.col("avg_geo_risk"),
        total_disruptions=F.col("total_disruptions"),
    )
    df = scored.select(
        *SUPPLIERS.columns, *measures, "composite_score", "risk_tier", "scored_on"
    )
    return df.orderBy(F.desc("composite_score"), "supplier_id")


def country_dependency(records: DataFrame, scored: DataFrame) -> DataFrame:
    """Summarize supplier and material counts, spend share, score and alert by country and region.

    The mean score is weighted by each supplier's record count. The alert uses the unrounded mean,
    so a country can show 40.0 and still be classified as a moderate dependency.
    """
    location_key = F.struct("country", "region").alias("place")
    numerator, denominator = score_fraction(F.col("total_materials"))
    totals = scored.groupBy(location_key).agg(
        F.count("*").alias("supplier_count"),
        F.sum("total_spend").alias("spend"),
        rounded_ratio(numerator, denominator, 2).cast("double").alias("avg_risk_score"),
        labels.dependency_alert(numerator / denominator).alias("dependency_alert"),
    )
    materials = scored_records(records, scored, "country", "region").select(
        location_key, "material"
    )
    material_counts = materials.groupBy("place").agg(
        F.count_distinct("material").alias("unique_materials")
    )
    return (
        with_grand_total(totals.join(material_counts, "place"), records, scored)
        .select(
            "place.*",
            "supplier_count",
            "unique_materials",
            F.col("spend").cast("double").alias("total_spend_usd"),
            "avg_risk_score",
            spend_share(F.col("spend"), F.col("grand_total")).alias(
                "spend_concentration_pct"
            ),
            "dependency_alert",
        )
        .orderBy(F.desc("avg_risk_score"), "country", "region")
    )


def sole_source_materials(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Return supplier counts, spend, mean lead time, mean score and sourcing flag per material."""
    avg_score = rounded_ratio(*score_fraction(), 2)
    flag = labels.sourcing_risk_flag(
        F.col("supplier_count"), F.col("sole_source_suppliers")
    )

    def aggregate_by_material(df: DataFrame) -> DataFrame:
        return df.groupBy("material").agg(
            F.count_distinct("supplier_id").alias("supplier_count"),
            count_sole_source().alias("sole_source_suppliers"),
            F.sum("annual_spend_usd").cast("double").alias("total_spend_usd"),
            exact_mean("lead_time_days").alias("avg_lead_time"),
            avg_score.cast("double").alias("avg_risk_score"),
        )

    records_with_scores = scored_records(records, scores, "composite_score")
    return (
        aggregate_by_key(
            records_with_scores,
            "material",
            aggregate_by_material,
            find_hot_keys(records, ["material"]),
        )
        .withColumn("sourcing_risk_flag", flag)
        .orderBy(F.desc("sole_source_suppliers"), F.desc("avg_risk_score"), "material")
    )


def high_risk_watchlist(
    records: DataFrame, scores: DataFrame, min_score: float = HIGH_SCORE
) -> DataFrame:
    """Return suppliers scoring at least `min_score`, one row per supplier and compliance status."""
    measures = {
        "total_annual_spend": F.sum("annual_spend_usd").cast("double"),
        "total_disruptions": F.sum("disruption_incidents"),
        "avg_on_time": exact_mean("on_time_delivery_pct"),
        "avg_reject_pct": exact_mean("quality_reject_pct"),
    }
    supplier_cols = ["supplier_name", "country", "composite_score", "risk_tier"]
    watchlist = filter_by_min_score(scores, min_score).select(
        "supplier_id", *supplier_cols
    )
    # Pre-filter only with a broadcast join; otherwise aggregating first shuffles less data.
    if is_broadcastable(watchlist):
        records = records.join(watchlist, "supplier_id", "left_semi")
    by_status = widen_percentages(records).groupBy(
        "supplier_id", "regulatory_compliance"
    )
    return (
        by_status.agg(*named(**measures))
        .join(watchlist, "supplier_id")
        .select("supplier_id", *supplier_cols, *measures, "regulatory_compliance")
        .orderBy(F.desc("composite_score"), "supplier_id", "regulatory_compliance")
    )


def compliance_gaps(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate spend by supplier, certification and audit age, oldest audits first.

    Includes compliant rows. Grouping uses the supplier name rather than the id, so suppliers with
    the same name are merged when all other grouping keys match.
    """
    supplier_cols = ["supplier_name", "country"]
    score_cols = ["composite_score", "risk_tier"]
    compliance_cols = ["regulatory_compliance", "last_audit_days_ago"]
    return (
        scored_records(records, scores, *supplier_cols, *score_cols)
        .groupBy(*supplier_cols, *compliance_cols, *score_cols)
        .agg(
            F.count("*").alias("materials_supplied"),
            F.sum("annual_spend_usd").cast("double").alias("at_risk_spend_usd"),
        )
        .select(
            *supplier_cols,
            *compliance_cols,
            "materials_supplied",
            "at_risk_spend_usd",
            *score_cols,
        )
        .withColumn(
            "compliance_flag", labels.compliance_flag(*map(F.col, compliance_cols))
        )
        .orderBy(
            F.desc("last_audit_days_ago"),
            F.desc("composite_score"),
            *supplier_cols,
            "regulatory_compliance",
        )
    )


def spend_risk_concentration(records: DataFrame, scored: DataFrame) -> DataFrame:
    """Return spend share, risk-weighted spend and quadrant per supplier, highest exposure first.

    Grouping is by name, so suppliers with the same name, country and score are merged.
    """
    grouped = scored.groupBy("supplier_name", "country", "composite_score", "risk_tier")
    totals = grouped.agg(F.sum("total_spend").alias("total_spend_usd"))
    spend = F.col("total_spend_usd")
    return (
        with_grand_total(totals, records, scored)
        .select(
            "supplier_name",
            "country",
            "total_spend_usd",
            "composite_score",
            "risk_tier",
            spend_share(spend, F.col("grand_total")).alias("spend_share_pct"),
            spend_risk_index("total_spend_usd").alias("spend_risk_index"),
            labels.strategic_flag(F.col("composite_score"), spend).alias(
                "strategic_flag"
            ),
        )
        .withColumns(as_doubles("total_spend_usd"))
        .orderBy(
            F.desc("spend_risk_index"), "supplier_name", "country", "composite_score"
        )
    )
