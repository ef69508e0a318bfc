"""Jobs that return the result of an intermediate model or report step along with its inputs.

They are built from the same functions as the published datasets, and answer questions such as "why
is this supplier HIGH?" or "which records contribute to this total?".
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.functions import labels, numbers, text
from tierwatch.functions.rows import as_doubles, named
from tierwatch.model import FACTORS, HIGH_SCORE, SNAPSHOT_DATE
from tierwatch.plans.inputs import read_records, read_scored, read_suppliers
from tierwatch.plans.offers import join_suppliers
from tierwatch.plans.reports import dashboard
from tierwatch.plans.reports.shares import with_grand_total
from tierwatch.plans.scoring import factors, scores
from tierwatch.sources.schemas import RECORD_MEASURES
from tierwatch.sources.scratch import stage_with_metrics

_SUPPLIER_DETAIL_COLUMNS = ("supplier_name", "country", "region")
_SCORE_TIER_COLUMNS = ("composite_score", "risk_tier")


def records_with_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's input: records of known suppliers, joined with the supplier details."""
    records = read_records(spark, data_dir)
    suppliers = read_suppliers(spark, data_dir)
    return join_suppliers(records, suppliers, *_SUPPLIER_DETAIL_COLUMNS)


def records_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the material reports' input: records joined with their supplier's score and tier."""
    return join_suppliers(
        read_records(spark, data_dir),
        read_scored(spark, data_dir),
        *_SCORE_TIER_COLUMNS,
    )


def records_in_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scored record with its ID, date, supplier details, score and tier."""
    records = read_records(spark, data_dir)
    scored = read_scored(spark, data_dir)
    return join_suppliers(
        records, scored, *_SUPPLIER_DETAIL_COLUMNS, *_SCORE_TIER_COLUMNS
    )


def record_counts(
    spark: SparkSession, data_dir: str, by: str = "supplier_id"
) -> DataFrame:
    """Count the records in each group and the non-null values that contribute to each mean."""
    non_null_counts = [
        F.count(measure).alias(f"{measure}_count") for measure in RECORD_MEASURES
    ]
    grouped = read_records(spark, data_dir).groupBy(by)
    return grouped.agg(F.count("*").alias("record_count"), *non_null_counts)


def sole_source_counts(
    spark: SparkSession, data_dir: str, by: str = "supplier_id"
) -> DataFrame:
    """Count the records flagged as sole-sourced in each group."""
    sole_source_count = factors.count_sole_source().alias("sole_source_count")
    return read_records(spark, data_dir).groupBy(by).agg(sole_source_count)


def distinct_counts(
    spark: SparkSession, data_dir: str, by: str = "country"
) -> DataFrame:
    """Return exact distinct supplier and material counts per group, for known suppliers only."""
    counts = named(
        supplier_count=F.count_distinct("supplier_id"),
        material_count=F.count_distinct("material"),
    )
    return records_with_suppliers(spark, data_dir).groupBy(by).agg(*counts)


def _aggregate_spend(spark: SparkSession, data_dir: str, by: str) -> DataFrame:
    records = read_records(spark, data_dir)
    spend = records.groupBy(by).agg(F.sum("annual_spend_usd").alias("total_spend"))
    return with_grand_total(spend, records)


def spend_with_grand_total(
    spark: SparkSession, data_dir: str, by: str = "supplier_id"
) -> DataFrame:
    """Return each group's spend with the grand total, the denominator of every spend share."""
    return _aggregate_spend(spark, data_dir, by).withColumns(
        as_doubles("total_spend", "grand_total")
    )


def spend_shares(
    spark: SparkSession, data_dir: str, by: str = "supplier_id"
) -> DataFrame:
    """Return each group's percentage of total spend, including unknown suppliers."""
    share = numbers.spend_share(F.col("total_spend"), F.col("grand_total"))
    return _aggregate_spend(spark, data_dir, by).select(
        by, share.alias("spend_share_pct")
    )


def supplier_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's seven raw factors, record count and spend (model step 1)."""
    df = factors.compute_supplier_factors(
        read_suppliers(spark, data_dir), read_records(spark, data_dir)
    )
    return df.drop("sole_source_count").withColumns(as_doubles("total_spend"))


def scaled_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each factor from 0 for the population's best to 100 for its worst (model step 2)."""
    df, bounds = stage_with_metrics(
        supplier_factors(spark, data_dir), **scores.bound_aggregates()
    )
    scaled = {
        f"{factor.name}_scaled": scores.scale_factor(
            factor, scores.fixed_bounds(bounds)
        )
        for factor in FACTORS
    }
    return df.select("supplier_id", *named(**scaled))


def factor_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each factor's weighted contribution to the supplier's score (model step 3)."""
    return read_scored(spark, data_dir).select(
        "supplier_id", *scores.CONTRIBUTION_COLUMNS
    )


def composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributions and the composite score they sum to (model step 4)."""
    scored = read_scored(spark, data_dir)
    return scored.select("supplier_id", *scores.CONTRIBUTION_COLUMNS, "composite_score")


def score_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score before and after rounding, which can push it over a tier threshold."""
    unrounded = scores.unrounded_score().alias("unrounded_score")
    return read_scored(spark, data_dir).select(
        "supplier_id", unrounded, "composite_score"
    )


def supplier_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's score and risk tier (final model step)."""
    return read_scored(spark, data_dir).select("supplier_id", *_SCORE_TIER_COLUMNS)


def dated_scores(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return scores with the run date, plus an ISO date string for systems without a date type."""
    iso_date = F.col("scored_on").cast("string").alias("scored_on_text")
    scored = read_scored(spark, data_dir, run_date)
    return scored.select("supplier_id", "composite_score", "scored_on", iso_date)


def score_table_preview(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the rows a refresh would write to `risk_scores`, without overwriting the table."""
    return scores.select_score_columns(read_scored(spark, data_dir, run_date))


def suppliers_from_score(
    spark: SparkSession, data_dir: str, min_score: float = HIGH_SCORE
) -> DataFrame:
    """Return one row per supplier on the watchlist."""
    return scores.filter_by_min_score(score_table_preview(spark, data_dir), min_score)


def score_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier ID and score at each position in the scorecard ranking."""
    ranked = dashboard.with_position(supplier_tiers(spark, data_dir))
    return ranked.select("position", "supplier_id", "composite_score")


def suppliers_sorted(
    spark: SparkSession,
    data_dir: str,
    by: str = "composite_score",
    descending: bool = True,
) -> DataFrame:
    """Sort all suppliers by score or by a single factor, with nulls last in either direction."""
    sort_expr = F.desc_nulls_last(by) if descending else F.asc_nulls_last(by)
    return (
        read_scored(spark, data_dir)
        .select("supplier_id", by)
        .orderBy(sort_expr, "supplier_id")
    )


def records_by_audit_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort records in compliance report order: oldest audit first, then highest score."""
    sort_keys = ["last_audit_days_ago", "composite_score"]
    records = records_with_scores(spark, data_dir).select(
        "id", "supplier_id", "material", *sort_keys
    )
    # Duplicate records tie on every column; the input partition ID lets the sort split them up.
    records = records.withColumn("_origin", F.spark_partition_id())
    return records.orderBy(*map(F.desc, sort_keys), "id", "_origin").drop("_origin")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the suppliers in each five-point score bucket."""
    bucket = numbers.score_bucket(F.col("composite_score")).alias("score_bucket")
    return (
        read_scored(spark, data_dir)
        .groupBy(bucket)
        .agg(F.count("*").alias("supplier_count"))
    )


def formatted_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each supplier's spend and score for display."""
    return read_scored(spark, data_dir).select(
        "supplier_id",
        text.format_whole_dollars(F.col("total_spend")).alias("spend_label"),
        text.format_one_decimal(F.col("composite_score")).alias("score_label"),
    )


def mean_scores(spark: SparkSession, data_dir: str, by: str = "country") -> DataFrame:
    """Compute each group's mean score per supplier and per record.

    Country figures differ: the dashboard and BI datasets use the first mean, while the dependency
    report uses the second.
    """
    means = named(
        mean_per_supplier=numbers.mean_score(),
        mean_per_record=F.try_divide(*numbers.score_fraction(F.col("total_materials"))),
    )
    return read_scored(spark, data_dir).groupBy(by).agg(*means)


def mean_score_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's mean score before and after report rounding (half away from zero)."""
    rounded = numbers.rounded_ratio(*numbers.score_fraction(), 2).cast("double")
    means = named(unrounded_mean=numbers.mean_score(), avg_risk_score=rounded)
    return records_with_scores(spark, data_dir).groupBy("material").agg(*means)


def country_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's dependency alert and the unrounded mean it is derived from."""
    mean = F.try_divide(*numbers.score_fraction(F.col("total_materials")))
    agg_exprs = named(
        mean_per_record=mean, dependency_alert=labels.dependency_alert(mean)
    )
    return read_scored(spark, data_dir).groupBy("country", "region").agg(*agg_exprs)


def country_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's traffic light and risk band, and the mean they are derived from."""
    summary = dashboard.country_risk_summary(read_scored(spark, data_dir))
    return summary.select("country", "avg_risk_score", "traffic_light", "risk_band")


def material_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's sourcing flag and its two input counts. Does not require scores."""
    supplier_count = F.count_distinct("supplier_id")
    sole_source_count = factors.count_sole_source()
    agg_exprs = named(
        supplier_count=supplier_count,
        sole_source_suppliers=sole_source_count,
        sourcing_risk_flag=labels.sourcing_risk_flag(supplier_count, sole_source_count),
    )
    return records_with_suppliers(spark, data_dir).groupBy("material").agg(*agg_exprs)


def record_compliance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's compliance flag with the underlying certification and audit age."""
    status_columns = ["regulatory_compliance", "last_audit_days_ago"]
    flag = labels.compliance_flag(*map(F.col, status_columns)).alias("compliance_flag")
    return read_records(spark, data_dir).select(
        "id", "supplier_id", *status_columns, flag
    )


def supplier_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strategic flag per supplier ID, before merging suppliers with the same name."""
    flag = labels.strategic_flag(F.col("composite_score"), F.col("total_spend"))
    df = read_scored(spark, data_dir).select(
        "supplier_id", "composite_score", "total_spend"
    )
    return df.withColumn("strategic_flag", flag).withColumns(as_doubles("total_spend"))


def supplier_spend_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend-risk index per supplier ID, before merging suppliers with the same name."""
    index = numbers.spend_risk_index("total_spend")
    df = read_scored(spark, data_dir).select(
        "supplier_id", "composite_score", "total_spend"
    )
    return df.withColumn("spend_risk_index", index).withColumns(
        as_doubles("total_spend")
    )
