"""Supply records derived from the source systems rather than entered manually."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.dates import in_year_before
from tierwatch.functions.labels import compliance_flag
from tierwatch.functions.numbers import rounded_ratio
from tierwatch.functions.rows import named
from tierwatch.operators.joins import skew_join
from tierwatch.plans.operations.lines import is_late, lead_days, filter_trailing_year
from tierwatch.plans.scoring.variants import get_latest_daily_ratings
from tierwatch.sources.scratch import stage

_SUPPLIER_MATERIAL_KEY = ["supplier_id", "material"]


def derive_records(lines: DataFrame, incidents: DataFrame, run_date: date) -> DataFrame:
    """Build one record per supplier and material ordered in the year before the run date.

    Spend covers all lines; lead time, on-time rate and reject rate cover delivered lines only. A
    material is sole-sourced if it was ordered from exactly one supplier. Incidents are counted only
    if they specify the material.
    """
    measures = stage(_aggregate_order_measures(lines, run_date))
    sourcing = measures.groupBy("material").agg(
        (F.count("*") == 1).cast("int").alias("sole_source")
    )
    disruptions = (
        incidents.filter(in_year_before(F.col("started_at").cast("date"), run_date))
        .groupBy(_SUPPLIER_MATERIAL_KEY)
        .agg(F.count_distinct("incident_id").cast("int").alias("disruption_incidents"))
    )
    records = skew_join(measures, sourcing, "material").join(
        disruptions, _SUPPLIER_MATERIAL_KEY, "left"
    )
    return records.fillna(0, "disruption_incidents")


def _aggregate_order_measures(lines: DataFrame, run_date: date) -> DataFrame:
    is_delivered = lead_days().isNotNull()
    is_inspected = (
        is_delivered & (F.col("quantity") > 0) & F.col("rejected_quantity").isNotNull()
    )
    line_columns = named(
        lead_days=lead_days(),
        on_time=F.when(is_delivered, ~is_late()),
        inspected=F.when(is_inspected, F.col("quantity")),
        rejected=F.when(is_inspected, F.col("rejected_quantity")),
    )

    def to_percentage(numerator: Column, denominator: Column) -> Column:
        return rounded_ratio(numerator * 100, denominator, 2).cast("decimal(18,2)")

    measures = named(
        annual_spend_usd=F.sum("amount_usd"),
        lead_time_days=rounded_ratio(F.sum("lead_days"), F.count("lead_days"), 0).cast(
            "int"
        ),
        on_time_delivery_pct=to_percentage(F.count_if("on_time"), F.count("on_time")),
        quality_reject_pct=to_percentage(F.sum("rejected"), F.sum("inspected")),
    )
    return (
        filter_trailing_year(lines, run_date, "amount_usd", *line_columns)
        .groupBy(_SUPPLIER_MATERIAL_KEY)
        .agg(*measures)
    )


def with_audit_status(
    suppliers: DataFrame, audits: DataFrame, run_date: date
) -> DataFrame:
    """Add each supplier's audit age, certification and compliance flag as of the run date.

    Only audits with a pass or fail outcome are considered. A supplier is certified by an authority
    if it passed its latest audit by that authority.
    """

    def passed_latest_audit(authority: str) -> Column:
        audit = F.struct("audited_on", "audit_id", "outcome")
        return F.max(F.when(F.col("authority") == authority, audit)).outcome == "pass"

    completed = audits.filter(
        (F.col("audited_on") <= run_date) & F.col("outcome").isin("pass", "fail")
    )
    latest = completed.groupBy("supplier_id").agg(
        F.datediff(F.lit(run_date), F.max("audited_on")).alias("last_audit_days_ago"),
        passed_latest_audit("FDA").alias("fda"),
        passed_latest_audit("EMA").alias("ema"),
    )
    fda, ema = F.col("fda"), F.col("ema")
    certification = (
        F.when(fda & ema, "Both").when(fda, "FDA").when(ema, "EMA").otherwise("None")
    )
    return (
        suppliers.join(latest, "supplier_id", "left")
        .withColumn("regulatory_compliance", certification)
        .withColumn(
            "compliance_flag",
            compliance_flag(certification, F.col("last_audit_days_ago")),
        )
        .drop("fda", "ema")
    )


def enrich_records(
    records: DataFrame, audited_suppliers: DataFrame, ratings: DataFrame, run_date: date
) -> DataFrame:
    """Add supplier-level measures to derived records: audit status and country risk rating."""
    current_ratings = (
        get_latest_daily_ratings(ratings.filter(F.col("valid_from") <= run_date))
        .groupBy("country")
        .agg(F.max_by("risk_level", "valid_from").alias("geopolitical_risk_score"))
    )
    supplier_measures = skew_join(
        audited_suppliers, current_ratings, "country", "left"
    ).select(
        "supplier_id",
        "geopolitical_risk_score",
        "regulatory_compliance",
        "last_audit_days_ago",
    )
    return skew_join(records, supplier_measures, "supplier_id", "left")
