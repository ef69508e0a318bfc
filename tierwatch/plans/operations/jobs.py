"""Jobs for order lines, incident reports and audits. Duplicate source rows are counted once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwatch.functions.rows import as_doubles
from tierwatch.model import SNAPSHOT_DATE
from tierwatch.plans.inputs import (
    read_records,
    read_scored,
    read_suppliers,
    write_scores,
)
from tierwatch.plans.operations import deliveries, derived, gaps, incidents
from tierwatch.plans.scoring.scores import SCORE_RESULT_COLUMNS, score
from tierwatch.sources.schemas import AUDITS, COUNTRY_RATINGS, INCIDENTS, PURCHASE_LINES
from tierwatch.sources.tables import read_table
from tierwatch.sources.warehouse import Warehouse, open_warehouse

DERIVED_RECORDS = "derived_supply_records"
COMPLETED_RECORDS = "completed_supply_records"


def _write_derived_records(
    warehouse: Warehouse, data_dir: str, run_date: date
) -> DataFrame:
    lines, reports = (
        read_table(warehouse.spark, data_dir, t) for t in (PURCHASE_LINES, INCIDENTS)
    )
    return warehouse.replace(
        DERIVED_RECORDS, derived.derive_records(lines, reports, run_date)
    )


def _read_audited_suppliers(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    audits = read_table(spark, data_dir, AUDITS)
    return derived.with_audit_status(read_suppliers(spark, data_dir), audits, run_date)


def derive_supply_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Build supply records from the last twelve months of order lines and incident reports.

    Overwrites `derived_supply_records`.
    """
    records = _write_derived_records(
        open_warehouse(spark, output_dir, data_dir), data_dir, run_date
    )
    return records.withColumns(
        as_doubles("annual_spend_usd", "on_time_delivery_pct", "quality_reject_pct")
    )


def audit_status(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Derive every supplier's audit age, certification and compliance flag from the audit log."""
    return _read_audited_suppliers(spark, data_dir, run_date).select(
        "supplier_id", "last_audit_days_ago", "regulatory_compliance", "compliance_flag"
    )


def score_from_source_systems(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Score suppliers using only order lines, incidents, audits and country ratings.

    Overwrites `derived_supply_records`, `completed_supply_records` and `risk_scores`.
    """
    warehouse = open_warehouse(spark, output_dir, data_dir)
    records = derived.enrich_records(
        _write_derived_records(warehouse, data_dir, run_date),
        _read_audited_suppliers(spark, data_dir, run_date),
        read_table(spark, data_dir, COUNTRY_RATINGS),
        run_date,
    )
    records = warehouse.replace(COMPLETED_RECORDS, records)
    scored = score(read_suppliers(spark, data_dir), records, run_date)
    write_scores(warehouse, scored)
    result = scored.select("supplier_id", *SCORE_RESULT_COLUMNS, "scored_on")
    return result.withColumns(as_doubles("total_spend"))


def monthly_delivery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time rate, lead time and its trailing three-month mean per supplier and month."""
    return deliveries.monthly_delivery_trend(
        read_table(spark, data_dir, PURCHASE_LINES)
    )


def overdue_orders(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Report each supplier's overdue open orders by ageing bucket, with its risk score and tier."""
    lines = read_table(spark, data_dir, PURCHASE_LINES)
    return deliveries.overdue_orders(lines, read_scored(spark, data_dir), run_date)


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of actual lead times per supplier country."""
    lines = read_table(spark, data_dir, PURCHASE_LINES)
    return deliveries.lead_time_quantiles(read_suppliers(spark, data_dir), lines)


def lead_time_trends(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Fit a linear trend per supplier and material to detect increasing lead times."""
    return deliveries.lead_time_trends(
        read_table(spark, data_dir, PURCHASE_LINES), run_date
    )


def disruption_downtime(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Merge overlapping incident reports into outages and sum each supplier's downtime."""
    return incidents.disruption_downtime(
        read_table(spark, data_dir, INCIDENTS), run_date
    )


def disrupted_order_value(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Aggregate the orders that were due during each incident."""
    reports, lines = (
        read_table(spark, data_dir, table) for table in (INCIDENTS, PURCHASE_LINES)
    )
    return incidents.disrupted_order_value(reports, lines, run_date)


def material_supply_gaps(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find the periods in which all suppliers of a material were down at the same time."""
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return gaps.find_supply_gaps(
        suppliers, records, read_table(spark, data_dir, INCIDENTS), run_date
    )
