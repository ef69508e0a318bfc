"""Streaming job entry points. Each processes new input files and returns its persisted result.

Give each job a dedicated, persistent output directory. It holds the job's tables and checkpoint,
so the next run, or a restart after a failure, resumes where the previous one stopped.
"""

from datetime import date, timedelta
from math import isqrt

from pyspark.sql import DataFrame, SparkSession

from tierwatch.functions.rows import as_doubles
from tierwatch.model import SNAPSHOT_DATE
from tierwatch.plans.inputs import read_records, read_suppliers
from tierwatch.plans.scoring.factors import compute_supplier_factors
from tierwatch.plans.scoring.scores import (
    FACTOR_BOUNDS,
    SCORE_RESULT_COLUMNS,
    collect_bounds,
    factor_bounds,
)
from tierwatch.session import stored_partition_count
from tierwatch.sources.schemas import (
    INCIDENTS,
    PURCHASE_LINES,
    RECORD_CHANGES,
    RECORD_MESSAGES,
    RECORDS,
)
from tierwatch.sources.tables import read_table, stream_table
from tierwatch.sources.warehouse import open_warehouse
from tierwatch.streaming import operations, records, scores


def stream_record_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming messages and load them into the record table, quarantining invalid ones.

    Returns message counts, supplier counts and spend by day and status.
    """
    messages = stream_table(spark, data_dir, RECORD_MESSAGES)
    warehouse = open_warehouse(spark, output_dir, data_dir)
    return records.summarize_daily_intake(*records.ingest_messages(messages, warehouse))


def stream_compliance_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on every incoming record change that shows no certification or an overdue audit."""
    return records.alert_on_compliance(
        stream_table(spark, data_dir, RECORD_CHANGES),
        read_suppliers(spark, data_dir),
        open_warehouse(spark, output_dir, data_dir),
    )


def stream_material_sourcing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each material's single-source status as supply records arrive."""
    return records.track_material_sourcing(
        stream_table(spark, data_dir, RECORDS),
        read_suppliers(spark, data_dir),
        open_warehouse(spark, output_dir, data_dir),
    )


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Update the stored records and risk scores from the stream of record changes."""
    risk_scores = scores.track_scores(
        stream_table(spark, data_dir, RECORD_CHANGES),
        read_suppliers(spark, data_dir),
        read_records(spark, data_dir),
        open_warehouse(spark, output_dir, data_dir),
        run_date,
    )
    return risk_scores.select("supplier_id", *SCORE_RESULT_COLUMNS).withColumns(
        as_doubles("total_spend")
    )


def stream_tier_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bounds_dir: str | None = None,
) -> DataFrame:
    """Alert when incoming records escalate a supplier to the HIGH or CRITICAL tier.

    Scores are normalized with the bounds that `factor_bounds` stored in `bounds_dir`, making alerts
    independent of file arrival times. Without `bounds_dir`, bounds are computed from the records
    present at the first run with data. In both cases they stay fixed for the output directory.
    """
    warehouse = open_warehouse(spark, output_dir, data_dir)
    suppliers = read_suppliers(spark, data_dir)
    if bounds_dir:
        stored_bounds = read_table(spark, bounds_dir, FACTOR_BOUNDS)
        warehouse.pin("tier_alert_bounds", **collect_bounds(stored_bounds))

    def compute_current_bounds() -> dict[str, float | None]:
        factors = compute_supplier_factors(suppliers, read_records(spark, data_dir))
        return collect_bounds(factor_bounds(factors))

    bounds = warehouse.frozen("tier_alert_bounds", compute_current_bounds)
    record_stream = stream_table(spark, data_dir, RECORDS)
    return scores.alert_on_tier_escalations(record_stream, suppliers, bounds, warehouse)


def stream_weekly_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor receipts, late deliveries and rejects per country and week as order lines arrive."""
    return operations.track_weekly_deliveries(
        stream_table(spark, data_dir, PURCHASE_LINES),
        read_suppliers(spark, data_dir),
        open_warehouse(spark, output_dir, data_dir),
    )


def stream_disruption_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_gap_hours: int = 168,
    min_incidents: int = 3,
) -> DataFrame:
    """Detect bursts of closely spaced incidents per supplier as reports arrive."""
    warehouse = open_warehouse(spark, output_dir, data_dir)
    warehouse.pin(
        "burst_rules", max_gap_hours=max_gap_hours, min_incidents=min_incidents
    )
    incidents = stream_table(spark, data_dir, INCIDENTS)
    return operations.track_bursts(
        incidents, warehouse, timedelta(hours=max_gap_hours), min_incidents
    )


def stream_late_after_disruption(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_days: int = 30,
    lanes: int | None = None,
) -> DataFrame:
    """Join the stream of late deliveries to recent incidents for the same supplier and material.

    `lanes` is the number of salt buckets per supplier, material and window. Join state holds a copy
    of each incident per bucket, so the default is twice the square root of the partition count.
    """
    warehouse = open_warehouse(spark, output_dir, data_dir)
    default_rules = {
        "window_days": window_days,
        "lanes": 2 * isqrt(stored_partition_count(spark)),
    }
    lanes = lanes or warehouse.frozen("late_link_rules", lambda: default_rules)["lanes"]
    warehouse.pin("late_link_rules", window_days=window_days, lanes=lanes)
    incidents, order_lines = (
        stream_table(spark, data_dir, table) for table in (INCIDENTS, PURCHASE_LINES)
    )
    return operations.link_late_deliveries(
        incidents, order_lines, warehouse, window_days, lanes
    )
