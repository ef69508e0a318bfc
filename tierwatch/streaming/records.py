"""Streaming ingestion, compliance alerts and sourcing status for supply records and changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions import labels
from tierwatch.functions.numbers import sum_or_zero
from tierwatch.functions.rows import as_doubles, named
from tierwatch.operators.joins import skew_join
from tierwatch.plans.changes.merging import is_delete
from tierwatch.plans.ingest import extracts
from tierwatch.plans.offers import join_suppliers
from tierwatch.sources.keyed import KeyedTable
from tierwatch.sources.schemas import (
    COUNT,
    ID,
    TIMESTAMP,
    MONEY,
    MONEY_TOTAL,
    RECORDS,
    TEXT,
    define_table,
)
from tierwatch.sources.warehouse import Warehouse
from tierwatch.streaming.redelivery import first_arrivals
from tierwatch.streaming.runner import run_stream
from tierwatch.streaming.totals import increment_totals

COMPLIANCE_ALERTS = define_table(
    "compliance_alerts",
    change_id=ID,
    changed_at=TIMESTAMP,
    id=ID,
    supplier_id=TEXT,
    supplier_name=TEXT,
    country=TEXT,
    material=TEXT,
    annual_spend_usd=MONEY,
    compliance_flag=TEXT,
)
MATERIAL_STATUS = define_table(
    "material_sourcing_status",
    material=TEXT,
    supplier_count=COUNT,
    sole_source_suppliers=COUNT,
    total_spend_usd=MONEY_TOTAL,
    sourcing_risk_flag=TEXT,
)


def ingest_messages(
    messages: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Append each deduplicated message to the record or quarantine table and return both tables."""
    validated_messages = first_arrivals(
        extracts.validate_record_messages(messages), "message_id"
    )
    selectors_by_table = {
        RECORDS.name: extracts.loaded_records,
        extracts.MESSAGE_QUARANTINE: extracts.rejected_messages,
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for name, selector in selectors_by_table.items():
            warehouse.append_batch(name, selector(batch_df), batch_id)

    run_stream(validated_messages, warehouse, "record_ingest", write_batch)
    records, rejected_messages = (
        warehouse.read(name, selector(validated_messages).schema)
        for name, selector in selectors_by_table.items()
    )
    return records, rejected_messages


def summarize_daily_intake(
    records: DataFrame, rejected_messages: DataFrame
) -> DataFrame:
    """Aggregate message count, distinct supplier count and spend by send date and status."""
    loaded_records = records.withColumn("status", F.lit(extracts.LOADED))
    return (
        loaded_records.unionByName(rejected_messages, allowMissingColumns=True)
        .groupBy(F.col("sent_at").cast("date").alias("sent_on"), "status")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("supplier_id").alias("supplier_count"),
            sum_or_zero("annual_spend_usd").cast("double").alias("spend_usd"),
        )
    )


def alert_on_compliance(
    changes: DataFrame, suppliers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append one alert per change that shows no certification or an overdue audit.

    Each change is evaluated independently, even if it is superseded or its supplier is unknown.
    Only changes that trigger an alert are kept in deduplication state.
    """
    flag = labels.compliance_flag(
        F.col("regulatory_compliance"), F.col("last_audit_days_ago")
    )
    violations = changes.filter(
        ~is_delete() & flag.isin(labels.NON_COMPLIANT, labels.AUDIT_OVERDUE)
    )
    alert_cols = [name for name in changes.columns if name in COMPLIANCE_ALERTS.columns]
    alerts = first_arrivals(
        violations.select(*alert_cols, flag.alias("compliance_flag")), "change_id"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = skew_join(batch_df, suppliers, "supplier_id", "left")
        output_df = enriched_df.select(COMPLIANCE_ALERTS.columns)
        warehouse.append_batch(COMPLIANCE_ALERTS.name, output_df, batch_id)

    run_stream(alerts, warehouse, COMPLIANCE_ALERTS.name, write_batch)
    return warehouse.read(COMPLIANCE_ALERTS.name, COMPLIANCE_ALERTS.schema)


def track_material_sourcing(
    records: DataFrame, suppliers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Maintain the exact supplier count, spend and sourcing risk flag for each material.

    Distinct counts are not additive across batches, so one branch of the stream emits 1 for the
    first occurrence of each supplier-material pair. The other emits every record's measures.
    """
    keys = ["supplier_id", "material"]
    records = records.dropna(subset=keys)
    new_pairs = first_arrivals(records.select(keys), *keys).withColumn(
        "supplier_count", F.lit(1)
    )
    measures = named(
        sole_source_suppliers=F.col("sole_source").eqNullSafe(1).cast("int"),
        total_spend_usd=F.col("annual_spend_usd"),
    )
    events = new_pairs.unionByName(
        records.select(*keys, *measures), allowMissingColumns=True
    )
    status_table = KeyedTable(warehouse, MATERIAL_STATUS, "material")

    def with_risk_flag(totals: DataFrame) -> DataFrame:
        flag = labels.sourcing_risk_flag(
            F.col("supplier_count"), F.col("sole_source_suppliers")
        )
        return totals.withColumn("sourcing_risk_flag", flag)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = join_suppliers(batch_df, suppliers).drop("supplier_id")
        increment_totals(
            status_table, increments, ["material"], batch_id, with_risk_flag
        )

    run_stream(events, warehouse, MATERIAL_STATUS.name, write_batch)
    return status_table.read().withColumns(as_doubles("total_spend_usd"))
