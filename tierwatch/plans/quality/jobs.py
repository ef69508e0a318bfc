"""Data quality jobs that validate and clean the scoring inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwatch.model import SNAPSHOT_DATE
from tierwatch.plans.inputs import read_records, read_suppliers
from tierwatch.plans.quality import cleaning, consistency, constraints
from tierwatch.sources.schemas import PURCHASE_LINES, RECORDS
from tierwatch.sources.scratch import stage
from tierwatch.sources.tables import read_table
from tierwatch.sources.warehouse import open_warehouse


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, missing required values and records with unknown supplier ids."""
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return constraints.constraint_violations(suppliers, records)


def record_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-range values of each measure, and suppliers that never report it."""
    return constraints.profile_measures(read_records(spark, data_dir))


def duplicate_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers registered under multiple ids, which understates spend concentration."""
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return consistency.duplicate_suppliers(suppliers, records)


def unmatched_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend left unscored because its supplier id is unknown, with suggested fixes."""
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return consistency.unmatched_spend(suppliers, records)


def sole_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered sole-source flags that contradict the actual supplier count."""
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return consistency.sole_source_conflicts(suppliers, records)


def lead_time_outliers(
    spark: SparkSession, data_dir: str, min_records: int = 8
) -> DataFrame:
    """Find records whose lead time is an outlier for their material."""
    return consistency.find_lead_time_outliers(
        read_records(spark, data_dir), min_records
    )


def reconcile_spend(
    spark: SparkSession,
    data_dir: str,
    run_date: date = SNAPSHOT_DATE,
    tolerance_pct: int = 5,
) -> DataFrame:
    """Reconcile recorded annual spend against purchase orders from the last twelve months."""
    records = read_records(spark, data_dir)
    lines = read_table(spark, data_dir, PURCHASE_LINES)
    return consistency.reconcile_spend(records, lines, run_date, tolerance_pct)


def clean_supply_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair mistyped keys and deduplicate to the latest record per supplier and material.

    Overwrites `supply_chain_records` and the quarantine table `rejected_supply_records`, which
    holds the rejected records unmodified. Returns every record's repaired keys and status.
    """
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    classified = stage(cleaning.classify_records(suppliers, records))
    open_warehouse(spark, output_dir, data_dir).replace_all(
        {
            RECORDS.name: cleaning.get_valid_records(classified),
            cleaning.RECORD_QUARANTINE: cleaning.get_rejected_records(classified),
        }
    )
    return cleaning.apply_repaired_keys(classified).select(
        "id", "supplier_id", "material", "status", "kept_id"
    )
