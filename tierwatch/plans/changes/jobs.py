"""Jobs that apply change feeds.

Merge jobs update the target table in their output directory, initializing it from the snapshot in
the data directory if it does not exist. A merge writes only the rows changed by its feed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwatch.model import SNAPSHOT_DATE
from tierwatch.plans.changes import versions
from tierwatch.plans.changes.merging import MergedTable, apply_changes
from tierwatch.plans.inputs import (
    read_records,
    read_scored,
    read_suppliers,
    write_scores,
)
from tierwatch.plans.scoring.factors import compute_supplier_factors
from tierwatch.plans.scoring.scores import score
from tierwatch.sources.schemas import (
    RECORD_CHANGES,
    RECORDS,
    SUPPLIER_CHANGES,
    SUPPLIERS,
    Table,
)
from tierwatch.sources.tables import read_table
from tierwatch.sources.warehouse import Warehouse, open_warehouse

SUPPLIER_HISTORY = "supplier_history"


def _merge_change_feed(
    warehouse: Warehouse, data_dir: str, table: Table, feed: Table
) -> DataFrame:
    snapshot, changes = (
        read_table(warehouse.spark, data_dir, source) for source in (table, feed)
    )
    return MergedTable(warehouse, table, snapshot).merge(changes)


def merge_supplier_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into `supplier_master` and return the updated table."""
    warehouse = open_warehouse(spark, output_dir, data_dir)
    return _merge_change_feed(warehouse, data_dir, SUPPLIERS, SUPPLIER_CHANGES)


def merge_record_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a feed of upserts and deletes into the stored `supply_chain_records`, and return it."""
    warehouse = open_warehouse(spark, output_dir, data_dir)
    return _merge_change_feed(warehouse, data_dir, RECORDS, RECORD_CHANGES)


def rescore_after_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Merge both feeds, rescore all suppliers, and report additions, removals and tier changes.

    Overwrites `risk_scores`. Normalization bounds are recomputed, so unchanged suppliers can also
    get a different score or tier.
    """
    warehouse = open_warehouse(spark, output_dir, data_dir)
    suppliers = _merge_change_feed(warehouse, data_dir, SUPPLIERS, SUPPLIER_CHANGES)
    records = _merge_change_feed(warehouse, data_dir, RECORDS, RECORD_CHANGES)
    new_scores = write_scores(warehouse, score(suppliers, records, run_date))
    return versions.tier_movements(read_scored(spark, data_dir), new_scores)


def score_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run both feeds and attribute score changes to supplier factors and normalization bounds.

    Scores are relative, so they also change when other suppliers shift the bounds. Writes no tables.
    """
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    new_factors = compute_supplier_factors(
        apply_changes(suppliers, read_table(spark, data_dir, SUPPLIER_CHANGES)),
        apply_changes(records, read_table(spark, data_dir, RECORD_CHANGES)),
    )
    return versions.score_change_causes(
        compute_supplier_factors(suppliers, records), new_factors
    )


def supplier_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each supplier version and its validity period to `supplier_history` (SCD Type 2)."""
    changes = read_table(spark, data_dir, SUPPLIER_CHANGES)
    history = versions.build_supplier_history(read_suppliers(spark, data_dir), changes)
    return open_warehouse(spark, output_dir, data_dir).replace(
        SUPPLIER_HISTORY, history
    )
