"""Streaming pipelines for risk scores and tier alerts.

Both maintain the additive totals used to derive the risk factors, so a batch never has to reread a
supplier's records.
"""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.functions.labels import tier_level
from tierwatch.model import HIGH_SCORE
from tierwatch.operators.skew import is_broadcastable
from tierwatch.plans.changes.merging import MergedTable, is_delete
from tierwatch.plans.scoring.factors import (
    MEASURES,
    TOTALS,
    factors_from_totals,
    map_totals,
    aggregate_measures,
)
from tierwatch.plans.scoring.scores import fixed_bounds, score_population, with_scores
from tierwatch.session import stored_partition_count
from tierwatch.sources.keyed import KeyedTable
from tierwatch.sources.schemas import (
    COUNT,
    DATE,
    MONEY_TOTAL,
    DOUBLE,
    RECORDS,
    RISK_SCORES,
    TEXT,
    define_table,
)
from tierwatch.sources.scratch import stage
from tierwatch.sources.warehouse import Warehouse
from tierwatch.streaming.runner import run_stream
from tierwatch.streaming.totals import increment_totals

# Daily totals have nearly as many rows as the records, and each task holds its partition in memory.
DAILY_ROWS_PER_TASK = 200_000

LIVE_SCORES = RISK_SCORES.extended(total_materials=COUNT, total_spend=MONEY_TOTAL)
SUPPLIER_TOTALS = define_table("supplier_totals", supplier_id=TEXT, **TOTALS)
DAILY_TOTALS = define_table(
    "supplier_daily_totals", supplier_id=TEXT, record_date=DATE, **TOTALS
)
TIER_ALERTS = define_table(
    "tier_alerts",
    supplier_id=TEXT,
    alert_on=DATE,
    composite_score=DOUBLE,
    risk_tier=TEXT,
    previous_tier=TEXT,
)


def track_scores(
    changes: DataFrame,
    suppliers: DataFrame,
    snapshot: DataFrame,
    warehouse: Warehouse,
    run_date: date,
) -> DataFrame:
    """Merge a stream of record changes into the stored records, and rescore after every batch.

    Each change subtracts the record's old values from its previous supplier's totals and adds the
    new values to its current supplier's. Any change can shift the normalization bounds, so all
    suppliers are rescored from the totals.
    """
    records_table = MergedTable(warehouse, RECORDS, snapshot)
    totals_table = KeyedTable(warehouse, SUPPLIER_TOTALS, "supplier_id")
    if not totals_table.exists():
        totals_table.create(_aggregate_supplier_totals(records_table.read()))

    def rescore() -> None:
        active_factors = factors_from_totals(
            totals_table.read().filter(F.col("record_count") > 0)
        )
        scores = score_population(
            suppliers.join(active_factors, "supplier_id"), run_date
        )
        warehouse.replace(LIVE_SCORES.name, scores.select(LIVE_SCORES.columns))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_changes = records_table.unapplied(batch_df)
        retractions = map_totals(
            _aggregate_supplier_totals(records_table.replaced_by(pending_changes)),
            F.negative,
        )
        additions = _aggregate_supplier_totals(pending_changes.filter(~is_delete()))
        # Update the totals first, because merging the changes overwrites the old record values.
        increment_totals(
            totals_table, additions.unionByName(retractions), ["supplier_id"], batch_id
        )
        records_table.apply(pending_changes)
        rescore()

    if not run_stream(changes, warehouse, LIVE_SCORES.name, write_batch):
        rescore()
    return warehouse.read(LIVE_SCORES.name, LIVE_SCORES.schema)


def _aggregate_supplier_totals(records: DataFrame) -> DataFrame:
    return aggregate_measures(records.dropna(subset="supplier_id"), "supplier_id")


def alert_on_tier_escalations(
    records: DataFrame,
    suppliers: DataFrame,
    bounds: dict[str, float | None],
    warehouse: Warehouse,
) -> DataFrame:
    """Maintain a table of the dates when a supplier's running score escalated to HIGH or CRITICAL.

    The bounds are fixed, so a supplier's alerts depend only on its own records. Late records are
    attributed to their record date. Alerts for every supplier in a batch are recomputed from its
    daily totals, which may update or retract earlier alerts.
    """
    daily_table = KeyedTable(warehouse, DAILY_TOTALS, "supplier_id")
    alerts_table = KeyedTable(warehouse, TIER_ALERTS, "supplier_id")
    daily_keys = ["supplier_id", "record_date"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by input partition so a hot supplier-date key does not overload one task.
        num_partitions = _estimate_partition_count(batch_df)
        salted_keys = [*daily_keys, "_source"]
        salted_df = batch_df.withColumn("_source", F.spark_partition_id()).repartition(
            num_partitions, *salted_keys
        )
        totals = (
            aggregate_measures(salted_df, *salted_keys)
            .drop("_source")
            .repartition(num_partitions, "supplier_id")
        )
        affected_keys = batch_df.select("supplier_id").distinct()
        affected_keys = stage(affected_keys.join(suppliers, "supplier_id", "semi"))
        # Use inner joins because Spark would push a semi join below the repartition.
        increment_totals(
            daily_table, totals.join(affected_keys, "supplier_id"), daily_keys, batch_id
        )
        # Filter on read only if the keys can be broadcast; it is not worth an extra shuffle.
        history = daily_table.read(
            affected_keys if is_broadcastable(affected_keys) else None
        )
        history = history.repartition(_estimate_partition_count(history), "supplier_id")
        alerts_table.put(
            affected_keys,
            detect_tier_escalations(history.join(affected_keys, "supplier_id"), bounds),
        )

    dated_records = records.dropna(subset=daily_keys).select(*daily_keys, *MEASURES)
    run_stream(dated_records, warehouse, TIER_ALERTS.name, write_batch)
    return alerts_table.read()


def _estimate_partition_count(rows: DataFrame) -> int:
    return max(
        stored_partition_count(rows.sparkSession),
        ceil(rows.count() / DAILY_ROWS_PER_TASK),
    )


def detect_tier_escalations(
    daily_totals: DataFrame, bounds: dict[str, float | None]
) -> DataFrame:
    """Return the dates when a supplier's running score moves up a tier to HIGH or above.

    The window has one row per supplier and day, so the date range bounds each partition's size.
    """
    supplier_window = Window.partitionBy("supplier_id").orderBy("record_date")
    cumulative_window = supplier_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = map_totals(
        daily_totals, lambda total: F.sum(total).over(cumulative_window)
    )
    score = F.col("composite_score")
    return (
        with_scores(factors_from_totals(running_totals), fixed_bounds(bounds))
        .withColumn("previous_score", F.lag(score).over(supplier_window))
        .withColumn("previous_tier", F.lag("risk_tier").over(supplier_window))
        .filter(
            (score >= HIGH_SCORE)
            & (tier_level(score) > tier_level(F.col("previous_score")))
        )
        .withColumnRenamed("record_date", "alert_on")
        .select(TIER_ALERTS.columns)
    )
