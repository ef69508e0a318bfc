"""Streaming pipelines for order lines and incident reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.rows import as_doubles, named
from tierwatch.operators.intervals import with_run_start
from tierwatch.operators.joins import skew_join
from tierwatch.plans.operations.lines import is_late, received_on
from tierwatch.sources.keyed import KeyedTable
from tierwatch.sources.schemas import (
    COUNT,
    DATE,
    TIMESTAMP,
    MONEY_TOTAL,
    TEXT,
    define_table,
)
from tierwatch.sources.warehouse import Warehouse
from tierwatch.streaming.redelivery import first_arrivals
from tierwatch.streaming.runner import run_stream
from tierwatch.streaming.totals import increment_totals, summed

WEEKLY_DELIVERIES = define_table(
    "weekly_deliveries",
    week_start=DATE,
    country=TEXT,
    receipts=COUNT,
    late_receipts=COUNT,
    received_quantity=COUNT,
    rejected_quantity=COUNT,
    amount_usd=MONEY_TOTAL,
)
_RUN_COLUMNS = {
    "supplier_id": TEXT,
    "first_started_at": TIMESTAMP,
    "last_started_at": TIMESTAMP,
    "incident_count": COUNT,
}
RUN_MATERIALS = define_table("incident_run_materials", **_RUN_COLUMNS, material=TEXT)
BURSTS = define_table("disruption_bursts", **_RUN_COLUMNS, material_count=COUNT)
LATE_AFTER_DISRUPTION = "late_after_disruption"


def track_weekly_deliveries(
    order_lines: DataFrame, suppliers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Maintain totals of receipts, late receipts, quantity and value by week and supplier country.

    Weeks start on Monday. Unknown suppliers are grouped under a null country. Each batch is
    pre-aggregated by supplier before the join with the supplier table.
    """
    measures = {
        "receipts": F.lit(1),
        "late_receipts": F.zeroifnull(is_late().cast("int")),
        "received_quantity": F.zeroifnull("quantity"),
        "rejected_quantity": F.zeroifnull("rejected_quantity"),
        "amount_usd": F.zeroifnull("amount_usd"),
    }
    receipts = (
        order_lines.dropna(subset="received_at")
        .withColumn("week_start", F.trunc(received_on(), "week"))
        .select("line_id", "supplier_id", "week_start", *named(**measures))
        .transform(first_arrivals, "line_id")
    )
    weekly_table = KeyedTable(warehouse, WEEKLY_DELIVERIES, "week_start")

    def aggregate_by_supplier(batch_df: DataFrame) -> DataFrame:
        return summed(batch_df, ["supplier_id", "week_start"], measures)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        countries = suppliers.select("supplier_id", "country")
        increments = skew_join(batch_df, countries, "supplier_id", "left").drop(
            "supplier_id"
        )
        increment_totals(weekly_table, increments, ["week_start", "country"], batch_id)

    run_stream(
        receipts, warehouse, WEEKLY_DELIVERIES.name, write_batch, aggregate_by_supplier
    )
    return weekly_table.read().withColumns(as_doubles("amount_usd"))


def track_bursts(
    incidents: DataFrame, warehouse: Warehouse, max_gap: timedelta, min_incidents: int
) -> DataFrame:
    """Sessionize incidents by supplier and maintain a table of runs with at least `min_incidents`.

    Consecutive incidents in a run start within `max_gap`. All runs, including short ones, are
    stored as one row per run and material. New incidents are merged with those rows as intervals,
    so a late report can extend a run or merge two without retaining individual incidents.
    """
    deduplicated_incidents = (
        incidents.dropna(subset=["supplier_id", "started_at"])
        .select("incident_id", "supplier_id", "material", "started_at")
        .transform(first_arrivals, "incident_id")
    )
    runs_table = KeyedTable(warehouse, RUN_MATERIALS, "supplier_id")
    bursts_table = KeyedTable(warehouse, BURSTS, "supplier_id")

    def convert_to_runs(batch_df: DataFrame) -> DataFrame:
        counts = batch_df.groupBy("supplier_id", "started_at", "material").count()
        intervals = counts.select(
            "supplier_id", "started_at", "started_at", "count", "material"
        )
        return intervals.toDF(*RUN_MATERIALS.columns)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = batch_df.select("supplier_id").distinct()
        runs_table.update(
            affected_keys,
            lambda runs: _merge_runs(runs.unionByName(batch_df), max_gap),
            batch_id,
        )
        run_totals = (
            runs_table.read(affected_keys)
            .groupBy("supplier_id", "first_started_at")
            .agg(*_run_aggregates(), F.count("material").alias("material_count"))
        )
        bursts_table.put(
            affected_keys, run_totals.filter(F.col("incident_count") >= min_incidents)
        )

    run_stream(
        deduplicated_incidents, warehouse, BURSTS.name, write_batch, convert_to_runs
    )
    return bursts_table.read()


def _merge_runs(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    padded_intervals = intervals.withColumn("reach", F.col("last_started_at") + max_gap)
    return (
        with_run_start(
            padded_intervals, ["supplier_id"], "first_started_at", "reach", ["material"]
        )
        .groupBy(
            "supplier_id", F.col("run_start").alias("first_started_at"), "material"
        )
        .agg(*_run_aggregates())
    )


def _run_aggregates() -> list[Column]:
    return named(
        last_started_at=F.max("last_started_at"), incident_count=F.sum("incident_count")
    )


def link_late_deliveries(
    incidents: DataFrame,
    order_lines: DataFrame,
    warehouse: Warehouse,
    window_days: int,
    num_salts: int,
) -> DataFrame:
    """Join incidents to late order lines received in the next `window_days` and append the matches.

    This is a stream-stream join on supplier and material, so either side may arrive first. To
    spread hot keys across tasks, the join key also includes a time bucket (`period`) and a salt
    (`lane`). Each order line has one of each, while each incident is replicated across all salts
    in the two time buckets that its window can overlap.
    """
    join_keys = ["supplier_id", "material"]

    def time_bucket(timestamp_col: str) -> Column:
        return F.floor(F.unix_date(F.col(timestamp_col).cast("date")) / window_days)

    salted_incidents = (
        incidents.dropna(subset=[*join_keys, "started_at"])
        .select("incident_id", *join_keys, "started_at", "cause")
        .transform(first_arrivals, "incident_id")
        .withColumn(
            "period",
            F.explode(
                F.array(time_bucket("started_at"), time_bucket("started_at") + 1)
            ),
        )
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
    )
    days_late = F.datediff(received_on(), "promised_on").alias("days_late")
    late_lines = (
        order_lines.dropna(subset=join_keys)
        .filter(is_late())
        .select("line_id", *join_keys, "received_at", days_late, "amount_usd")
        .transform(first_arrivals, "line_id")
        .withColumn("period", time_bucket("received_at"))
        .withColumn("lane", F.pmod(F.hash("line_id"), F.lit(num_salts)))
    )
    started_at = F.col("started_at")
    matches = (
        salted_incidents.join(late_lines, [*join_keys, "period", "lane"])
        .filter(
            F.col("received_at").between(
                started_at, started_at + timedelta(days=window_days)
            )
        )
        .select(
            "incident_id", "line_id", *join_keys, "cause", "days_late", "amount_usd"
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_batch(LATE_AFTER_DISRUPTION, batch_df, batch_id)

    run_stream(matches, warehouse, LATE_AFTER_DISRUPTION, write_batch)
    return warehouse.read(LATE_AFTER_DISRUPTION, matches.schema)
