"""Supply gaps: periods in which all suppliers of a material were down at the same time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.dates import seconds_between, start_of_day
from tierwatch.operators.intervals import with_run_start
from tierwatch.operators.joins import skew_join, tiled_join
from tierwatch.operators.ordered import max_before, sum_before, with_running_aggregates
from tierwatch.plans.offers import build_offers
from tierwatch.sources.scratch import stage

_SUPPLIER_MATERIAL_KEY = ["supplier_id", "material"]


def find_supply_gaps(
    suppliers: DataFrame, records: DataFrame, incidents: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per material and maximal interval in which all of its suppliers were down.

    An incident applies to the specified material, or to all of the supplier's materials if that is
    null, and is clipped to the start of the run date. Outages are merged per supplier and material;
    a running sum over their start and end events then counts the suppliers that are down.
    """
    intervals = stage(
        incidents.withColumn("ended_at", F.least("ended_at", start_of_day(run_date)))
        .filter(
            F.col("supplier_id").isNotNull() & (F.col("started_at") < F.col("ended_at"))
        )
        .select(*_SUPPLIER_MATERIAL_KEY, "started_at", "ended_at")
        .distinct()
    )
    supplier_wide_outages = _merge_intervals(
        intervals.filter(F.isnull("material")), ["supplier_id"]
    )
    offers = _find_at_risk_offers(build_offers(records, suppliers), intervals)
    outages = skew_join(intervals, offers, _SUPPLIER_MATERIAL_KEY).unionByName(
        tiled_join(offers, stage(supplier_wide_outages), "supplier_id")
    )
    events = F.stack(F.lit(2), "started_at", F.lit(1), "ended_at", F.lit(-1))
    deltas = (
        _merge_intervals(
            outages.distinct(), [*_SUPPLIER_MATERIAL_KEY, "supplier_count"]
        )
        .select("material", "supplier_count", events.alias("gap_end", "change"))
        .groupBy("material", "supplier_count", "gap_end")
        .agg(F.sum("change").alias("change"))
    )
    # No outage can start while all suppliers are down, so the next event always ends the gap.
    running_aggs = {
        "stopped": sum_before(F.col("change")),
        "gap_start": max_before(F.col("gap_end")),
    }
    hours = seconds_between(F.col("gap_start"), F.col("gap_end")).cast("double") / 3600
    return (
        with_running_aggregates(deltas, ["material"], ["gap_end"], **running_aggs)
        .filter(F.col("stopped") == F.col("supplier_count"))
        .select(
            "material",
            "gap_start",
            "gap_end",
            hours.alias("gap_hours"),
            "supplier_count",
        )
    )


def _find_at_risk_offers(offers: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return offers, with `supplier_count`, for materials whose suppliers all had an incident."""
    affected_suppliers = intervals.select(
        "supplier_id", F.lit(True).alias("was_hit")
    ).distinct()
    at_risk = (
        skew_join(offers, affected_suppliers, "supplier_id", "left")
        .groupBy("material")
        .agg(F.count("*").alias("supplier_count"), F.count("was_hit").alias("hit"))
        .filter(F.col("hit") == F.col("supplier_count"))
    )
    return stage(skew_join(offers, at_risk.drop("hit"), "material"))


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    runs = with_run_start(intervals, keys, "started_at", "ended_at")
    by_run = runs.groupBy(*keys, F.col("run_start").alias("started_at"))
    return by_run.agg(F.max("ended_at").alias("ended_at"))
