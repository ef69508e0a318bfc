"""Incident impact: supplier downtime and affected orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.dates import seconds_between, start_of_day
from tierwatch.functions.rows import as_doubles, named
from tierwatch.operators.intervals import sum_over_ranges, with_run_start
from tierwatch.plans.operations.lines import is_late, deduplicate_lines


def disruption_downtime(incidents: DataFrame, run_date: date) -> DataFrame:
    """Merge overlapping incidents into outages and compute counts and downtime per supplier.

    Incidents are clipped to the start of the run date; those with no positive duration are dropped.
    """
    intervals = (
        incidents.withColumn("ended_at", F.least("ended_at", start_of_day(run_date)))
        .filter(
            F.col("supplier_id").isNotNull() & (F.col("started_at") < F.col("ended_at"))
        )
        .select("incident_id", "supplier_id", "started_at", "ended_at")
        .distinct()
    )
    outages = (
        with_run_start(
            intervals, ["supplier_id"], "started_at", "ended_at", ["incident_id"]
        )
        .groupBy("supplier_id", "run_start")
        .agg(
            F.count("*").alias("incidents"),
            seconds_between(F.col("run_start"), F.max("ended_at")).alias("seconds"),
        )
    )
    return outages.groupBy("supplier_id").agg(
        F.sum("incidents").alias("incident_count"),
        F.count("*").alias("outage_count"),
        (F.sum("seconds").cast("double") / 3600).alias("downtime_hours"),
        (F.max("seconds").cast("double") / 3600).alias("longest_hours"),
    )


def disrupted_order_value(
    incidents: DataFrame, lines: DataFrame, run_date: date
) -> DataFrame:
    """Compute the count, value and missed count of the supplier's lines due during each incident.

    An incident with a null material affects all materials, so each line is counted under both its
    own material and null. Open-ended incidents are treated as ending on the run date.
    """
    date_ranges = (
        incidents.dropna(subset=["supplier_id", "started_at"])
        .select(
            "incident_id",
            "supplier_id",
            "material",
            F.col("started_at").cast("date").alias("first_day"),
            F.coalesce(F.col("ended_at").cast("date"), F.lit(run_date)).alias(
                "last_day"
            ),
        )
        .distinct()
    )
    measures = {
        "lines_hit": F.lit(1),
        "amount_hit_usd": F.col("amount_usd"),
        "lines_missed": F.coalesce(is_late(), F.lit(True)).cast("int"),
    }
    due_lines = deduplicate_lines(
        lines.dropna(subset=["supplier_id", "promised_on"]),
        "supplier_id",
        "material",
        *named(day=F.col("promised_on"), **measures),
    ).withColumn(
        "material", F.explode(F.array_distinct(F.array("material", F.lit(None))))
    )
    totals = sum_over_ranges(
        date_ranges,
        due_lines,
        ["supplier_id", "material"],
        "incident_id",
        list(measures),
    )
    return totals.drop("material").withColumns(as_doubles("amount_hit_usd"))
