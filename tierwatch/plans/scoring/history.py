"""Point-in-time supplier scores for past month ends."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.functions.dates import month_index
from tierwatch.functions.rows import named
from tierwatch.plans.scoring.factors import (
    factors_from_totals,
    map_totals,
    aggregate_measures,
)
from tierwatch.plans.scoring.scores import bound_aggregates, with_scores
from tierwatch.sources.scratch import stage, stage_with_metrics
from tierwatch.sources.warehouse import Warehouse

HISTORY_TABLE = "risk_score_history"


def compute_month_end_factors(
    suppliers: DataFrame, records: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Compute supplier factors as of each date in `month_ends`, which must be consecutive.

    The records are scanned only once: monthly aggregates are summed cumulatively, then
    forward-filled across months in which a supplier has no new records.
    """
    first_month_end = F.lit(month_ends[0])
    last_month_end = F.lit(month_ends[-1])
    month_offset = F.greatest(
        month_index(F.col("record_date")) - month_index(first_month_end), F.lit(0)
    )
    records_to_date = records.filter(F.col("record_date") <= last_month_end).withColumn(
        "month", month_offset
    )
    monthly_totals = aggregate_measures(records_to_date, "supplier_id", "month").join(
        suppliers, "supplier_id", "semi"
    )
    supplier_window = Window.partitionBy("supplier_id").orderBy("month")
    cumulative_totals = map_totals(
        monthly_totals, lambda total: F.sum(total).over(supplier_window)
    )
    return (
        factors_from_totals(cumulative_totals)
        .withColumn(
            "next_month", F.lead("month", default=len(month_ends)).over(supplier_window)
        )
        .withColumn("month", F.explode(F.sequence("month", F.col("next_month") - 1)))
        .withColumn("scored_on", F.last_day(F.add_months(first_month_end, "month")))
        .drop("month", "next_month")
    )


def backfill(
    warehouse: Warehouse, monthly_factors: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Score each month end using its own factor bounds and overwrite only those history partitions.

    Returns the full history table.
    """
    monthly_factors = stage(monthly_factors)
    bounds, metrics = stage_with_metrics(
        monthly_factors.groupBy("scored_on").agg(*named(**bound_aggregates())),
        dates=F.collect_set(F.col("scored_on").cast("string")),
    )
    # Safe to broadcast: the bounds have one row per requested month, regardless of data size.
    history = with_scores(
        monthly_factors.join(F.broadcast(bounds), "scored_on")
    ).select("scored_on", "supplier_id", "composite_score", "risk_tier")
    empty_partitions = {day.isoformat() for day in month_ends} - set(metrics["dates"])
    warehouse.replace_partitions(HISTORY_TABLE, history, "scored_on", empty_partitions)
    return warehouse.read(HISTORY_TABLE, history.schema)


def with_previous_month(history: DataFrame) -> DataFrame:
    """Add each supplier's score and tier from the previous month end, or null if it has no row."""
    supplier_window = Window.partitionBy("supplier_id").orderBy("scored_on")
    month = month_index(F.col("scored_on"))
    is_consecutive = month == F.lag(month).over(supplier_window) + 1
    return history.withColumns(
        {
            "previous_score": F.when(
                is_consecutive, F.lag("composite_score").over(supplier_window)
            ),
            "previous_tier": F.when(
                is_consecutive, F.lag("risk_tier").over(supplier_window)
            ),
        }
    )
