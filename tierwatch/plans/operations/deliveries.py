"""Delivery performance metrics computed from purchase lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.functions.dates import month_index, start_of_day
from tierwatch.functions.numbers import exact_mean, percent, sum_or_zero
from tierwatch.plans.offers import join_suppliers
from tierwatch.plans.operations.lines import (
    deliveries,
    is_late,
    deduplicate_lines,
    received_on,
)
from tierwatch.sources.scratch import stage

_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
_QUANTILE_ACCURACY = 2000


def monthly_delivery_trend(lines: DataFrame) -> DataFrame:
    """Compute delivery count, lead time and on-time rate per supplier and month of receipt.

    `trailing_lead_days` covers the current and two preceding calendar months. The window runs over
    monthly aggregates, so its size does not depend on a supplier's delivery volume.
    """
    month = F.trunc(received_on(), "month").alias("month_start")
    monthly = (
        deliveries(lines, month, is_late().alias("late"))
        .groupBy("supplier_id", "month_start")
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("lead_days").alias("days"),
            percent(F.count_if(~F.col("late")), F.count("late")).alias("on_time_pct"),
        )
    )
    month_window = Window.partitionBy("supplier_id").orderBy(
        month_index(F.col("month_start"))
    )
    trailing_window = month_window.rangeBetween(-2, 0)
    trailing_avg = F.sum("days").over(trailing_window) / F.sum("deliveries").over(
        trailing_window
    )
    return monthly.select(
        "supplier_id",
        "month_start",
        "deliveries",
        (F.col("days") / F.col("deliveries")).alias("avg_lead_days"),
        "on_time_pct",
        trailing_avg.alias("trailing_lead_days"),
    )


def overdue_orders(lines: DataFrame, scores: DataFrame, run_date: date) -> DataFrame:
    """Aggregate lines that are open and past due on the run date into ageing buckets per supplier."""
    still_open = F.isnull("received_at") | (
        F.col("received_at") >= start_of_day(run_date)
    )
    past_due = F.col("promised_on") < run_date
    overdue = lines.filter(still_open & past_due).dropna(subset="supplier_id")
    age = F.col("age")

    def sum_amount_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("amount_usd"))).cast("double")

    days_overdue = F.datediff(F.lit(run_date), "promised_on").alias("age")
    return (
        deduplicate_lines(overdue, "supplier_id", "amount_usd", days_overdue)
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("overdue_lines"),
            F.max(age).alias("max_days_overdue"),
            sum_amount_if(age <= 30).alias("usd_1_30"),
            sum_amount_if(age.between(31, 90)).alias("usd_31_90"),
            sum_amount_if(age > 90).alias("usd_over_90"),
        )
        .join(
            scores.select("supplier_id", "composite_score", "risk_tier"),
            "supplier_id",
            "left",
        )
    )


def lead_time_quantiles(suppliers: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 lead times per supplier country, with at most 0.05% rank error."""
    estimates = F.percentile_approx(
        "lead_days", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        join_suppliers(stage(deliveries(lines)), suppliers, "country")
        .groupBy("country")
        .agg(
            F.count("*").alias("deliveries"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def lead_time_trends(
    lines: DataFrame, run_date: date, min_deliveries: int = 5
) -> DataFrame:
    """Fit a least-squares regression of lead time on order date per supplier and material.

    The fit supports partial aggregation, so a group's rows need not be shuffled to a single task.
    """
    day_offset = F.datediff("ordered_on", F.lit(run_date)).alias("day")
    return (
        deliveries(lines.dropna(subset="material"), "material", day_offset)
        .groupBy("supplier_id", "material")
        .agg(
            F.count("*").alias("deliveries"),
            exact_mean("lead_days").alias("avg_lead_days"),
            (F.regr_slope("lead_days", "day") * 365).alias("days_per_year"),
            F.regr_intercept("lead_days", "day").alias("projected_lead_days"),
            (F.min("day") < F.max("day")).alias("several_days"),
        )
        .filter((F.col("deliveries") >= min_deliveries) & F.col("several_days"))
        .drop("several_days")
    )
