"""Shared purchase line helpers: deduplication, lead time and late delivery checks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.dates import in_year_before


def received_on() -> Column:
    return F.col("received_at").cast("date")


def lead_days() -> Column:
    """Return calendar days from order to receipt, or null if negative or the line is still open."""
    days = F.datediff(received_on(), "ordered_on")
    return F.when(days >= 0, days)


def is_late() -> Column:
    """Return whether a line was received after its promised date, or null if either date is null."""
    return received_on() > F.col("promised_on")


def deduplicate_lines(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `line_id` and `columns`, then deduplicate, so only those columns are shuffled."""
    return lines.select("line_id", *columns).distinct()


def deliveries(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """Return deduplicated lines that have a supplier and a lead time, including `lead_days`."""
    with_lead_days = lines.withColumn("lead_days", lead_days())
    delivered = with_lead_days.dropna(subset=["supplier_id", "lead_days"])
    return deduplicate_lines(delivered, "supplier_id", "lead_days", *columns)


def filter_trailing_year(
    lines: DataFrame, run_date: date, *columns: str | Column
) -> DataFrame:
    """Return deduplicated lines with a supplier and material, ordered in the year before `run_date`."""
    recent = lines.filter(in_year_before(F.col("ordered_on"), run_date))
    keys = ["supplier_id", "material"]
    return deduplicate_lines(recent.dropna(subset=keys), *keys, *columns)
