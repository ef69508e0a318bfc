"""Compute each supplier's seven risk factors from supply records.

Records are first aggregated to sums and counts. These support map-side partial aggregation, which
avoids skew even when one supplier has a third of all records. They are also additive, so they can
be merged across months for the score history and across micro-batches for streaming.

Every job uses the same few hundred column expressions, each requiring a JVM call, so they are
cached per process.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tierwatch.functions.numbers import exact_ratio
from tierwatch.functions.rows import named
from tierwatch.model import FACTORS
from tierwatch.sources.schemas import COUNT, INT, MONEY_TOTAL, PERCENT, RECORD_MEASURES

MEASURES = (*(factor.measure for factor in FACTORS), "annual_spend_usd")

# Additive aggregate columns for a group of records, mapped to their storage types.
TOTALS: dict[str, DataType] = {
    "record_count": COUNT,
    "sole_source_records": COUNT,
    **{
        f"{m}_sum": COUNT if RECORD_MEASURES[m] == INT else MONEY_TOTAL
        for m in MEASURES
    },
    **{f"{m}_values": COUNT for m in MEASURES},
}


def widen_percentages(records: DataFrame) -> DataFrame:
    """Widen percentage columns, whose sums would otherwise overflow at about 10^11 records."""
    percent_cols = [field.name for field in records.schema if field.dataType == PERCENT]
    return records.withColumns(
        {name: F.col(name).cast("decimal(8,2)") for name in percent_cols}
    )


def count_sole_source() -> Column:
    """Return an aggregate expression that counts records flagged as sole-sourced."""
    return F.count_if(F.col("sole_source") == 1)


def aggregate_measures(
    records: DataFrame, *keys: str, **extra_aggs: Column
) -> DataFrame:
    """Group records by `keys` and compute the `TOTALS` columns and any `extra_aggs`."""
    grouped = widen_percentages(records).groupBy(*keys)
    return grouped.agg(*_total_aggregates(), *named(**extra_aggs))


@cache
def _total_aggregates() -> tuple[Column, ...]:
    return (
        *named(record_count=F.count("*"), sole_source_records=count_sole_source()),
        *(F.sum(measure).alias(f"{measure}_sum") for measure in MEASURES),
        *(F.count(measure).alias(f"{measure}_values") for measure in MEASURES),
    )


def map_totals(totals: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Apply `transform`, such as a running sum, to every column in `TOTALS`."""
    return totals.withColumns({name: transform(F.col(name)) for name in TOTALS})


def factors_from_totals(totals: DataFrame) -> DataFrame:
    """Replace `TOTALS` with the factors, `total_materials`, `total_spend` and `sole_source_count`.

    Means are not weighted by spend. A factor is null if its measure has no non-null values.
    """
    return totals.select("*", *_factor_columns()).drop(*TOTALS)


@cache
def _factor_columns() -> list[Column]:
    def mean(measure: str) -> Column:
        return exact_ratio(F.col(f"{measure}_sum"), F.col(f"{measure}_values"))

    def sum_or_null(measure: str) -> Column:
        return F.when(F.col(f"{measure}_values") > 0, F.col(f"{measure}_sum"))

    return named(
        **{
            f.name: sum_or_null(f.measure) if f.summed else mean(f.measure)
            for f in FACTORS
        },
        total_materials=F.col("record_count"),
        total_spend=sum_or_null("annual_spend_usd"),
        sole_source_count=F.col("sole_source_records"),
    )


def compute_supplier_factors(
    suppliers: DataFrame, records: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row of factors per known supplier with records. Records are not deduplicated.

    With `how="right"`, unknown supplier ids are also included.
    """
    totals = aggregate_measures(records, "supplier_id")
    return suppliers.join(factors_from_totals(totals), "supplier_id", how)
