"""Temporal operators: interval merging, range sums, and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.operators.joins import skew_join
from tierwatch.operators.ordered import max_before, sum_before, with_running_aggregates
from tierwatch.sources.scratch import stage_with_metrics


def with_run_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Label each run of overlapping or touching intervals with its `run_start` (gaps and islands).

    `tiebreak` names columns that distinguish intervals with the same keys, start and end.
    """
    order = [start, end, *tiebreak]
    with_max_end = with_running_aggregates(
        intervals, keys, order, _reached=max_before(F.col(end))
    )
    is_run_start = F.col("_reached").isNull() | (F.col(start) > F.col("_reached"))
    marked = with_max_end.withColumn(
        "_opening", F.when(is_run_start, F.col(start))
    ).drop("_reached")
    run_starts_first = [start, F.desc("_opening"), end, *tiebreak]
    labelled = with_running_aggregates(
        marked, keys, run_starts_first, _opened=max_before(F.col("_opening"))
    )
    run_start = F.coalesce("_opening", "_opened")
    return labelled.withColumn("run_start", run_start).drop("_opening", "_opened")


def sum_over_ranges(
    ranges: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    range_id: str,
    amounts: Sequence[str],
) -> DataFrame:
    """Sum the `amounts` of the events that match each range's keys and fall within its dates.

    `ranges` has one row per `range_id`, with inclusive `first_day` and `last_day`; `events` has
    `day`. Key matching is null-safe. There is no range join: each total is the difference of a
    running sum at the range's two boundaries, so overlapping ranges cost nothing extra.
    """
    daily_totals = events.groupBy(*keys, "day").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    exclusive_end = F.greatest(F.date_add("last_day", 1), "first_day")
    boundaries = ranges.select(
        *keys,
        range_id,
        F.stack(F.lit(2), F.col("first_day"), F.lit(-1), exclusive_end, F.lit(1)).alias(
            "day", "_sign"
        ),
    )
    running_totals = with_running_aggregates(
        daily_totals.unionByName(boundaries, allowMissingColumns=True),
        keys,
        ["day", F.asc_nulls_last(range_id)],
        **{f"_{name}": sum_before(F.col(name)) for name in amounts},
    )
    return (
        running_totals.filter(F.col("_sign").isNotNull())
        .groupBy(range_id, *keys)
        .agg(
            *(F.sum(F.col(f"_{name}") * F.col("_sign")).alias(name) for name in amounts)
        )
    )


def asof_join(
    facts: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each fact to its key's version with the latest `valid_from` on or before `date_col`.

    `versions` has at most one row per key and day, which bounds the size of a key's history.
    Unmatched facts get nulls. Versions are exploded by the years they cover and the year is part of
    the join key, so each fact is compared with few versions and the facts are never sorted by date.
    """
    history_window = Window.partitionBy(key).orderBy("valid_from")
    periods, metrics = stage_with_metrics(
        versions.withColumn("_valid_to", F.lead("valid_from").over(history_window)),
        last_year=F.max(F.year("valid_from")),
    )
    last_year = F.lit(metrics["last_year"]).cast("int")
    years = F.sequence(F.year("valid_from"), F.coalesce(F.year("_valid_to"), last_year))
    is_effective = (F.col("valid_from") <= F.col(date_col)) & (
        F.col("_valid_to").isNull() | (F.col(date_col) < F.col("_valid_to"))
    )
    return skew_join(
        facts.withColumn("_year", F.least(F.year(date_col), last_year)),
        periods.withColumn("_year", F.explode(years)),
        [key, "_year"],
        "left",
        where=is_effective,
    ).drop("_year", "_valid_to")
