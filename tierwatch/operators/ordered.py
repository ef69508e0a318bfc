"""Ranks and running aggregates over ordered groups of any size.

A window function processes each group in a single task, which works for groups of normal size.
Large groups are instead range-partitioned into evenly sized slices. The window runs within each
slice and is combined with the aggregate of the preceding slices, which is joined in from a table
with one row per group and slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierwatch.operators.skew import find_hot_keys, is_broadcastable
from tierwatch.sources.scratch import stage

Order = Sequence[str | Column]

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate that can be computed by combining partial aggregates of a group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int] = _PRECEDING_ROWS

    def over(self, window: WindowSpec, value: Column | None = None) -> Column:
        value = self.value if value is None else value
        return self.aggregate(value).over(window.rowsBetween(*self.frame))

    def finish(self, carry: Column, slice_window: WindowSpec) -> Column:
        """Combine `carry` with the within-slice aggregate, unless it already covers the group."""
        slice_result = (
            F.lit(None) if self.frame == _ALL_ROWS else self.over(slice_window)
        )
        return self.combine(carry, slice_result)


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first, F.lit(0)) + F.coalesce(second, F.lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over the group's preceding rows, or 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def rows_before() -> RunningAggregate:
    """Return the row's zero-based position in its group."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over the group's preceding rows, or null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column) -> RunningAggregate:
    """Return the minimum over the group's preceding rows, or null for the first row."""
    return RunningAggregate(value, F.min, F.least)


def group_sum(value: Column) -> RunningAggregate:
    """Return the sum over the whole group."""
    return RunningAggregate(value, F.sum, _null_safe_add, _ALL_ROWS)


def group_xor(value: Column) -> RunningAggregate:
    """Return the bitwise XOR over the whole group."""
    return RunningAggregate(value, F.bit_xor, F.coalesce, _ALL_ROWS)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates partitioned by `keys`, or over all rows if `keys` is empty.

    Rows that tie in `order` stay in one slice, so end `order` with a tiebreak column.
    """
    if not keys:
        return _aggregate_by_slices(rows, keys, order, columns)
    if not is_broadcastable(rows):
        rows = stage(rows)
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return _aggregate_by_window(rows, keys, order, columns)
    non_skewed = _aggregate_by_window(
        rows.filter(~hot_keys.is_hot()), keys, order, columns
    )
    return non_skewed.union(
        _aggregate_by_slices(rows.filter(hot_keys.is_hot()), keys, order, columns)
    )


def _aggregate_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: agg.combine(F.lit(None), agg.over(window))
            for name, agg in columns.items()
        }
    )


def _aggregate_by_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so stage the result to give both reads below the same slices.
    # Wrapping the keys in a struct makes the join null-safe and gives one group if there are none.
    sliced = stage(
        rows.repartitionByRange(*keys, *order).withColumns(
            {
                "_group": F.struct(F.lit(0).alias("_all"), *keys),
                "_slice": F.spark_partition_id(),
            }
        )
    )
    slice_keys = ["_group", "_slice"]
    group_window = Window.partitionBy("_group").orderBy("_slice")
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    carry_columns = {f"_carried_{name}": agg for name, agg in columns.items()}
    carries = (
        sliced.groupBy(slice_keys)
        .agg(
            *(
                agg.aggregate(agg.value).alias(name)
                for name, agg in carry_columns.items()
            )
        )
        .withColumns(
            {
                name: agg.over(group_window, F.col(name))
                for name, agg in carry_columns.items()
            }
        )
    )
    results = {
        name: agg.finish(F.col(f"_carried_{name}"), slice_window)
        for name, agg in columns.items()
    }
    return (
        sliced.join(carries, slice_keys)
        .withColumns(results)
        .drop(*slice_keys, *carry_columns)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Up to a configured threshold, Spark's window group limit optimisation keeps only `limit` rows
    per group and task before the shuffle. Larger limits use slice-based ranking instead.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumn(rank_col, F.row_number().over(window)).filter(
            F.col(rank_col) <= limit
        )
    ranked = with_running_aggregates(
        rows, keys, order, **{rank_col: rows_before()}
    ).filter(F.col(rank_col) < limit)
    return ranked.withColumn(rank_col, (F.col(rank_col) + 1).cast("int"))


def first_per_group(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1, "_rank").drop("_rank")
