"""Persisted running totals, updated exactly once per micro-batch."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.sources.keyed import KeyedTable
from tierwatch.sources.scratch import stage


def summed(df: DataFrame, keys: Sequence[str], measures: Iterable[str]) -> DataFrame:
    """Group by `keys` and sum each column in `measures`, preserving the column names."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def increment_totals(
    table: KeyedTable,
    increments: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    derive_columns: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> None:
    """Add the non-key columns of `increments` to the stored totals.

    `keys` must start with the table's key. `derive_columns` recomputes any non-additive columns.
    """
    measures = [name for name in increments.columns if name not in keys]
    increments = summed(increments, keys, measures)
    if not table.exists():
        table.create(derive_columns(increments), batch_id)
        return
    increments = stage(increments)

    def apply_increments(totals: DataFrame) -> DataFrame:
        return derive_columns(
            summed(totals.select(increments.columns).union(increments), keys, measures)
        )

    table.update(increments.select(keys[0]).distinct(), apply_increments, batch_id)
