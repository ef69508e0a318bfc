"""Multi-level aggregation with a single shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tierwatch.operators.skew import HotKeys


def aggregate_by_key(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Apply an aggregation that groups by `key` at every level, such as a distinct count.

    Spark would shuffle once per level, although the first level rarely reduces the row count.
    Repartitioning by `key` needs only one shuffle. Rows with `hot_keys` are still shuffled at every
    level, which distributes them across tasks.
    """
    if not hot_keys:
        return aggregate(rows.repartition(key))
    non_skewed = aggregate(rows.filter(~hot_keys.is_hot()).repartition(key))
    return non_skewed.union(aggregate(rows.filter(hot_keys.is_hot())))
