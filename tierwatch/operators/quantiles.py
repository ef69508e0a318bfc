"""Exact quantiles per group, and approximate percentile ranks of individual values."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.operators.ordered import group_sum, sum_before, with_running_aggregates


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **fractions: float
) -> DataFrame:
    """Compute linearly interpolated quantiles and `value_count` of each group's non-null values.

    Spark's `percentile` holds a group's distinct values in a single task's memory. This instead
    builds a histogram and locates each quantile in its distributed cumulative count.
    """
    histogram = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).count()
    count = F.col("count")
    count_before = F.col("_before")
    total = F.col("_total")
    cumulative = with_running_aggregates(
        histogram, keys, [value], _before=sum_before(count), _total=group_sum(count)
    )

    def interpolate_quantile(fraction: float) -> Column:
        position = (total - 1) * fraction
        lower = F.floor(position)
        neighbours = ((lower, 1 - (position - lower)), (lower + 1, position - lower))
        weight = sum(
            F.when(
                (count_before <= index) & (index < count_before + count), index_weight
            ).otherwise(0.0)
            for index, index_weight in neighbours
        )
        return F.sum(F.col(value) * weight)

    return cumulative.groupBy(*keys).agg(
        F.sum(count).alias("value_count"),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )


def with_percent_above(
    rows: DataFrame, values: Mapping[str, Column], quantile_count: int = 400
) -> DataFrame:
    """For each non-null value, estimate the percentage of all rows with a strictly greater value.

    One `approxQuantile` pass finds `quantile_count` evenly spaced quantiles per column, and each
    row is bucketed by binary search, which avoids sorting the rows. The error is at most
    `100 / quantile_count` percentage points.
    """
    names = list(values)
    rows = rows.withColumns(
        {name: value.cast("double") + 0.0 for name, value in values.items()}
    )
    probabilities = [(i + 0.5) / quantile_count for i in range(quantile_count)]
    quantiles = [
        np.sort(points)
        for points in rows.approxQuantile(names, probabilities, 0.1 / quantile_count)
    ]
    splits = [np.unique([-np.inf, 0.0, *points, np.inf]) for points in quantiles]
    bucket_cols = [f"_{name}_bucket" for name in names]
    bucketed = Bucketizer(
        splitsArray=[edges.tolist() for edges in splits],
        inputCols=names,
        outputCols=bucket_cols,
    ).transform(rows)
    percentages = {}
    for name, bucket_col, points, edges in zip(
        names, bucket_cols, quantiles, splits, strict=True
    ):
        quantiles_above = len(points) - np.searchsorted(points, edges, side="right")
        percentages[name] = F.get(
            F.lit(quantiles_above * 100 / quantile_count), F.col(bucket_col).cast("int")
        )
    return bucketed.withColumns(percentages).drop(*bucket_cols)
