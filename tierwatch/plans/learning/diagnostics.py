"""Diagnostics that validate the manually chosen risk factors and weights against the data."""

from datetime import date
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.numbers import percent, sum_or_zero
from tierwatch.functions.rows import explode_rows
from tierwatch.model import FACTORS
from tierwatch.operators.moments import compute_moments, whitening_matrix
from tierwatch.plans.operations.lines import is_late, deduplicate_lines, received_on
from tierwatch.sources.tables import create_local_df

_OUTCOME = "disruption_incidents"
_PREDICTORS = [factor.measure for factor in FACTORS if factor.measure != _OUTCOME]


def factor_correlations(supplier_factors: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each factor pair over suppliers with both values.

    The correlation is null if either factor is constant. Pairs with no suppliers still get a row.
    """
    pairs = list(combinations((factor.name for factor in FACTORS), 2))
    pair_values = supplier_factors.select(
        explode_rows(
            {
                "pair": F.lit(index),
                "a": F.col(a).cast("double"),
                "b": F.col(b).cast("double"),
            }
            for index, (a, b) in enumerate(pairs)
        )
    )
    placeholders = supplier_factors.sparkSession.range(
        len(pairs), numPartitions=1
    ).toDF("pair")
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(
        F.covar_pop("a", "b"), F.sqrt(F.var_pop("a") * F.var_pop("b"))
    )

    def get_factor_name(position: int) -> Column:
        return F.get(
            F.lit([pair[position] for pair in pairs]), F.col("pair").cast("int")
        )

    return (
        pair_values.dropna()
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("pair")
        .agg(
            F.count("a").alias("supplier_count"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .select(
            get_factor_name(0).alias("factor_a"),
            get_factor_name(1).alias("factor_b"),
            "supplier_count",
            "correlation",
        )
    )


def fit_factor_weights(records: DataFrame) -> DataFrame:
    """Regress disruption incidents on the other six measures using ordinary least squares.

    Incomplete and duplicate records are dropped. Spark aggregates the rest into a covariance
    matrix, and the fit is solved on the driver. Coefficients are null if there is no unique fit.
    """
    complete_records = records.select("id", *_PREDICTORS, _OUTCOME).dropna().distinct()
    moments = compute_moments(complete_records, [*_PREDICTORS, _OUTCOME])
    cross_covariance = moments.covariance[:-1, -1]
    outcome_variance = moments.covariance[-1, -1]
    coefficients, r_squared = dict.fromkeys([*_PREDICTORS, "intercept"]), None
    whitening = whitening_matrix(moments.covariance[:-1, :-1])
    if whitening is not None:
        slopes = whitening.T @ whitening @ cross_covariance
        intercept = moments.mean[-1] - slopes @ moments.mean[:-1]
        coefficients = dict(
            zip(coefficients, np.append(slopes, intercept), strict=True)
        )
        r_squared = (
            slopes @ cross_covariance / outcome_variance if outcome_variance else None
        )
    rows = [
        {
            "term": term,
            "coefficient": value,
            "record_count": moments.count,
            "r_squared": r_squared,
        }
        for term, value in coefficients.items()
    ]
    schema = "term string, coefficient double, record_count long, r_squared double"
    return create_local_df(records.sparkSession, rows, schema)


def tier_outcomes(
    scores: DataFrame, lines: DataFrame, incidents: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute disruption and late delivery rates per tier from `start` to `end` (exclusive).

    Both percentages weight suppliers equally, so a high-volume distributor cannot dominate its
    tier. The late percentage is averaged over suppliers with deliveries that had a promised date.
    """

    def in_period(day: Column) -> Column:
        return (day >= start) & (day < end)

    receipts = deduplicate_lines(
        lines.filter(in_period(received_on())), "supplier_id", is_late().alias("late")
    )
    late_pct = percent(F.count_if("late"), F.count("late")).alias("late_pct")
    disrupted = incidents.filter(in_period(F.col("started_at").cast("date"))).select(
        "supplier_id"
    )
    return (
        scores.join(
            receipts.groupBy("supplier_id").agg(late_pct), "supplier_id", "left"
        )
        .join(
            disrupted.distinct().withColumn("disrupted", F.lit(1)),
            "supplier_id",
            "left",
        )
        .groupBy("risk_tier")
        .agg(
            F.count("*").alias("supplier_count"),
            percent(sum_or_zero("disrupted"), F.count("*")).alias("disrupted_pct"),
            F.count("late_pct").alias("delivering_suppliers"),
            F.avg("late_pct").alias("avg_late_pct"),
        )
    )
