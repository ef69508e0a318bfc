"""Explain supplier scores through factor contributions and sensitivity to weights and bounds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwatch.functions.labels import risk_tier
from tierwatch.functions.numbers import percent
from tierwatch.functions.rows import named, explode_rows
from tierwatch.model import FACTORS
from tierwatch.operators.ordered import top_per_group
from tierwatch.plans.scoring.scores import round_score, unrounded_score


def largest_contributions(scored: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` factors that contribute most to each score, ranked from 1.

    Contributions are compared to six decimal places, with ties broken by their order in `FACTORS`.
    """
    contributions = [
        F.struct(
            *named(
                size_order=-F.round(factor.contribution, 6),
                model_order=F.lit(index),
                name=F.lit(factor.contribution),
                value=F.col(factor.contribution),
            )
        )
        for index, factor in enumerate(FACTORS)
    ]
    top_contributions = F.posexplode(
        F.slice(F.sort_array(F.array(*contributions)), 1, top_n)
    )
    return (
        scored.filter(F.col("composite_score").isNotNull())
        .select(
            "supplier_id", "composite_score", top_contributions.alias("place", "entry")
        )
        .select(
            "supplier_id",
            (F.col("place") + 1).alias("driver_rank"),
            F.col("entry.name").alias("driver"),
            F.col("entry.value").alias("contribution"),
            "composite_score",
        )
    )


def weight_sensitivity(scored: DataFrame) -> DataFrame:
    """Return each supplier's score range and tier change count when each weight is doubled in turn.

    The weights are rescaled to sum to 100 in every scenario. The bounds do not depend on the
    weights, so all scenarios are computed in a single pass.
    """
    scenarios = [
        (F.col("unrounded") + F.col(factor.contribution)) * 100 / (100 + factor.weight)
        for factor in FACTORS
    ]
    tier_changes = F.filter(
        "scenarios", lambda s: risk_tier(round_score(s)) != F.col("risk_tier")
    )
    return (
        scored.filter(F.col("composite_score").isNotNull())
        .withColumn("unrounded", unrounded_score())
        .withColumn("scenarios", F.array(*scenarios))
        .select(
            "supplier_id",
            "composite_score",
            "risk_tier",
            F.array_min("scenarios").alias("lowest_score"),
            F.array_max("scenarios").alias("highest_score"),
            F.size(tier_changes).alias("tier_changes"),
        )
    )


def bound_setters(supplier_factors: DataFrame) -> DataFrame:
    """Return the supplier at each factor's min and max, breaking ties by the lowest id.

    `stretch_pct` is the gap to the next supplier as a percentage of the factor's range. A high value
    means that a single outlier compresses the other normalized values, weakening the factor.
    """
    value, rank = F.col("value"), F.col("place")
    factor_values = supplier_factors.select(
        "supplier_id",
        explode_rows(
            {
                "factor": F.lit(f.name),
                "bound": F.lit(bound),
                "value": F.col(f.name).cast("double"),
            }
            for f in FACTORS
            for bound in ("min", "max")
        ),
    ).filter(value.isNotNull())
    order_by = [F.when(F.col("bound") == "max", -value).otherwise(value), "supplier_id"]
    extremes = (
        top_per_group(factor_values, ["factor", "bound"], order_by, 2, "place")
        .groupBy("factor", "bound")
        .agg(
            F.min_by("supplier_id", rank).alias("supplier_id"),
            F.min_by(value, rank).alias("value"),
            F.max(F.when(rank == 2, value)).alias("next_value"),
        )
    )
    factor_window = Window.partitionBy("factor")
    factor_range = F.max(value).over(factor_window) - F.min(value).over(factor_window)
    return extremes.withColumn(
        "stretch_pct", percent(F.abs(value - F.col("next_value")), factor_range)
    )
