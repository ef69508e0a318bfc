"""Alternative supplier scoring methods, for comparison with the standard score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.labels import risk_tier
from tierwatch.functions.numbers import exact_mean
from tierwatch.functions.rows import named
from tierwatch.model import FACTORS
from tierwatch.operators.intervals import asof_join
from tierwatch.operators.joins import skew_join
from tierwatch.operators.quantiles import exact_quantiles, with_percent_above
from tierwatch.plans.scoring.factors import factors_from_totals, aggregate_measures
from tierwatch.plans.scoring.scores import (
    CONTRIBUTION_COLUMNS,
    bound_aggregates,
    fixed_bounds,
    round_score,
    unrounded_score,
    with_scores,
)
from tierwatch.sources.scratch import stage, stage_with_metrics


def regional_peer_scores(scored: DataFrame) -> DataFrame:
    """Score each supplier using its region's bounds. Null regions form their own peer group."""
    peer_stats = scored.groupBy("region").agg(
        *named(peer_count=F.count("*"), **bound_aggregates())
    )
    with_peer_stats = skew_join(
        scored.withColumnRenamed("composite_score", "global_score"),
        stage(peer_stats),
        "region",
        nulls_match=True,
    )
    return with_scores(with_peer_stats).select(
        "supplier_id",
        "region",
        F.col("global_score").alias("composite_score"),
        F.col("composite_score").alias("peer_score"),
        F.col("risk_tier").alias("peer_tier"),
        "peer_count",
    )


def percentile_scores(scored: DataFrame) -> DataFrame:
    """Compute the weighted mean of each supplier's factor percentiles, which is robust to outliers.

    A percentile is the percentage of suppliers that perform strictly better on that factor,
    approximated to within 0.25 points. Only suppliers with all seven factors are included.
    """
    complete = scored.dropna(subset=[factor.name for factor in FACTORS])
    ranking_exprs = {
        f"{f.name}_percentile": F.col(f.name) if f.higher_is_better else -F.col(f.name)
        for f in FACTORS
    }
    weighted_mean = sum(F.col(f"{f.name}_percentile") * f.weight for f in FACTORS) / 100
    return with_percent_above(complete, ranking_exprs).select(
        "supplier_id", "composite_score", weighted_mean.alias("percentile_score")
    )


def impute_scores(scored: DataFrame) -> DataFrame:
    """Impute scores for suppliers with missing factors, which would otherwise default to LOW.

    Each missing contribution is filled with its exact median for the supplier's country, falling
    back to the global median if the country is unknown or has no values.
    """
    grouping_keys = F.array_distinct(F.array("country", F.lit(None)))
    unpivoted = scored.withColumn("country", F.explode(grouping_keys)).unpivot(
        "country", list(CONTRIBUTION_COLUMNS), "contribution", "value"
    )
    medians = exact_quantiles(
        unpivoted, ["country", "contribution"], "value", median=0.5
    )
    country_medians = medians.groupBy("country").agg(
        *(
            F.max(F.when(F.col("contribution") == name, F.col("median"))).alias(
                f"{name}_median"
            )
            for name in CONTRIBUTION_COLUMNS
        )
    )
    is_global = F.col("country").isNull()
    country_medians, global_medians = stage_with_metrics(
        country_medians,
        **{
            name: F.max(F.when(is_global, F.col(f"{name}_median")))
            for name in CONTRIBUTION_COLUMNS
        },
    )
    unscored = scored.filter(F.col("composite_score").isNull())
    return (
        skew_join(unscored, country_medians, "country", "left")
        .withColumn(
            "missing_factors",
            sum(F.isnull(name).cast("int") for name in CONTRIBUTION_COLUMNS),
        )
        .withColumns(
            {
                c: F.coalesce(c, f"{c}_median", F.lit(global_medians[c]))
                for c in CONTRIBUTION_COLUMNS
            }
        )
        .select(
            "supplier_id",
            "missing_factors",
            unrounded_score().alias("provisional_score"),
        )
        .withColumn(
            "provisional_tier", risk_tier(round_score(F.col("provisional_score")))
        )
    )


def get_latest_daily_ratings(ratings: DataFrame) -> DataFrame:
    """Return the most recently received non-null risk level for each country and day."""
    return (
        ratings.filter(F.col("risk_level").isNotNull())
        .groupBy("country", "valid_from")
        .agg(F.max_by("risk_level", "rating_id").alias("risk_level"))
    )


def rescore_with_ratings(
    suppliers: DataFrame, records: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return scores before and after applying the country rating as of each record's date.

    Records with no matching rating keep their manually entered value. Only one factor differs
    between the two scores, so both are computed from the same aggregation.
    """
    with_country = skew_join(
        records, suppliers.select("supplier_id", "country"), "supplier_id"
    )
    rated = asof_join(
        with_country, get_latest_daily_ratings(ratings), "country", "record_date"
    )
    totals = aggregate_measures(
        rated,
        "supplier_id",
        rated_records=F.count("risk_level"),
        rated_risk=exact_mean(F.coalesce("risk_level", "geopolitical_risk_score")),
    )
    factors_df, bounds = stage_with_metrics(
        factors_from_totals(totals),
        **bound_aggregates(),
        rated_min=F.min("rated_risk"),
        rated_max=F.max("rated_risk"),
    )
    new_bounds = {
        **bounds,
        "avg_geo_risk_min": bounds["rated_min"],
        "avg_geo_risk_max": bounds["rated_max"],
    }
    baseline = with_scores(factors_df, fixed_bounds(bounds)).withColumnsRenamed(
        {"composite_score": "old_score", "risk_tier": "old_tier"}
    )
    rescored = with_scores(
        baseline.withColumn("avg_geo_risk", F.col("rated_risk")),
        fixed_bounds(new_bounds),
    )
    return rescored.select(
        "supplier_id",
        "rated_records",
        "old_score",
        "old_tier",
        "avg_geo_risk",
        F.col("composite_score").alias("new_score"),
        F.col("risk_tier").alias("new_tier"),
    )
