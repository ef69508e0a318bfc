"""Supplier version history and score change analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.labels import tier_level
from tierwatch.functions.numbers import to_hundredths
from tierwatch.operators.ordered import (
    first_per_group,
    max_before,
    min_before,
    with_running_aggregates,
)
from tierwatch.plans.changes.merging import is_delete
from tierwatch.plans.scoring.scores import (
    bound_aggregates,
    fixed_bounds,
    score_population,
    with_scores,
)
from tierwatch.sources.scratch import stage_with_metrics


def build_supplier_history(suppliers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 supplier history, with each version valid over `[valid_from, valid_to)`.

    `valid_from` is null for snapshot versions and `valid_to` is null for current ones. Changes are
    deduplicated per supplier and timestamp, keeping the highest `change_id`. No-op changes do not
    create a version.
    """
    attributes = F.struct("supplier_name", "country", "region")
    initial = suppliers.select(
        "supplier_id", F.lit(None).alias("valid_from"), attributes.alias("state")
    )
    deduplicated = first_per_group(
        changes, ["supplier_id", "changed_at"], [F.desc("change_id")]
    )
    events = initial.union(
        deduplicated.select(
            "supplier_id", "changed_at", F.when(~is_delete(), attributes)
        )
    )
    events = with_running_aggregates(
        events,
        ["supplier_id"],
        ["valid_from"],
        prior=max_before(F.struct("valid_from", "state")),
    )
    transitions = events.filter(~F.col("state").eqNullSafe(F.col("prior.state"))).drop(
        "prior"
    )
    periods = with_running_aggregates(
        transitions,
        ["supplier_id"],
        [F.desc("valid_from")],
        valid_to=min_before(F.col("valid_from")),
    )
    versions = periods.filter(F.col("state").isNotNull())
    return versions.select("supplier_id", "state.*", "valid_from", "valid_to")


def tier_movements(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Compare old and new scores and tiers, labeling suppliers added, removed, up, down or same."""
    columns = ["supplier_id", "composite_score", "risk_tier"]
    old = old_scores.select(columns).toDF("supplier_id", "old_score", "old_tier")
    new = new_scores.select(columns).toDF("supplier_id", "new_score", "new_tier")
    tier_delta = tier_level(F.col("new_score")) - tier_level(F.col("old_score"))
    movement = (
        F.when(F.isnull("old_tier"), "added")
        .when(F.isnull("new_tier"), "removed")
        .when(tier_delta > 0, "up")
        .when(tier_delta < 0, "down")
        .otherwise("same")
    )
    return old.join(new, "supplier_id", "full").withColumn("movement", movement)


def score_change_causes(old_factors: DataFrame, new_factors: DataFrame) -> DataFrame:
    """Decompose each score change into the effects of supplier factors and normalization bounds.

    `own_effect` is the change from scoring the new factors with the old bounds, and `scale_effect`
    is the remainder. Only suppliers present in both inputs are returned.
    """
    old_factors, old_bounds = stage_with_metrics(old_factors, **bound_aggregates())
    old_scale = fixed_bounds(old_bounds)
    old = with_scores(old_factors, old_scale).select("supplier_id", "composite_score")
    new = score_population(new_factors).withColumnRenamed(
        "composite_score", "new_score"
    )
    score_on_old_scale = to_hundredths("composite_score")
    return (
        old.toDF("supplier_id", "old_score")
        .join(with_scores(new, old_scale), "supplier_id")
        .select(
            "supplier_id",
            "old_score",
            "new_score",
            ((score_on_old_scale - to_hundredths("old_score")) / 100).alias(
                "own_effect"
            ),
            ((to_hundredths("new_score") - score_on_old_scale) / 100).alias(
                "scale_effect"
            ),
        )
    )
