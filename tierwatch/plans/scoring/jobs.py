"""Jobs that score suppliers, explain the scores and run what-if analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwatch.functions.dates import month_ends_before
from tierwatch.functions.rows import as_doubles
from tierwatch.model import SNAPSHOT_DATE, override_weights
from tierwatch.plans.inputs import (
    read_records,
    read_scored,
    read_suppliers,
    write_scores,
)
from tierwatch.plans.scoring import explain, factors, history, scores, variants
from tierwatch.sources.schemas import COUNTRY_RATINGS
from tierwatch.sources.tables import read_table
from tierwatch.sources.warehouse import open_warehouse


def score_suppliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Score every supplier from 0 to 100 on seven weighted risk factors and assign a tier.

    Overwrites the `risk_scores` table and returns the scores with their factors and contributions.
    `weights` overrides factor weights by name.
    """
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    scored = scores.score(suppliers, records, run_date, override_weights(weights or {}))
    write_scores(open_warehouse(spark, output_dir, data_dir), scored)
    return scored.drop("sole_source_count").withColumns(as_doubles("total_spend"))


def persist_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Overwrite the `risk_scores` table that analysts query and return the stored table."""
    warehouse = open_warehouse(spark, output_dir, data_dir)
    return write_scores(warehouse, read_scored(spark, data_dir, run_date))


def factor_bounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the min and max of each factor so that scores can be reproduced."""
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    bounds = scores.factor_bounds(factors.compute_supplier_factors(suppliers, records))
    return open_warehouse(spark, output_dir, data_dir).replace(
        scores.FACTOR_BOUNDS.name, bounds
    )


def bound_setters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the suppliers at each factor's min and max, and how much each extends the range."""
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return explain.bound_setters(factors.compute_supplier_factors(suppliers, records))


def risk_drivers(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the `count` factors that contribute most to each supplier's score."""
    return explain.largest_contributions(read_scored(spark, data_dir), count)


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each score and tier changes when a single factor's weight is doubled."""
    return explain.weight_sensitivity(read_scored(spark, data_dir))


def regional_peer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's score relative to its regional peers, alongside its global score."""
    return variants.regional_peer_scores(read_scored(spark, data_dir))


def percentile_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score suppliers by their percentile rank on each factor, which is robust to outliers."""
    return variants.percentile_scores(read_scored(spark, data_dir))


def impute_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a provisional score for suppliers that default to LOW because a factor is missing."""
    return variants.impute_scores(read_scored(spark, data_dir))


def rescore_with_country_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore with a dated country stability index instead of manually entered geopolitical risk."""
    return variants.rescore_with_ratings(
        read_suppliers(spark, data_dir),
        read_records(spark, data_dir),
        read_table(spark, data_dir, COUNTRY_RATINGS),
    )


def score_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
    months: int = 12,
) -> DataFrame:
    """Backfill the score history by rescoring all suppliers as of each recent month end.

    Overwrites only the `risk_score_history` partitions for the last `months` month ends before the
    run date. Returns the stored history with the previous month's score and tier on each row.
    """
    month_ends = month_ends_before(run_date, months)
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    monthly_factors = history.compute_month_end_factors(suppliers, records, month_ends)
    stored_history = history.backfill(
        open_warehouse(spark, output_dir, data_dir), monthly_factors, month_ends
    )
    return history.with_previous_month(stored_history)
