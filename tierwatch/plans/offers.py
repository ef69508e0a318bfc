"""Supplier joins and offers: the distinct supplier-material pairs used by many analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.rows import named
from tierwatch.operators.joins import SaltedFacts, skew_join
from tierwatch.sources.scratch import stage

_SCORED = "_scored"


def join_suppliers(df: DataFrame, suppliers: DataFrame, *columns: str) -> DataFrame:
    """Inner join `df` to `suppliers` on `supplier_id`, adding the given supplier columns."""
    return skew_join(df, suppliers.select("supplier_id", *columns), "supplier_id")


def scored_records(records: DataFrame, scores: DataFrame, *columns: str) -> DataFrame:
    """Join records to scores like `join_suppliers`, reusing any precomputed counts to detect skew.

    Output of `stage_scored_records` already has all supplier columns and is returned unchanged.
    """
    if _SCORED in records.columns:
        return records
    key_counts = None
    if "total_materials" in scores.columns:
        key_counts = scores.select(
            "supplier_id", F.col("total_materials").alias("count")
        )
    return SaltedFacts(records, "supplier_id", key_counts).join(
        scores.select("supplier_id", *columns)
    )


def stage_scored_records(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Join records to scores once and stage the result for reuse as `records` across reports."""
    columns = "supplier_name", "country", "region", "composite_score", "risk_tier"
    joined = scored_records(records.drop("id", "record_date"), scores, *columns)
    return stage(joined).withColumn(_SCORED, F.lit(True))


def material_records(
    records: DataFrame, suppliers: DataFrame, *columns: str
) -> DataFrame:
    """Inner join records with a non-null material to `suppliers`, adding the supplier `columns`."""
    return join_suppliers(
        records.filter(F.col("material").isNotNull()), suppliers, *columns
    )


def build_offers(
    records: DataFrame, suppliers: DataFrame, *columns: str, **measures: Column
) -> DataFrame:
    """Stage one row per supplier and material, with `measures` aggregated over their records."""
    keys = ["supplier_id", "material", *columns]
    matched = material_records(records, suppliers, *columns)
    if not measures:
        return stage(matched.select(keys).distinct())
    return stage(matched.groupBy(keys).agg(*named(**measures)))
