"""Approximate dashboard aggregates, using mergeable sketches to avoid shuffling every material."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.plans.exposure.concentration import rollup_depth
from tierwatch.plans.offers import join_suppliers

# 2^14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
_HLL_PRECISION = 14
_MERGE_BUCKETS = 256


def sourcing_breadth(suppliers: DataFrame, records: DataFrame) -> DataFrame:
    """Estimate distinct suppliers and materials per country, per region and overall.

    HyperLogLog sketches are built once per country, then merged for the higher rollup levels.
    """
    keys = ["region", "country"]
    measures = {
        "approx_suppliers": F.col("supplier_id"),
        "approx_materials": F.col("material"),
    }
    # Hash the values first because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
        ).alias(name)
        for name, value in measures.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in measures
    ]
    return (
        join_suppliers(records, suppliers, *keys)
        .groupBy(keys)
        .agg(*sketches)
        .rollup(keys)
        .agg(rollup_depth(*keys), *estimates)
        .filter(F.col("approx_suppliers") > 0)
        .select("depth", *keys, *measures)
    )


def frequent_materials(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all materials in at least `min_share` of the records, and none below half that share.

    A frequent-items sketch with m counters has a maximum error of 3.5 / m of the row count,
    regardless of row order. It is sized here for an error of `min_share / 8`. Partition sketches
    are first merged into buckets, so the final merge stays small for any number of partitions.
    """
    num_counters = ceil(3.5 * 8 / min_share)
    top_k = ceil(2 / min_share)
    bucket_sketches = (
        records.filter(F.col("material").isNotNull())
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(material, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("records"),
        )
    )
    # Group by a constant so empty partitions do not emit a sketch, which would make Spark fail.
    merged = bucket_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("records").alias("records"),
    )
    return (
        merged.select(
            "records", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") >= F.col("records") * min_share * 0.75)
        .select(F.col("item").alias("material"), F.col("count").alias("approx_records"))
    )
