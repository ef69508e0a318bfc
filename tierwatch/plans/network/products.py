"""Bill of materials (BOM) traversal from products to their purchased base materials.

A base material is an input that never appears as a product. Cycles (rework loops) and duplicate
rows do not affect the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.rows import named
from tierwatch.operators.joins import skew_join
from tierwatch.operators.reachability import find_shortest_paths
from tierwatch.plans.offers import material_records
from tierwatch.sources.scratch import stage


def product_exposure(
    bom: DataFrame, records: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each product's BOM depth and total, unsourced and single-sourced base material counts.

    `worst_best_score` is the maximum, over its base materials, of the lowest supplier risk score.
    """
    material_sourcing = (
        material_records(records, scores, "composite_score")
        .groupBy("material")
        .agg(
            F.count_distinct("supplier_id").alias("suppliers"),
            F.min("composite_score").alias("best_score"),
        )
    )
    count_aggs = {
        "base_materials": F.count("*"),
        "unsourced_materials": F.count_if(F.isnull("suppliers")),
        "single_source_materials": F.count_if(F.col("suppliers") == 1),
    }
    exposure = (
        skew_join(_resolve_base_materials(bom), material_sourcing, "material", "left")
        .groupBy("product")
        .agg(
            *named(**count_aggs),
            F.max("best_score").alias("worst_best_score"),
            F.max("steps").alias("deepest_level"),
        )
    )
    products = bom.select("product").distinct()
    return products.join(exposure, "product", "left").fillna(0, list(count_aggs))


def find_halted_products(
    bom: DataFrame, suppliers: DataFrame, records: DataFrame, by: str = "supplier_id"
) -> DataFrame:
    """For each source and product, count the base materials supplied only by that source.

    A source is a value of the supplier column `by`, such as the id or the country. Suppliers with
    a null value count as one additional source.
    """
    material_sources = material_records(
        records, suppliers.withColumn("source", F.col(by)), "source"
    )
    single_sourced = stage(
        material_sources.select("material", "source")
        .distinct()
        .groupBy("material")
        .agg(F.when(F.count("*") == 1, F.min("source")).alias(by))
        .dropna()
    )
    return (
        skew_join(
            _resolve_base_materials(bom, among=single_sourced),
            single_sourced,
            "material",
        )
        .groupBy(by, "product")
        .agg(
            F.count("*").alias("blocking_materials"),
            F.min("steps").alias("fewest_steps"),
        )
    )


def _resolve_base_materials(
    bom: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return each `product`, reachable base `material` and shortest path length in `steps`.

    If `among` is given, restrict the search to the materials in that DataFrame.
    """
    products = bom.select(F.col("product").alias("input_material")).distinct()
    edges = bom.dropna(subset="input_material").distinct()
    edges = skew_join(
        edges, products.withColumn("made", F.lit(True)), "input_material", "left"
    )
    edges = stage(edges.toDF("source", "target", "made"))
    internal_edges, leaf_edges = (
        edges.filter(cond).drop("made") for cond in (F.col("made"), F.isnull("made"))
    )
    if among is not None:
        leaf_edges = skew_join(
            leaf_edges, among.select("material").toDF("target"), "target", "left_semi"
        )
    return find_shortest_paths(internal_edges, leaf_edges).toDF(
        "product", "material", "steps"
    )
