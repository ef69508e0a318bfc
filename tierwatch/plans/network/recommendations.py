"""Second-source recommendations for single-sourced materials, based on supplier-material pairs.

Materials that tend to share suppliers are clustered into families. The more of a family a supplier
already covers, the more likely it is that it can supply another material in that family.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.rows import named
from tierwatch.model import HIGH_SCORE
from tierwatch.operators.communities import with_communities
from tierwatch.operators.joins import skew_join
from tierwatch.operators.ordered import top_per_group
from tierwatch.plans.offers import build_offers, join_suppliers
from tierwatch.sources.scratch import stage


def rank_second_sources(
    records: DataFrame, scores: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` most likely lower-scoring suppliers for each single-sourced material.

    If the current supplier has no score, any score below `HIGH_SCORE` qualifies.
    `family_coverage` is the fraction of the material's family that the suggested supplier offers.
    `confidence` weights it by the fraction of the current supplier's materials in that family,
    since a generalist supplier is a weak signal of a material's family. Materials whose family has
    no lower-risk supplier are omitted.
    """
    offers = with_communities(build_offers(records, scores).toDF("set_id", "element"))
    offers = stage(offers.toDF("supplier_id", "material", "family"))
    materials = offers.groupBy("material", "family").agg(
        F.when(F.count("*") == 1, F.min("supplier_id")).alias("supplier_id")
    )
    materials = stage(materials)
    overlap = stage(_compute_family_overlap(offers, materials, scores))

    single_sourced = materials.dropna(subset="supplier_id")
    targets = skew_join(single_sourced, overlap, ["supplier_id", "family"]).select(
        "material",
        "family",
        "focus",
        *named(
            current_supplier_id=F.col("supplier_id"),
            current_score=F.col("composite_score"),
            ceiling=F.coalesce("composite_score", F.lit(HIGH_SCORE)),
        ),
    )
    targets = stage(targets)
    shortlists = _build_shortlists(
        overlap, targets.select("family", "ceiling").distinct(), top_n
    )
    return skew_join(targets, shortlists, ["family", "ceiling"]).select(
        "material",
        "current_supplier_id",
        "current_score",
        "suggestion_rank",
        F.col("supplier_id").alias("suggested_supplier_id"),
        F.col("country").alias("suggested_country"),
        F.col("composite_score").alias("suggested_score"),
        "related_materials",
        "family_coverage",
        (F.col("family_coverage") * F.col("focus")).alias("confidence"),
    )


def _compute_family_overlap(
    offers: DataFrame, materials: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute the materials shared by each supplier and family as a fraction of each one's total."""
    overlap = offers.groupBy("supplier_id", "family").agg(
        F.count("*").alias("related_materials")
    )
    overlap = stage(overlap)
    supplier_totals = overlap.groupBy("supplier_id").agg(
        F.sum("related_materials").alias("range")
    )
    supplier_totals = supplier_totals.join(scores, "supplier_id")
    family_sizes = materials.groupBy("family").agg(F.count("*").alias("family_size"))
    joined = skew_join(overlap, family_sizes, "family")
    return join_suppliers(
        joined, supplier_totals, "range", "country", "composite_score"
    ).withColumns(
        {
            "family_coverage": F.col("related_materials") / F.col("family_size"),
            "focus": F.col("related_materials") / F.col("range"),
        }
    )


def _build_shortlists(overlap: DataFrame, ceilings: DataFrame, top_n: int) -> DataFrame:
    """Return the best `top_n` suppliers scoring below the ceiling for each (family, ceiling) pair.

    Scores are bucketed by their integer part. Candidates are pruned to the top N per lower bucket,
    plus the top N per exact score in the ceiling's bucket. With 101 buckets of 100 values each, a
    pair joins to at most about 200 x `top_n` suppliers, regardless of family size.
    """
    order_by = [F.desc("related_materials"), "composite_score", "supplier_id"]
    bucketed = overlap.withColumn("point", F.floor("composite_score")).dropna(
        subset="point"
    )

    def get_top_suppliers(group_col: str) -> DataFrame:
        return top_per_group(
            bucketed, ["family", group_col], order_by, top_n, "_rank"
        ).drop("focus")

    lower_buckets = ceilings.join(get_top_suppliers("point"), "family").filter(
        "point < floor(ceiling)"
    )
    same_bucket = (
        ceilings.withColumn("point", F.floor("ceiling"))
        .join(get_top_suppliers("composite_score"), ["family", "point"])
        .filter("composite_score < ceiling")
    )
    candidates = lower_buckets.unionByName(same_bucket)
    return top_per_group(
        candidates, ["family", "ceiling"], order_by, top_n, "suggestion_rank"
    )
