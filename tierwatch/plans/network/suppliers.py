"""Network analysis of suppliers linked by shared materials.

All analyses run on the bipartite supplier-material graph. The supplier-to-supplier projection is
never built, because a single commodity material would add an edge for every pair of its suppliers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.model import HIGH_SCORE
from tierwatch.operators.components import label_set_components
from tierwatch.operators.cover import approximate_set_cover
from tierwatch.operators.diffusion import diffuse
from tierwatch.operators.joins import skew_join
from tierwatch.operators.similarity import find_similar_sets
from tierwatch.plans.offers import build_offers
from tierwatch.sources.scratch import stage


def find_substitute_pairs(
    suppliers: DataFrame,
    records: DataFrame,
    min_similarity: float = 0.5,
    min_shared: int = 3,
) -> DataFrame:
    """Find supplier pairs whose material sets meet the Jaccard similarity and overlap thresholds."""
    material_sets = build_offers(records, suppliers).toDF("set_id", "element")
    columns = ["supplier_a", "supplier_b", "shared_materials", "similarity"]
    pairs = stage(
        find_similar_sets(material_sets, min_similarity, min_shared).toDF(*columns)
    )
    for side in "ab":
        country_lookup = suppliers.select("supplier_id", "country").toDF(
            f"supplier_{side}", side
        )
        pairs = skew_join(pairs, country_lookup, f"supplier_{side}")
    return pairs.select(*columns, (F.col("a") == F.col("b")).alias("same_country"))


def find_sourcing_clusters(suppliers: DataFrame, records: DataFrame) -> DataFrame:
    """Find connected components of suppliers that share materials, labelled by their minimum id."""
    offers = build_offers(records, suppliers)
    components = label_set_components(offers.toDF("set_id", "element")).toDF(
        "supplier_id", "component"
    )
    # Assign each material to its minimum supplier id to avoid double counting in cluster totals.
    assignments = offers.groupBy("material").agg(
        F.min("supplier_id").alias("supplier_id")
    )
    members = stage(
        components.join(
            assignments.groupBy("supplier_id").count(), "supplier_id", "left"
        )
        .join(suppliers, "supplier_id")
        .select("supplier_id", "component", "country", "count")
    )
    clusters = members.groupBy("component").agg(
        F.min("supplier_id").alias("cluster_id"),
        F.count("*").alias("cluster_suppliers"),
        F.sum("count").alias("cluster_materials"),
        F.count_distinct("country").alias("cluster_countries"),
    )
    labelled = skew_join(
        members.select("supplier_id", "component"), clusters, "component"
    )
    return labelled.drop("component")


def network_adjusted_risk(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Average each supplier's own score with the mean risk of its materials.

    A material's risk is in turn the mean adjusted score of its suppliers, so risk propagates
    through shared materials. Suppliers without a score are excluded.
    """
    scored = scores.dropna(subset="composite_score").select(
        "supplier_id", "composite_score"
    )
    edges = build_offers(records, scored).toDF("node", "group")
    adjusted = diffuse(scored.toDF("node", "value"), edges)
    return adjusted.toDF("supplier_id", "composite_score", "adjusted_score")


def select_low_risk_panel(
    records: DataFrame, scores: DataFrame, threshold: float = HIGH_SCORE
) -> DataFrame:
    """From suppliers scoring below `threshold`, select a small panel covering all their materials."""
    eligible = scores.select("supplier_id", "composite_score")
    eligible = eligible.filter(F.col("composite_score") < threshold)
    offers = build_offers(records, eligible)
    panel = approximate_set_cover(offers.toDF("set_id", "element")).toDF("supplier_id")
    material_counts = offers.groupBy("supplier_id").agg(
        F.count("*").alias("material_count")
    )
    return eligible.join(panel, "supplier_id").join(material_counts, "supplier_id")
