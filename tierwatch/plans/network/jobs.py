"""Jobs that analyse the graph of suppliers, materials and products."""

from pyspark.sql import DataFrame, SparkSession

from tierwatch.model import HIGH_SCORE
from tierwatch.plans.inputs import read_records, read_scored, read_suppliers
from tierwatch.plans.network import products, recommendations, suppliers
from tierwatch.sources.schemas import MATERIAL_INPUTS
from tierwatch.sources.tables import read_table


def substitute_supplier_pairs(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Find all supplier pairs with similar material sets that could substitute for each other."""
    supplier_master = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return suppliers.find_substitute_pairs(
        supplier_master, records, min_similarity, min_shared
    )


def sourcing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of suppliers linked by shared materials."""
    supplier_master = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return suppliers.find_sourcing_clusters(supplier_master, records)


def network_adjusted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk through shared materials, so suppliers with risky alternatives rank higher."""
    records = read_records(spark, data_dir)
    scored = read_scored(spark, data_dir)
    return suppliers.network_adjusted_risk(records, scored)


def low_risk_supplier_panel(
    spark: SparkSession, data_dir: str, below: float = HIGH_SCORE
) -> DataFrame:
    """Select a small panel of lower-risk suppliers that covers every material such suppliers offer."""
    records = read_records(spark, data_dir)
    scored = read_scored(spark, data_dir)
    return suppliers.select_low_risk_panel(records, scored, below)


def recommend_second_sources(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Recommend lower-risk candidate suppliers for each single-sourced material."""
    records = read_records(spark, data_dir)
    scored = read_scored(spark, data_dir)
    return recommendations.rank_second_sources(records, scored, count)


def product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's exposure to unsourced, single-sourced and high-risk materials."""
    records = read_records(spark, data_dir)
    scored = read_scored(spark, data_dir)
    return products.product_exposure(
        read_table(spark, data_dir, MATERIAL_INPUTS), records, scored
    )


def products_halted_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each supplier, list the products halted by an outage of that supplier alone."""
    supplier_master = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return products.find_halted_products(
        read_table(spark, data_dir, MATERIAL_INPUTS), supplier_master, records
    )


def products_halted_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country, list the products halted by an outage of all its suppliers."""
    supplier_master = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    bom = read_table(spark, data_dir, MATERIAL_INPUTS)
    return products.find_halted_products(bom, supplier_master, records, by="country")
