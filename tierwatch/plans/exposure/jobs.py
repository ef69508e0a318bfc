"""Jobs that measure concentration, simulate outages and prioritize suppliers."""

from pyspark.sql import DataFrame, SparkSession

from tierwatch.model import HIGH_SCORE
from tierwatch.plans.exposure import concentration, outages, priorities, sketches
from tierwatch.plans.inputs import read_records, read_scored, read_suppliers


def material_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each material's spend concentration by supplier and by country."""
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return concentration.material_concentration(suppliers, records)


def material_tier_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each material's spend by the four supplier risk tiers."""
    records = read_records(spark, data_dir)
    scored = read_scored(spark, data_dir)
    return concentration.material_tier_heatmap(records, scored)


def exposure_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down table of supplier count, spend and risk by region, country and tier."""
    return concentration.exposure_subtotals(read_scored(spark, data_dir))


def country_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the materials and spend that an outage in each country would leave with no source."""
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return outages.country_outage_impact(suppliers, records)


def supplier_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the materials each supplier's outage would leave with no source or only risky ones."""
    records = read_records(spark, data_dir)
    scored = read_scored(spark, data_dir)
    return outages.supplier_outage_impact(records, scored)


def backup_suppliers(
    spark: SparkSession, data_dir: str, min_score: float = HIGH_SCORE
) -> DataFrame:
    """Find the lowest-risk backup in another country for each material of a high-risk supplier."""
    records = read_records(spark, data_dir)
    scored = read_scored(spark, data_dir)
    return outages.backup_suppliers(records, scored, min_score)


def spend_pareto(spark: SparkSession, data_dir: str, core_pct: int = 80) -> DataFrame:
    """Rank suppliers by risk-weighted spend and flag those covering the top `core_pct` percent."""
    return priorities.spend_pareto(read_scored(spark, data_dir), core_pct)


def riskiest_per_country(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the highest-risk suppliers in each country."""
    return priorities.riskiest_per_country(read_scored(spark, data_dir), count)


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible audit sample: 20% of CRITICAL, 10% of HIGH, 5% of MEDIUM, 1% of LOW."""
    return priorities.audit_sample(read_scored(spark, data_dir), seed)


def approx_sourcing_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct suppliers and materials per country, per region and overall."""
    return sketches.sourcing_breadth(
        read_suppliers(spark, data_dir), read_records(spark, data_dir)
    )


def frequent_materials(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find commodity materials that appear in approximately `min_share` or more of the records."""
    return sketches.frequent_materials(read_records(spark, data_dir), min_share)
