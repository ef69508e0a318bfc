"""Impact analysis for country and supplier outages, and backup supplier selection.

Source counts come from the supply records, not the sole-source flag. Each material is aggregated
once and joined back to its suppliers, which avoids a supplier self-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.numbers import sum_or_zero
from tierwatch.model import HIGH_SCORE
from tierwatch.operators.joins import skew_join
from tierwatch.operators.ordered import top_per_group
from tierwatch.plans.offers import material_records, build_offers
from tierwatch.plans.scoring.scores import filter_by_min_score
from tierwatch.sources.scratch import stage


def country_outage_impact(suppliers: DataFrame, records: DataFrame) -> DataFrame:
    """Return each country's material count and spend, in total and for materials only it supplies.

    A supplier with a null country counts as an alternative source.
    """
    country_spend = material_records(records, suppliers, "country").groupBy(
        "material", "country"
    )
    country_spend = stage(country_spend.agg(F.sum("annual_spend_usd").alias("spend")))
    country_counts = country_spend.groupBy("material").agg(
        F.count("*").alias("countries")
    )
    is_sole_source = F.col("countries") == 1
    return (
        skew_join(
            country_spend.filter(F.col("country").isNotNull()),
            country_counts,
            "material",
        )
        .groupBy("country")
        .agg(
            F.count("*").alias("materials_supplied"),
            sum_or_zero("spend").cast("double").alias("exposed_spend_usd"),
            F.count_if(is_sole_source).alias("materials_lost"),
            sum_or_zero(F.when(is_sole_source, F.col("spend")))
            .cast("double")
            .alias("lost_spend_usd"),
        )
    )


def supplier_outage_impact(records: DataFrame, scores: DataFrame) -> DataFrame:
    """Summarize the materials each supplier's outage would leave with no source or no safe source.

    A source is safe if its score is non-null and below `HIGH_SCORE`.
    """
    is_safe = F.coalesce(F.col("composite_score") < HIGH_SCORE, F.lit(False)).cast(
        "int"
    )
    offers = build_offers(
        records,
        scores.withColumn("safe", is_safe),
        "safe",
        spend=F.sum("annual_spend_usd"),
    )
    source_counts = offers.groupBy("material").agg(
        F.count("*").alias("sources"), F.sum("safe").alias("safe_sources")
    )
    is_sole_source = F.col("sources") == 1
    only_risky_backups = ~is_sole_source & (F.col("safe_sources") == F.col("safe"))
    impact = (
        skew_join(offers, source_counts, "material")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("materials_supplied"),
            F.count_if(is_sole_source).alias("materials_lost"),
            F.count_if(only_risky_backups).alias("materials_weak"),
            F.sum(F.when(is_sole_source, F.col("spend")))
            .cast("double")
            .alias("lost_spend_usd"),
            F.sum(F.when(only_risky_backups, F.col("spend")))
            .cast("double")
            .alias("weak_spend_usd"),
        )
    )
    all_suppliers = scores.select("supplier_id", "composite_score").join(
        impact, "supplier_id", "left"
    )
    return all_suppliers.fillna(0, impact.columns[1:])


def backup_suppliers(
    records: DataFrame, scores: DataFrame, min_score: float = HIGH_SCORE
) -> DataFrame:
    """Find the lowest-risk backup in another country for each offer scoring at least `min_score`.

    The backup must score strictly lower, and both countries must be non-null. It is always the best
    supplier in one of the material's top two countries, so only those two candidates are kept.
    """
    offers = build_offers(
        records, scores.dropna(subset="composite_score"), "composite_score", "country"
    )
    source = F.struct("composite_score", "supplier_id", "country")
    by_country = offers.dropna(subset="country").groupBy("material", "country")
    by_country = by_country.agg(F.min(source).alias("best"))
    candidates = top_per_group(by_country, ["material"], ["best"], 2, "place")
    candidates = candidates.groupBy("material").agg(
        F.min("best").alias("first"), F.max("best").alias("second")
    )
    foreign_source = F.coalesce(
        *(
            F.when(F.col(n).country != F.col("country"), F.col(n))
            for n in ("first", "second")
        )
    )
    backup = F.when(
        foreign_source.composite_score < F.col("composite_score"), foreign_source
    )
    return skew_join(
        filter_by_min_score(offers, min_score), candidates, "material", "left"
    ).select(
        "supplier_id",
        "material",
        "composite_score",
        backup.supplier_id.alias("backup_supplier_id"),
        backup.country.alias("backup_country"),
        backup.composite_score.alias("backup_score"),
    )
