"""Checks for key, not-null and range constraints, none of which Parquet enforces."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.numbers import sum_or_zero
from tierwatch.functions.rows import named, explode_rows
from tierwatch.operators.joins import skew_join
from tierwatch.sources.schemas import RECORD_MEASURES, RECORDS, SUPPLIERS

# Documented values of `regulatory_compliance`. 'None' is a literal string, not a null.
CERTIFICATIONS = ("FDA", "EMA", "Both", "None")


def constraint_violations(suppliers: DataFrame, records: DataFrame) -> DataFrame:
    """Return the number of violating rows per table, violated rule and key."""
    supplier_rules = {
        f"null_{name}": F.isnull(name)
        for name in ("supplier_name", "country", "region")
    }
    known_ids = (
        suppliers.select("supplier_id").distinct().withColumn("known", F.lit(True))
    )
    record_rules = {
        "null_material": F.isnull("material"),
        "unknown_supplier": F.col("supplier_id").isNotNull() & F.isnull("known"),
    }
    joined = skew_join(records, known_ids, "supplier_id", "left")
    return _count_violations(
        suppliers, SUPPLIERS.name, "supplier_id", supplier_rules
    ).union(_count_violations(joined, RECORDS.name, "id", record_rules))


def _count_violations(
    df: DataFrame, table: str, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    counts = {
        "duplicate_key": F.when(F.count("*") > 1, F.count("*")),
        **{rule: F.count_if(is_violated) for rule, is_violated in rules.items()},
    }
    return (
        df.groupBy(key)
        .agg(*named(**counts))
        .filter(F.greatest(*counts) > 0)
        .unpivot(key, list(counts), "rule", "row_count")
        .filter(F.col("row_count") > 0)
        .select(
            F.lit(table).alias("table_name"),
            "rule",
            F.col(key).cast("string").alias("row_key"),
            "row_count",
        )
    )


def in_range(measure: str) -> Column:
    """Return whether a record measure is within its documented range, or null if it is null."""
    value = F.col(measure)
    match measure:
        case "on_time_delivery_pct" | "quality_reject_pct":
            return value.between(0, 100)
        case "geopolitical_risk_score":
            return value.between(1, 10)
        case "sole_source":
            return value.isin(0, 1)
        case "regulatory_compliance":
            return value.isin(*CERTIFICATIONS)
        case _:
            return value >= 0


def profile_measures(records: DataFrame) -> DataFrame:
    """Count nulls, out-of-range values and suppliers with only null values for each measure.

    A supplier with only null values for a scored measure receives no score.
    """
    by_supplier = records.groupBy("supplier_id").agg(
        F.count("*").alias("records"),
        *(F.count(measure).alias(f"{measure}_filled") for measure in RECORD_MEASURES),
        *(
            F.count_if(~in_range(name)).alias(f"{name}_invalid")
            for name in RECORD_MEASURES
        ),
    )

    def build_profile(measure: str) -> Column:
        non_null_count = F.col(f"{measure}_filled")
        metrics = named(
            null_count=sum_or_zero(F.col("records") - non_null_count),
            invalid_count=sum_or_zero(f"{measure}_invalid"),
            silent_suppliers=F.count_if(
                F.col("supplier_id").isNotNull() & (non_null_count == 0)
            ),
        )
        return F.struct(*metrics).alias(measure)

    profiles = by_supplier.agg(*map(build_profile, RECORD_MEASURES))
    rows = explode_rows(
        {"measure": F.lit(name), "profile": F.col(name)} for name in RECORD_MEASURES
    )
    return profiles.select(rows).select("measure", "profile.*")
