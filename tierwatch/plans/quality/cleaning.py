"""Supply record cleaning: key repair and deduplication by supplier and material."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.operators.joins import bitmap_left_join, skew_join
from tierwatch.operators.ordered import first_per_group
from tierwatch.sources.schemas import RECORDS
from tierwatch.sources.scratch import stage

KEPT = "kept"
RECORD_QUARANTINE = "rejected_supply_records"

_REPAIRED_KEY = ["repaired_supplier_id", "repaired_material"]


def classify_records(suppliers: DataFrame, records: DataFrame) -> DataFrame:
    """Return distinct records with their repaired supplier and material, `status` and `kept_id`.

    Matching ignores case and surrounding spaces. An unknown supplier id is mapped to the matching
    known id if there is exactly one, and a material to its most frequent matching spelling. For
    each repaired key, the latest record is kept and the others are marked as superseded.
    """
    records = stage(records.distinct())
    repaired = _with_repairs(
        records, "supplier_id", _find_supplier_repairs(suppliers, records)
    )
    repaired = stage(
        _with_repairs(repaired, "material", _find_material_repairs(records))
    )
    for key in ("supplier_id", "material"):
        repair = F.col(f"repaired_{key}")
        value = F.when(repair.isNull(), F.col(key)).otherwise(repair["value"])
        repaired = repaired.withColumn(f"repaired_{key}", value)
    latest_id = F.max(F.struct("record_date", "id"))["id"]
    duplicate_keys = (
        repaired.dropna(subset=_REPAIRED_KEY)
        .groupBy(_REPAIRED_KEY)
        .agg(F.when(F.count("*") > 1, latest_id).alias("kept_id"))
        .dropna(subset="kept_id")
    )
    has_complete_key = F.isnotnull(_REPAIRED_KEY[0]) & F.isnotnull(_REPAIRED_KEY[1])
    status = (
        F.when(F.isnull("repaired_supplier_id"), "no_supplier")
        .when(F.isnull("repaired_material"), "no_material")
        .when(F.col("id") != F.col("kept_id"), "superseded")
        .otherwise(KEPT)
    )
    return (
        bitmap_left_join(repaired, duplicate_keys, _REPAIRED_KEY)
        .withColumn("kept_id", F.when(has_complete_key, F.coalesce("kept_id", "id")))
        .withColumn("status", status)
    )


def apply_repaired_keys(classified: DataFrame) -> DataFrame:
    """Replace the original keys of classified records with the repaired keys."""
    return classified.withColumns(
        {name.removeprefix("repaired_"): F.col(name) for name in _REPAIRED_KEY}
    )


def get_valid_records(classified: DataFrame) -> DataFrame:
    return (
        apply_repaired_keys(classified)
        .filter(F.col("status") == KEPT)
        .select(RECORDS.columns)
    )


def get_rejected_records(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") != KEPT).select(
        *RECORDS.columns, "status", "kept_id"
    )


def _normalise_key(col_name: str) -> Column:
    return F.lower(F.trim(col_name)).alias("form")


def _with_repairs(records: DataFrame, key: str, repairs: DataFrame) -> DataFrame:
    """Add a struct with the nullable replacement `value` to records whose key needs repair."""
    repairs = repairs.select(key, F.struct("value").alias(f"repaired_{key}"))
    return bitmap_left_join(records, repairs, key)


def _find_supplier_repairs(suppliers: DataFrame, records: DataFrame) -> DataFrame:
    unique_match = F.when(F.count("*") == 1, F.min("supplier_id")).alias("value")
    id_lookup = suppliers.groupBy(_normalise_key("supplier_id")).agg(unique_match)
    unmatched = (
        records.select("supplier_id")
        .distinct()
        .join(suppliers, "supplier_id", "left_anti")
    )
    return skew_join(
        unmatched.select("*", _normalise_key("supplier_id")), id_lookup, "form", "left"
    )


def _find_material_repairs(records: DataFrame) -> DataFrame:
    spellings = stage(records.groupBy("material").count()).select(
        "*", _normalise_key("material")
    )
    canonical = first_per_group(spellings, ["form"], [F.desc("count"), "material"])
    canonical = canonical.select(
        "form", F.when(F.col("form") != "", F.col("material")).alias("value")
    )
    return skew_join(spellings, canonical, "form").filter(
        ~F.equal_null("value", "material")
    )
