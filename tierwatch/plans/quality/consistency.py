"""Consistency checks for well-formed values that conflict with the rest of the data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.numbers import sum_or_zero
from tierwatch.functions.rows import as_doubles
from tierwatch.functions.text import match_name
from tierwatch.operators.joins import skew_join
from tierwatch.operators.quantiles import exact_quantiles
from tierwatch.plans.offers import material_records, build_offers
from tierwatch.plans.operations.lines import filter_trailing_year
from tierwatch.plans.scoring.factors import count_sole_source
from tierwatch.sources.scratch import stage


def duplicate_suppliers(suppliers: DataFrame, records: DataFrame) -> DataFrame:
    """Find suppliers with the same country and name, ignoring case and punctuation.

    Each row includes its group's minimum id, size and total spend. Grouping on the normalised name
    avoids pairwise comparisons.
    """
    match_keys = ["match_name", "country"]
    normalised_name = match_name(F.col("supplier_name")).alias("match_name")
    keyed = stage(
        suppliers.dropna(subset="country").select(
            "supplier_id", "country", normalised_name
        )
    )
    keyed = keyed.filter(F.col("match_name") != "")
    spend = records.groupBy("supplier_id").agg(F.sum("annual_spend_usd").alias("spend"))
    duplicate_groups = (
        keyed.join(spend, "supplier_id", "left")
        .groupBy(match_keys)
        .agg(
            F.min("supplier_id").alias("group_id"),
            F.count("*").alias("group_size"),
            sum_or_zero("spend").cast("double").alias("group_spend_usd"),
        )
        .filter(F.col("group_size") > 1)
    )
    return skew_join(keyed, duplicate_groups, match_keys).drop(*match_keys)


def unmatched_spend(suppliers: DataFrame, records: DataFrame) -> DataFrame:
    """Report the unscored record count and spend for each unmatched supplier id, including null.

    `likely_supplier_id` is the known id that matches when case and surrounding spaces are ignored,
    provided there is exactly one.
    """
    normalised_id = F.upper(F.trim("supplier_id")).alias("spelling")
    id_lookup = suppliers.groupBy(normalised_id).agg(
        F.when(F.count("*") == 1, F.min("supplier_id")).alias("likely_supplier_id")
    )
    totals = records.groupBy("supplier_id").agg(
        F.count("*").alias("record_count"),
        sum_or_zero("annual_spend_usd").cast("double").alias("spend_usd"),
    )
    unmatched = totals.join(suppliers, "supplier_id", "left_anti").select(
        "*", normalised_id
    )
    return unmatched.join(id_lookup, "spelling", "left").drop("spelling")


def sole_source_conflicts(suppliers: DataFrame, records: DataFrame) -> DataFrame:
    """Find offers whose sole-source flag is inconsistent with the material's supplier count."""
    offers = build_offers(
        records,
        suppliers,
        flagged=count_sole_source() > 0,
        spend_usd=F.sum("annual_spend_usd").cast("double"),
    )
    supplier_counts = offers.groupBy("material").agg(
        F.count("*").alias("supplier_count")
    )
    is_flagged = F.col("flagged")
    conflict = F.when(is_flagged, "flagged_with_alternatives").otherwise(
        "unflagged_only_source"
    )
    return (
        skew_join(offers, supplier_counts, "material")
        .filter(is_flagged == (F.col("supplier_count") > 1))
        .withColumn("conflict", conflict)
        .select("supplier_id", "material", "supplier_count", "conflict", "spend_usd")
    )


def find_lead_time_outliers(
    records: DataFrame, min_records: int = 8, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Find lead times more than `iqr_multiplier` IQRs outside their material's exact quartiles.

    Duplicate records are counted once, and materials with fewer than `min_records` are skipped.
    """
    lead_times = records.select("id", "supplier_id", "material", "lead_time_days")
    lead_times = stage(
        lead_times.dropna(subset=["material", "lead_time_days"]).distinct()
    )
    quartiles = exact_quantiles(
        lead_times, ["material"], "lead_time_days", q1=0.25, q3=0.75
    )
    eligible = quartiles.filter(F.col("value_count") >= min_records).drop("value_count")
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    within_bounds = F.col("lead_time_days").between(
        F.col("q1") - margin, F.col("q3") + margin
    )
    return skew_join(lead_times, eligible, "material").filter(~within_bounds)


def reconcile_spend(
    records: DataFrame, lines: DataFrame, run_date: date, tolerance_pct: int = 5
) -> DataFrame:
    """Reconcile recorded annual spend with trailing-year orders per supplier and material.

    Suppliers with no orders in that period are excluded, as the order system does not cover them.
    """
    keys = ["supplier_id", "material"]
    ordered = filter_trailing_year(lines, run_date, "amount_usd").groupBy(keys)
    ordered = stage(ordered.agg(sum_or_zero("amount_usd").alias("ordered_usd")))
    recorded = material_records(
        records, ordered.select("supplier_id").distinct()
    ).groupBy(keys)
    recorded = recorded.agg(sum_or_zero("annual_spend_usd").alias("recorded_usd"))
    abs_diff = F.abs(F.col("recorded_usd") - F.col("ordered_usd"))
    status = (
        F.when(F.isnull("recorded_usd"), "not_recorded")
        .when(F.isnull("ordered_usd"), "not_ordered")
        .when(abs_diff * 100 <= F.abs("recorded_usd") * tolerance_pct, "agrees")
        .otherwise("differs")
    )
    reconciled = recorded.join(ordered, keys, "full").withColumn("status", status)
    return reconciled.withColumns(as_doubles("recorded_usd", "ordered_usd"))
