"""Check that approximate, sampling and selection jobs meet their guarantees."""

import unicodedata
from bisect import bisect_left, bisect_right
from math import ceil, sqrt

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import group_by_key
from tests.support import assert_same_rows, collect_by_key, rows, fetch_sql_rows
from tierwatch import catalog
from tierwatch.catalog import render_sql
from tierwatch.model import FACTORS
from tierwatch.plans.exposure import priorities, sketches
from tierwatch.plans.inputs import read_scored

JOBS = catalog.jobs()


@pytest.mark.parametrize("name", [name for name in JOBS if not catalog.has_sql(name)])
def test_jobs_without_sql_accept_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {"fit_factor_weights": 7, "publish_from_stored_scores": 10}
    assert len(rows(JOBS[name](spark, empty_dir))) == fixed_row_counts.get(name, 0)


def test_sourcing_breadth_is_within_five_percent(inputs):
    exact = fetch_sql_rows(inputs.data_dir, render_sql("exact_sourcing_breadth"))
    actual = {
        row[:3]: row[3:] for row in rows(JOBS["approx_sourcing_breadth"](*inputs))
    }
    assert actual == {row[:3]: pytest.approx(row[3:], rel=0.05) for row in exact}


def assert_frequency_estimates(estimates, counts):
    total = sum(counts.values())
    assert {
        material for material, count in counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for material, estimate in estimates.items():
        assert counts[material] >= 0.001 * total >= abs(estimate - counts[material])


def test_frequent_materials(inputs):
    counts = dict(fetch_sql_rows(inputs.data_dir, render_sql("material_record_counts")))
    assert_frequency_estimates(dict(rows(JOBS["frequent_materials"](*inputs))), counts)


def test_frequent_materials_with_sketch_overflow_and_many_counts_at_threshold(spark):
    records_df = spark.range(500_000, numPartitions=3).selectExpr(
        "string(if(id < 300000, id % 300, if(id < 349900, 1000 + id % 100, id))) AS material"
    )
    counts = dict(rows(records_df.groupBy("material").count()))
    assert_frequency_estimates(
        dict(rows(sketches.frequent_materials(records_df))), counts
    )


def test_lead_time_quantiles_are_observed_values_within_rank_tolerance(inputs):
    lead_times = dict(
        fetch_sql_rows(inputs.data_dir, render_sql("lead_times_by_country"))
    )
    actual = rows(JOBS["approx_lead_time_quantiles"](*inputs))
    assert {row[0]: row[1] for row in actual} == {
        key: len(days) for key, days in lead_times.items()
    }
    for country, count, *estimates in actual:
        days = lead_times[country]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in days
            assert bisect_left(days, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(days, estimate) >= (quantile - 0.005) * count - 1


def test_percentile_scores_are_within_a_quarter_point(inputs):
    factor_columns = ", ".join(factor.name for factor in FACTORS)
    factor_rows = fetch_sql_rows(
        inputs.data_dir,
        f"SELECT supplier_id, {factor_columns} FROM ({render_sql('scored')})",
    )
    complete_rows = [row for row in factor_rows if None not in row]
    signs = [-1 if factor.higher_is_better else 1 for factor in FACTORS]
    risks = np.array([row[1:] for row in complete_rows]) * signs
    percentile_ranks = np.array(
        [np.searchsorted(np.sort(risk), risk) for risk in risks.T]
    ) / len(complete_rows)
    exact_scores = [factor.weight for factor in FACTORS] @ percentile_ranks

    actual = collect_by_key(
        JOBS["percentile_risk_scores"](*inputs), "supplier_id", "percentile_score"
    )

    expected = {
        row[0]: score for row, score in zip(complete_rows, exact_scores, strict=True)
    }
    assert actual == pytest.approx(expected, abs=0.25)


def test_audit_sample_has_exact_stratum_sizes_and_representative_scores(inputs):
    population = rows(
        read_scored(*inputs), "supplier_id", "country", "composite_score", "risk_tier"
    )
    sample = rows(JOBS["audit_sample"](*inputs))
    assert len(set(sample) & set(population)) == len(sample)
    for tier, percentage in {
        "🔴 CRITICAL": 20,
        "🟠 HIGH": 10,
        "🟡 MEDIUM": 5,
        "🟢 LOW": 1,
    }.items():
        tier_scores, sample_scores = (
            [row[2] for row in group if row[3] == tier]
            for group in (population, sample)
        )
        assert len(sample_scores) == ceil(len(tier_scores) * percentage / 100)
        if len(sample_scores) >= 30 and None not in tier_scores:
            assert abs(np.mean(sample_scores) - np.mean(tier_scores)) <= 4 * np.std(
                tier_scores
            ) / sqrt(len(sample_scores))


def test_audit_sample_depends_on_seed_but_not_partitioning(
    spark, spark_at_scale, sample_dir
):
    scored_df = read_scored(spark, sample_dir)
    at_scale_df = read_scored(spark_at_scale, sample_dir)
    sample = set(rows(priorities.audit_sample(scored_df, seed=1)))
    assert sample == set(
        rows(priorities.audit_sample(at_scale_df.repartition(5), seed=1))
    )
    assert (
        len(sample & set(rows(priorities.audit_sample(scored_df, seed=2))))
        < len(sample) / 2
    )


def test_supplier_panel_is_a_small_minimal_set_cover(inputs):
    materials_by_supplier = group_by_key(
        fetch_sql_rows(inputs.data_dir, render_sql("low_risk_offers"))
    )
    panel = rows(
        JOBS["low_risk_supplier_panel"](*inputs), "supplier_id", "material_count"
    )
    brute_force.assert_small_minimal_cover(
        [supplier_id for supplier_id, _ in panel], materials_by_supplier
    )
    assert panel and all(
        count == len(materials_by_supplier[supplier_id]) for supplier_id, count in panel
    )


def test_duplicate_suppliers(inputs):
    suppliers = fetch_sql_rows(inputs.data_dir, render_sql("named_supplier_spend"))

    def normalize_name(name):
        normalized = unicodedata.normalize("NFKC", name).lower()
        return "".join(
            c for c in normalized if unicodedata.category(c).startswith(("L", "Nd"))
        )

    match_groups = group_by_key(
        ((normalize_name(name), country), (key, spend))
        for key, name, country, spend in suppliers
    )
    expected = [
        (key, min(members)[0], len(members), float(sum(spend for _, spend in members)))
        for (name, _), members in match_groups.items()
        if name and len(members) > 1
        for key, _ in members
    ]
    assert expected
    assert_same_rows(rows(JOBS["duplicate_suppliers"](*inputs)), expected)
