"""Tests for reports against hand-computed values, and for publishing across reruns and failures."""

from datetime import date

import pytest

from tests.datasets import record, supplier
from tests.support import (
    SimulatedStop,
    assert_matches_sql,
    collect_by_key,
    create_df,
    rows,
    fail_on_call,
    read_stored_tables,
)
from tierwatch.functions import labels
from tierwatch.plans.reports import analyst, dashboard, jobs
from tierwatch.sources.warehouse import Warehouse

SINGLE, PARTIAL, MULTI = labels.SOURCING_FLAGS
PRIORITY, HIGH_RISK, HIGH_SPEND, ACCEPTABLE = labels.STRATEGIC_FLAGS


def test_country_dependency_weights_by_record_and_rollup_by_supplier(
    spark, worked_example_dir
):
    assert rows(jobs.country_dependency(spark, worked_example_dir)) == [
        ("Northland", "North", 2, 3, 11_000_000, 90, 55, "CRITICAL DEPENDENCY"),
        ("Eastland", "East", 1, 1, 999_999.99, 40, 5, "HIGH DEPENDENCY"),
        ("Westland", "West", 1, 2, 1_000_000, 25, 5, "MODERATE DEPENDENCY"),
        ("Southland", "South", 1, 1, 5_000_000.01, 0, 25, "LOW DEPENDENCY"),
    ]
    rollup = jobs.country_risk_rollup(spark, worked_example_dir)
    assert collect_by_key(rollup, "country", "avg_risk_score")["Northland"] == 80


def test_country_alert_uses_unrounded_mean(spark):
    scores_df = create_df(
        spark,
        "supplier_id string, country string, region string, composite_score double, "
        "total_materials long, total_spend decimal(18,2)",
        [("A", "X", "Y", 40.0, 3, 0), ("B", "X", "Y", 39.99, 2, 0)],
    )
    records_df = scores_df.selectExpr(
        "supplier_id", "'salt' AS material", "total_spend AS annual_spend_usd"
    )
    report = analyst.country_dependency(records_df, scores_df)
    assert rows(
        report, "avg_risk_score", "spend_concentration_pct", "dependency_alert"
    ) == [(40, None, "MODERATE DEPENDENCY")]


def test_sole_source_materials(spark, worked_example_dir):
    report = jobs.sole_source_materials(spark, worked_example_dir)
    assert rows(report.drop("total_spend_usd", "avg_lead_time")) == [
        ("base", 2, 2, 80, PARTIAL),
        ("salt", 3, 2, 55, PARTIAL),
        ("acid", 1, 1, 100, SINGLE),
        ("wax", 2, 0, 12.5, MULTI),
    ]


def test_spend_threshold_is_exclusive_and_shares_count_unknown_suppliers(
    spark, worked_example_dir
):
    report = jobs.spend_risk_concentration(spark, worked_example_dir)
    columns = ["supplier_name", "spend_share_pct", "spend_risk_index", "strategic_flag"]
    assert rows(report, *columns) == [
        ("Alder", 30, 6, PRIORITY),
        ("Cedar", 25, 3, HIGH_RISK),
        ("Dogwood", 5, 0.4, HIGH_RISK),
        ("Elm", 5, 0.25, ACCEPTABLE),
        ("Birch", 25, 0, HIGH_SPEND),
    ]


def test_watchlist_has_one_row_per_status_at_or_above_min_score(
    spark, worked_example_dir
):
    report = jobs.high_risk_watchlist(spark, worked_example_dir, min_score=60)
    assert rows(
        report, "supplier_id", "regulatory_compliance", "total_annual_spend"
    ) == [
        ("A", "FDA", 4_000_000),
        ("A", "None", 2_000_000),
        ("C", "EMA", 5_000_000),
    ]


def test_compliance_gaps(spark, worked_example_dir):
    report = jobs.compliance_gaps(spark, worked_example_dir)
    assert rows(report, "supplier_name", "materials_supplied", "compliance_flag") == [
        ("Alder", 2, labels.AUDIT_OVERDUE),
        ("Alder", 1, labels.NON_COMPLIANT),
        ("Elm", 1, labels.AUDIT_DUE_SOON),
        ("Elm", 1, labels.AUDIT_DUE_SOON),
        ("Cedar", 1, labels.COMPLIANT),
        ("Dogwood", 1, labels.COMPLIANT),
        ("Birch", 1, labels.COMPLIANT),
    ]


def test_scorecard_with_captions(spark, worked_example_dir):
    scorecard = jobs.supplier_scorecard(spark, worked_example_dir, captions=True)
    assert rows(scorecard, "position", "Supplier", "# Materials", "Total Spend") == [
        (0, "Alder", 3, "$6,000,000"),
        (1, "Cedar", 1, "$5,000,000"),
        (2, "Dogwood", 1, "$1,000,000"),
        (3, "Elm", 2, "$1,000,000"),
        (4, "Birch", 1, "$5,000,000"),
    ]


def test_tier_percentages_round_half_to_even(spark):
    scores_df = create_df(
        spark, "risk_tier string", [("a",)] * 12 + [("b",)] * 3 + [("c",)]
    )
    assert rows(dashboard.tier_distribution(scores_df), "supplier_pct") == [
        (75,),
        (18.8,),
        (6.2,),
    ]


def test_same_name_suppliers_merge_only_in_reports_keyed_by_name(spark, data):
    data_dir = data(
        supplier_master=[supplier("A", "Twin"), supplier("B", "Twin")],
        supply_chain_records=[record(1, "A"), record(2, "B")],
    )
    assert rows(jobs.spend_risk_concentration(spark, data_dir), "total_spend_usd") == [
        (2000,)
    ]
    assert rows(jobs.material_risk_view(spark, data_dir), "supplier_count") == [(1,)]
    assert rows(jobs.sole_source_materials(spark, data_dir), "supplier_count") == [(2,)]


def test_custom_sql_binds_parameters_as_literals(spark, worked_example_dir):
    query = """
        SELECT material, :note FROM supply_chain_records JOIN risk_scores USING (supplier_id)
        WHERE composite_score = :score AND supplier_id IN (SELECT supplier_id FROM supplier_master)
    """
    result = jobs.sql_over_tables(
        spark, worked_example_dir, query, {"score": 60, "note": "it's"}
    )
    assert rows(result) == [("base", "it's")]


def test_bi_bundle_exports_as_csv(spark, awkward_dir, output_dir):
    totals = jobs.export_bi_bundle(spark, awkward_dir, output_dir, file_format="csv")
    assert_matches_sql(totals, "export_bi_bundle", awkward_dir)


@pytest.fixture(scope="module")
def clean_refresh(spark, worked_example_dir, tmp_path_factory):
    refresh_dir = str(tmp_path_factory.mktemp("clean_refresh"))
    jobs.run_risk_refresh(spark, worked_example_dir, refresh_dir)
    return read_stored_tables(refresh_dir)


def test_refresh_publishes_all_datasets(clean_refresh):
    assert {name: len(table) for name, table in clean_refresh.items()} == {
        "supplier_master": 6,
        "supply_chain_records": 9,
        "risk_scores": 5,
        "supplier_scorecard": 5,
        "supplier_score_series": 5,
        "country_risk_summary": 4,
        "tier_distribution": 4,
        "spend_vs_risk": 5,
        "Full_Supply_Chain_Data": 8,
        "Risk_Scores_Summary": 5,
        "Country_Risk_Rollup": 4,
        "Material_Risk_View": 4,
    }


@pytest.mark.parametrize("failing_write", [2, 7])
def test_restarted_refresh_leaves_no_stale_data(
    spark,
    awkward_dir,
    worked_example_dir,
    output_dir,
    clean_refresh,
    monkeypatch,
    failing_write,
):
    jobs.run_risk_refresh(spark, awkward_dir, output_dir, date(2020, 1, 1))
    fail_on_call(monkeypatch, Warehouse, "replace", failing_write)
    with pytest.raises(SimulatedStop):
        jobs.run_risk_refresh(spark, worked_example_dir, output_dir)

    jobs.run_risk_refresh(spark, worked_example_dir, output_dir)

    assert read_stored_tables(output_dir) == clean_refresh
