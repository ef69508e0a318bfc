"""Tests against hand-computed values, validating both the jobs and their reference SQL."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.datasets import record, supplier, worked_example
from tests.support import (
    assert_same_rows,
    collect_by_key,
    rows,
    read_stored_rows,
    write_tables,
)
from tierwatch import catalog
from tierwatch.functions import labels

JOBS = catalog.jobs()
CRITICAL, HIGH, MEDIUM, LOW = labels.RISK_TIERS
UNCERTIFIED, OVERDUE, DUE_SOON, COMPLIANT = labels.COMPLIANCE_FLAGS
TODAY = date(2026, 1, 1)
FEB_1 = datetime(2026, 2, 1)
FEB_2 = datetime(2026, 2, 2)


def line(
    line_id, supplier_id, material, days_ago, promised_days, actual_days, rejected=0
):
    ordered_at = datetime(2026, 1, 1) - timedelta(days_ago)
    return {
        "line_id": line_id,
        "supplier_id": supplier_id,
        "material": material,
        "ordered_on": ordered_at.date(),
        "promised_on": ordered_at.date() + timedelta(promised_days),
        "received_at": actual_days and ordered_at + timedelta(actual_days),
        "quantity": 100,
        "rejected_quantity": rejected,
        "amount_usd": Decimal(390_000),
    }


def change(change_id, change_kind, changed_at, values):
    return {
        "change_id": change_id,
        "change_kind": change_kind,
        "changed_at": changed_at,
        **values,
    }


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    """Write six suppliers (scores 100, 0, 60, 40, 25 and one unscored) and a few rows per feed."""
    # A's acid orders are ten days apart; lead time grows from 10 to 14 days against 12 promised.
    lines = [
        line(n, "A", "acid", 70 - 10 * n, 12, 10 + n, rejected=n)
        for n in (0, 1, 2, 3, 4, 4)
    ]
    lines += [line(5, "B", "wax", 20, 9, 5), line(6, "B", "oil", 40, 9, None)]
    audits = [(1, "A", 400, "FDA", "pass"), (2, "B", 200, "FDA", "pass")]
    audits += [(3, "B", 9, "EMA", "pass"), (4, "C", 300, "EMA", "pass")]
    audits += [(5, "C", 181, "FDA", "fail"), (6, "D", -1, "FDA", "pass")]
    incident = {
        "supplier_id": "A",
        "material": "acid",
        "started_at": datetime(2025, 8, 1),
    }
    ratings = [
        (1, "Northland", 2025, 9),
        (2, "Southland", 2025, 1),
        (3, "Eastland", 2025, 5),
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        **worked_example(),
        purchase_lines=lines,
        disruption_events=[{"incident_id": 1, **incident}] * 2,
        supplier_audits=[
            dict(
                audit_id=n,
                supplier_id=s,
                audited_on=TODAY - timedelta(d),
                authority=a,
                outcome=o,
            )
            for n, s, d, a, o in audits
        ],
        country_ratings=[
            dict(
                rating_id=n,
                country=country,
                valid_from=date(year, 1, 2),
                risk_level=level,
            )
            for n, country, year, level in [*ratings, (4, "Southland", 2026, 10)]
        ],
        supplier_changes=[
            change(1, "delete", FEB_1, {"supplier_id": "E"}),
            change(2, "upsert", FEB_2, supplier("F", "Larch", "Westland", "West")),
            change(3, "upsert", FEB_1, supplier("F", "Fir", "Westland", "West")),
        ],
        record_changes=[change(1, "upsert", FEB_1, record(6, "F", lead_time_days=60))],
    )


# Job name -> (columns to compare, all expected rows).
EXPECTED = {
    "supplier_dashboard": (
        "supplier_id total_materials_supplied total_annual_spend_usd sole_source_count risk_tier",
        [
            ("A", 3, 6e6, 3, CRITICAL),
            ("C", 1, 5e6, 1, CRITICAL),
            ("D", 1, 999_999.99, 1, HIGH),
            ("E", 2, 1e6, 0, MEDIUM),
            ("B", 1, 5_000_000.01, 0, LOW),
        ],
    ),
    "country_risk_summary": (
        "*",
        [
            ("Northland", 80.0, "80.0", 16, "RED", CRITICAL),
            ("Eastland", 40.0, "40.0", 8, "YELLOW", HIGH),
            ("Westland", 25.0, "25.0", 5, "GREEN", MEDIUM),
            ("Southland", 0.0, "0.0", 0, "GREEN", LOW),
        ],
    ),
    "publish_report_library": (
        "*",
        [
            ("supplier_dashboard", 5, 18e6, 225.0),
            ("country_dependency", 4, 18e6, 90.0 + 40 + 25),
            ("sole_source_materials", 4, 18e6, 100 + 80 + 55 + 12.5),
            ("high_risk_watchlist", 4, 11_999_999.99, 300.0),
            ("compliance_gaps", 7, 18e6, 350.0),
            ("spend_risk_concentration", 5, 18e6, 225.0),
        ],
    ),
    "factor_bounds": (
        "*",
        [
            ("avg_sole_source", 0.0, 1.0, 5, 0),
            ("avg_geo_risk", 1.0, 9.0, 5, 0),
            ("avg_lead_time", 20.0, 100.0, 5, 0),
            ("avg_on_time", 65.0, 95.0, 5, 0),
            ("avg_quality_reject", 1.0, 5.0, 5, 0),
            ("avg_audit_days", 180.0, 366.0, 5, 0),
            ("total_disruptions", 0.0, 4.0, 5, 0),
        ],
    ),
    "weight_sensitivity": (
        "supplier_id lowest_score highest_score tier_changes",
        [
            ("A", 100.0, 100.0, 0),
            ("B", 0.0, 0.0, 0),
            ("C", 60 / 1.15, 90 / 1.3, 4),
            ("D", 40 / 1.2, 70 / 1.3, 5),
            ("E", 25 / 1.3, 45 / 1.2, 4),
        ],
    ),
    "regional_peer_scores": (
        "supplier_id peer_score peer_count",
        [
            ("A", 70.0, 2),
            ("C", 30.0, 2),
            ("B", 50.0, 1),
            ("D", 50.0, 1),
            ("E", 50.0, 1),
        ],
    ),
    "rescore_with_country_ratings": (
        "supplier_id rated_records new_score",
        [
            ("A", 3, 100.0),
            ("B", 1, 0.0),
            ("C", 1, 60.0),
            ("D", 1, 50.0),
            ("E", 0, 25.0),
        ],
    ),
    "constraint_violations": (
        "*",
        [("supply_chain_records", "unknown_supplier", "9", 1)],
    ),
    "unmatched_spend": ("*", [("Z", 1, 2e6, None)]),
    "sole_source_conflicts": (
        "supplier_id material supplier_count spend_usd",
        [("A", "base", 2, 2e6), ("C", "base", 2, 5e6), ("A", "salt", 3, 2e6)]
        + [("D", "salt", 3, 999_999.99)],
    ),
    "reconcile_spend": (
        "*",
        [
            ("A", "acid", 2e6, 1.95e6, "agrees"),
            ("A", "base", 2e6, None, "not_ordered"),
            ("A", "salt", 2e6, None, "not_ordered"),
            ("B", "wax", 5_000_000.01, 0.39e6, "differs"),
            ("B", "oil", None, 0.39e6, "not_recorded"),
        ],
    ),
    "material_concentration": (
        "material supplier_count country_count top_supplier_id country_hhi",
        [
            ("acid", 1, 1, "A", 1e4),
            ("base", 2, 1, "C", 1e4),
            ("salt", 3, 3, "A", 1e4 * (2**2 + 0.99999999**2 + 0.5**2) / 3.49999999**2),
            ("wax", 2, 2, "B", 1e4 * (5.00000001**2 + 0.5**2) / 5.50000001**2),
        ],
    ),
    "material_tier_heatmap": (
        "*",
        [
            ("acid", 2e6, 0.0, 0.0, 0.0, 100.0),
            ("base", 7e6, 0.0, 0.0, 0.0, 100.0),
            ("salt", 2e6, 999_999.99, 5e5, 0.0, 100 * 2.99999999 / 3.49999999),
            ("wax", 0.0, 0.0, 5e5, 5_000_000.01, 0.0),
        ],
    ),
    "country_outage_impact": (
        "*",
        [
            ("Northland", 3, 11e6, 2, 9e6),
            ("Southland", 1, 5_000_000.01, 0, 0.0),
            ("Eastland", 1, 999_999.99, 0, 0.0),
            ("Westland", 2, 1e6, 0, 0.0),
        ],
    ),
    "supplier_outage_impact": (
        "*",
        [
            ("A", 100.0, 3, 1, 1, 2e6, 2e6),
            ("B", 0.0, 1, 0, 0, 0.0, 0.0),
            ("C", 60.0, 1, 0, 1, 0.0, 5e6),
            ("D", 40.0, 1, 0, 0, 0.0, 0.0),
            ("E", 25.0, 2, 0, 1, 0.0, 5e5),
        ],
    ),
    "backup_suppliers": (
        "supplier_id material backup_supplier_id",
        [("A", "acid", None), ("A", "base", None), ("C", "base", None)]
        + [("A", "salt", "E"), ("D", "salt", "E")],
    ),
    "spend_pareto": (
        "*",
        [
            ("A", 6e6, 1, 600 / 9.649999996, True),
            ("C", 3e6, 2, 900 / 9.649999996, True),
            ("D", 399_999.996, 3, 939.9999996 / 9.649999996, False),
            ("E", 250_000.0, 4, 100.0, False),
        ],
    ),
    "audit_status": (
        "*",
        [
            ("A", 400, "FDA", OVERDUE),
            ("B", 9, "Both", COMPLIANT),
            ("C", 181, "EMA", DUE_SOON),
        ]
        + [(supplier_id, None, "None", UNCERTIFIED) for supplier_id in "DEF"],
    ),
    "monthly_delivery_trend": (
        "*",
        [
            ("A", date(2025, 11, 1), 3, 11.0, 100.0, 11.0),
            ("A", date(2025, 12, 1), 2, 13.5, 0.0, 12.0),
            ("B", date(2025, 12, 1), 1, 5.0, 100.0, 5.0),
        ],
    ),
    "overdue_orders": ("*", [("B", 1, 31, 0.0, 390_000.0, 0.0, 0.0, LOW)]),
    "lead_time_trends": ("*", [("A", "acid", 5, 12.0, 36.5, 17.0)]),
    "tier_backtest": (
        "*",
        [(CRITICAL, 2, 50.0, 1, 40.0), (HIGH, 1, 0.0, 0, None)]
        + [(MEDIUM, 1, 0.0, 0, None), (LOW, 1, 0.0, 1, 0.0)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_values(spark, example_dir, name):
    columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        rows(JOBS[name](spark, example_dir), *columns.split()), expected_rows
    )


def read_stored_scores(output_dir):
    return {
        row["supplier_id"]: row["composite_score"]
        for row in read_stored_rows(output_dir, "risk_scores")
    }


def test_bound_setters_subtotals_and_correlations(spark, example_dir):
    bound_setters = rows(JOBS["bound_setters"](spark, example_dir))
    assert ("avg_audit_days", "max", "A", 366, 273, 50) in bound_setters
    assert ("avg_on_time", "min", "A", 65, 95, 100) in bound_setters

    subtotals = rows(JOBS["exposure_subtotals"](spark, example_dir))
    assert (
        len(subtotals) == 13
        and (0, None, None, None, 5, 18e6, 11_999_999.99, 45) in subtotals
    )
    assert (3, "North", "Northland", CRITICAL, 2, 11e6, 11e6, 80) in subtotals

    correlations = {
        row[:2]: row[3] for row in rows(JOBS["factor_correlations"](spark, example_dir))
    }
    assert correlations["avg_sole_source", "avg_geo_risk"] == pytest.approx(1 / 6)
    assert correlations["avg_lead_time", "avg_on_time"] == pytest.approx(-1)


def test_measure_profile_counts_nulls_outliers_and_all_null_suppliers(spark, data):
    risk_levels = [
        ("A", None),
        ("A", 10),
        ("B", None),
        ("C", 0),
        ("C", 11),
        (None, None),
    ]
    records = [
        record(1, key, geopolitical_risk_score=level) for key, level in risk_levels
    ]
    profile = rows(
        JOBS["record_measure_profile"](spark, data(supply_chain_records=records))
    )
    assert [row for row in profile if any(row[1:])] == [
        ("geopolitical_risk_score", 3, 2, 1)
    ]


def test_rescore_after_changes_persists_new_scores(spark, example_dir, output_dir):
    movements_df = JOBS["rescore_after_changes"](spark, example_dir, output_dir)
    expected = {
        "A": "same",
        "B": "same",
        "C": "same",
        "D": "removed",
        "E": "removed",
        "F": "added",
    }
    assert collect_by_key(movements_df, "supplier_id", "movement") == expected
    # F sets the new minimum audit age, so a 180-day-old audit now scores 80 / 266 of five points.
    assert read_stored_scores(output_dir) == {
        "A": 100,
        "B": 1.5,
        "C": 61.5,
        "F": 10 + 7.5 + 7.7,
    }

    causes_df = JOBS["score_change_causes"](spark, example_dir)
    effects = collect_by_key(causes_df, "supplier_id", "own_effect", "scale_effect")
    assert effects == {"A": (0, 0), "B": (0, 1.5), "C": (0, 1.5)}


def test_supplier_versions_are_persisted(spark, example_dir, output_dir):
    JOBS["supplier_history"](spark, example_dir, output_dir)
    versions = read_stored_rows(output_dir, "supplier_history")
    assert [
        (row["supplier_name"], row["valid_from"], row["valid_to"]) for row in versions
    ] == [
        *((name, None, None) for name in ("Alder", "Birch", "Cedar", "Dogwood")),
        ("Elm", None, FEB_1),
        ("Fir", None, FEB_2),
        ("Larch", FEB_2, None),
    ]


def test_records_and_scores_from_source_systems_are_persisted(
    spark, example_dir, output_dir
):
    assert sorted(
        rows(JOBS["derive_supply_records"](spark, example_dir, output_dir))
    ) == [
        ("A", "acid", 1.95e6, 12, 60, 2, 1, 1),
        ("B", "oil", 0.39e6, None, None, None, 1, 0),
        ("B", "wax", 0.39e6, 5, 100, 0, 1, 0),
    ]
    assert len(read_stored_rows(output_dir, "derived_supply_records")) == 3

    JOBS["score_from_source_systems"](spark, example_dir, output_dir)

    enriched = read_stored_rows(output_dir, "completed_supply_records")
    measures = {
        (row["geopolitical_risk_score"], row["last_audit_days_ago"]) for row in enriched
    }
    assert measures == {(9, 400), (1, 9)} and read_stored_scores(output_dir) == {
        "A": 85,
        "B": 15,
    }
