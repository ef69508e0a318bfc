"""Tests for risk scoring on inputs small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.datasets import record, supplier, worked_example
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    data_files,
    rows,
    read_stored_rows,
)
from tierwatch.functions.labels import CRITICAL, HIGH, LOW, MEDIUM
from tierwatch.model import override_weights
from tierwatch.plans.inputs import read_records, read_suppliers
from tierwatch.plans.scoring import jobs
from tierwatch.plans.scoring.scores import score


def collect_scores(scores_df):
    return collect_by_key(scores_df, "supplier_id", "composite_score", "risk_tier")


def test_worked_example_covers_every_tier_boundary(
    spark, worked_example_dir, output_dir
):
    scores_df = jobs.score_suppliers(
        spark, worked_example_dir, output_dir, date(2030, 5, 6)
    )

    assert collect_scores(scores_df) == {
        "A": (100, CRITICAL),
        "B": (0, LOW),
        "C": (60, CRITICAL),
        "D": (40, HIGH),
        "E": (25, MEDIUM),
    }
    assert read_stored_rows(output_dir, "risk_scores")[0] == {
        **supplier("A", "Alder"),
        "composite_score": 100,
        "risk_tier": CRITICAL,
        "scored_on": date(2030, 5, 6),
    }


def test_suppliers_differing_only_in_record_count_score_50(spark, data):
    records = [record(record_id, "B" if record_id else "A") for record_id in range(8)]
    data_dir = data(
        supplier_master=[supplier("A"), supplier("B")], supply_chain_records=records
    )
    assert set(collect_scores(jobs.score_suppliers(spark, data_dir)).values()) == {
        (50, HIGH)
    }


def test_missing_factor_yields_null_score_that_can_be_imputed(spark, data):
    tables = worked_example()
    tables["supply_chain_records"][4]["lead_time_days"] = None
    tables["supply_chain_records"][5]["lead_time_days"] = None
    data_dir = data(**tables)

    scores = collect_scores(jobs.score_suppliers(spark, data_dir))
    assert scores["C"] == scores["D"] == (None, LOW)
    # C's lead time is imputed from A (same country); D has no such peer and uses the global median.
    assert sorted(rows(jobs.impute_missing_scores(spark, data_dir))) == [
        ("C", 1, 75, CRITICAL),
        ("D", 1, 40, HIGH),
    ]


def test_all_null_factor_yields_null_scores(spark, data):
    records = [record(1, "A", sole_source=None), record(2, "B", sole_source=None)]
    data_dir = data(
        supplier_master=[supplier("A"), supplier("B")], supply_chain_records=records
    )
    assert set(collect_scores(jobs.score_suppliers(spark, data_dir)).values()) == {
        (None, LOW)
    }
    assert {row[1:] for row in rows(jobs.impute_missing_scores(spark, data_dir))} == {
        (1, None, LOW)
    }


def test_extreme_values_do_not_overflow(spark, data):
    extremes = {
        "annual_spend_usd": Decimal("9999999999999999.99"),
        "lead_time_days": 2**31 - 1,
        "disruption_incidents": 2**31 - 1,
        "on_time_delivery_pct": Decimal("-999.99"),
    }
    records = [
        *(record(n, "A", **extremes) for n in range(9)),
        record(9, "B", lead_time_days=-(2**31)),
    ]
    data_dir = data(
        supplier_master=[supplier("A"), supplier("B")], supply_chain_records=records
    )
    assert_matches_sql(
        jobs.score_suppliers(spark, data_dir), "score_suppliers", data_dir
    )


def test_scores_are_independent_of_partitioning(spark, awkward_dir):
    suppliers_df = read_suppliers(spark, awkward_dir)
    records_df = read_records(spark, awkward_dir)
    assert set(rows(score(suppliers_df, records_df))) == set(
        rows(score(suppliers_df, records_df.repartition(7)))
    )


def test_weights_can_be_overridden(spark, worked_example_dir):
    weights = {"avg_sole_source": 0, "avg_geo_risk": 50}
    scores_df = jobs.score_suppliers(spark, worked_example_dir, weights=weights)
    assert collect_by_key(scores_df, "supplier_id", "composite_score") == dict(
        A=100, B=0, C=60, D=10, E=55
    )


@pytest.mark.parametrize(
    "weights",
    [{"avg_geo_risk": 21}, {"luck": 0}, {"avg_geo_risk": -5, "avg_sole_source": 55}],
)
def test_invalid_weights_are_rejected(weights):
    with pytest.raises(ValueError, match="factor"):
        override_weights(weights)


def test_risk_drivers_break_ties_by_model_factor_order(spark, worked_example_dir):
    actual = sorted(
        rows(jobs.risk_drivers(spark, worked_example_dir).filter("supplier_id = 'E'"))
    )
    assert [row[2:4] for row in actual] == [
        ("score_geo", 20),
        ("score_audit", 2.5),
        ("score_disruptions", 2.5),
    ]


def test_single_month_backfill_overwrites_only_its_partition(
    spark, awkward_dir, output_dir
):
    jobs.score_history_backfill(spark, awkward_dir, output_dir)
    files_before = data_files(output_dir)

    history = jobs.score_history_backfill(
        spark, awkward_dir, output_dir, date(2025, 7, 1), months=1
    )

    changed_files = files_before ^ data_files(output_dir)
    assert {file.parent.name for file in changed_files} == {"scored_on=2025-06-30"}
    assert_matches_sql(history, "score_history_backfill", awkward_dir)


def test_backfill_clears_stale_partition_when_month_has_no_records(
    spark, worked_example_dir, empty_dir, output_dir
):
    jobs.score_history_backfill(
        spark, worked_example_dir, output_dir, date(2025, 9, 1), months=3
    )
    history = jobs.score_history_backfill(
        spark, empty_dir, output_dir, date(2025, 8, 1), months=1
    )
    assert set(rows(history, "scored_on", "previous_tier")) == {
        (date(2025, 6, 30), None),
        (date(2025, 8, 31), None),
    }
