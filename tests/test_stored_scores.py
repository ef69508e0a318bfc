"""Tests for reports, exports and SQL queries that read scores persisted by an earlier run."""

from datetime import date

import pytest

from tests.support import (
    collect_by_key,
    data_files,
    create_df,
    rows,
    fail_on_call,
    read_stored_rows,
)
from tierwatch.plans import inputs
from tierwatch.plans.reports import jobs
from tierwatch.plans.scoring.jobs import score_suppliers
from tierwatch.sources.schemas import RISK_SCORES


def test_reports_and_sql_use_stored_scores_with_custom_weights(
    spark, worked_example_dir, output_dir, monkeypatch
):
    score_suppliers(
        spark, worked_example_dir, output_dir, weights=jobs.GEOPOLITICAL_WEIGHTS
    )
    fail_on_call(monkeypatch, inputs, "score", 1)

    report = jobs.country_dependency(spark, worked_example_dir, scores_dir=output_dir)
    query = "SELECT supplier_id, composite_score FROM risk_scores"
    result = jobs.sql_over_tables(
        spark, worked_example_dir, query, scores_dir=output_dir
    )

    assert dict(rows(result)) == {"A": 100, "B": 0, "C": 70, "D": 30, "E": 45}
    assert collect_by_key(report, "country", "avg_risk_score") == {
        "Northland": 92.5,
        "Westland": 45,
        "Eastland": 30,
        "Southland": 0,
    }


def test_publishes_all_datasets_from_stored_scores(spark, worked_example_dir):
    totals = jobs.publish_from_stored_scores(spark, worked_example_dir)
    assert collect_by_key(
        totals, "dataset", "row_count", "spend_total", "score_total"
    ) == {
        "supplier_dashboard": (5, 18e6, 245),
        "country_dependency": (4, 18e6, 167.5),
        "sole_source_materials": (4, 18e6, pytest.approx(100 + 85 + 58.33 + 22.5)),
        "high_risk_watchlist": (4, 12e6, 315),
        "compliance_gaps": (7, 18e6, 390),
        "spend_risk_concentration": (5, 18e6, 245),
        "Full_Supply_Chain_Data": (8, 18e6, 490),
        "Risk_Scores_Summary": (5, None, 245),
        "Country_Risk_Rollup": (4, 18e6, 160),
        "Material_Risk_View": (4, 18e6, pytest.approx(100 + 85 + 175 / 3 + 22.5)),
    }


def test_external_scores_are_used_as_is_and_not_modified(
    spark, worked_example_dir, output_dir
):
    score_rows = [
        ("B", "Birch", "Southland", "South", 77.0, "watched", date(2020, 2, 2))
    ]
    scores_df = create_df(spark, RISK_SCORES.schema.simpleString(), score_rows)
    scores_df.write.parquet(f"{output_dir}/risk_scores")
    files_before = data_files(output_dir)

    for _ in range(2):
        jobs.publish_from_stored_scores(
            spark, worked_example_dir, output_dir, output_dir
        )

    assert data_files(f"{output_dir}/risk_scores") == files_before
    assert [
        tuple(row.values())
        for row in read_stored_rows(output_dir, "Risk_Scores_Summary")
    ] == score_rows
    (row,) = read_stored_rows(output_dir, "spend_risk_concentration")
    assert (row["risk_tier"], row["spend_share_pct"]) == ("watched", 25)
