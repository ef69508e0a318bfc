"""Test statistics against NumPy and evaluate model accuracy on held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_by_key
from tests.datasets import edge_case_tables, record
from tests.support import collect_by_key, create_df, rows, fetch_sql_rows
from tierwatch.catalog import render_sql
from tierwatch.model import FACTORS
from tierwatch.operators.kmeans import refine_clusters
from tierwatch.plans.inputs import read_records, read_scored
from tierwatch.plans.learning import jobs
from tierwatch.plans.learning.forecast import forecast_lead_times
from tierwatch.plans.learning.lateness import LatenessModel
from tierwatch.plans.network.jobs import recommend_second_sources
from tierwatch.plans.network.recommendations import rank_second_sources
from tierwatch.plans.scoring.scores import CONTRIBUTION_COLUMNS
from tierwatch.sources.schemas import PURCHASE_LINES
from tierwatch.sources.tables import read_table

MEASURES = [factor.measure for factor in FACTORS]


def test_fitted_weights_match_least_squares(inputs):
    query = f"SELECT DISTINCT id, {', '.join(MEASURES)} FROM supply_chain_records"
    samples = np.array(
        [r[1:] for r in fetch_sql_rows(inputs.data_dir, query) if None not in r], float
    )
    design_matrix = np.column_stack([samples[:, :-1], np.ones(len(samples))])
    target = samples[:, -1]
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, target)
    r_squared = 1 - rss / (target.var() * len(samples))

    weights_df = jobs.fit_factor_weights(*inputs)

    assert collect_by_key(
        weights_df, "term", "coefficient", "record_count", "r_squared"
    ) == {
        term: pytest.approx((value, len(samples), r_squared), rel=1e-8)
        for term, value in zip([*MEASURES[:-1], "intercept"], coefficients, strict=True)
    }


@pytest.mark.parametrize(
    "degenerate",
    [
        lambda row: {"last_audit_days_ago": row["lead_time_days"]},
        lambda row: {"on_time_delivery_pct": record(0, "A")["on_time_delivery_pct"]},
    ],
    ids=["dependent", "constant"],
)
def test_degenerate_features_produce_null_coefficients_and_distances(
    spark, data, degenerate
):
    tables = edge_case_tables()
    records = [{**row, **degenerate(row)} for row in tables["supply_chain_records"]]
    for start in range(3):
        data(supply_chain_records=records[start::3])
    data_dir = data(supplier_master=tables["supplier_master"])
    weights_df = jobs.fit_factor_weights(spark, data_dir)
    outliers_df = jobs.unusual_suppliers(spark, data_dir)
    assert rows(weights_df, "coefficient", "r_squared") == [(None, None)] * 7
    assert set(rows(outliers_df, "squared_distance", "unusual")) == {(None, None)}


def test_constant_target_fits_intercept_only_with_null_r_squared(spark, data):
    records = [
        {**row, "disruption_incidents": 3}
        for row in edge_case_tables()["supply_chain_records"]
    ]
    weights_df = jobs.fit_factor_weights(spark, data(supply_chain_records=records))
    assert rows(weights_df, "coefficient", "r_squared") == [(0, None)] * 6 + [(3, None)]


def test_mahalanobis_distances_match_numpy(inputs):
    factor_rows = rows(
        read_scored(*inputs), "supplier_id", *(factor.name for factor in FACTORS[:6])
    )
    complete_rows = [row for row in factor_rows if None not in row]
    centred = (points := np.array([row[1:] for row in complete_rows])) - points.mean(
        axis=0
    )
    distances = (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(axis=1)

    actual = collect_by_key(
        jobs.unusual_suppliers(*inputs), "supplier_id", "squared_distance", "unusual"
    )

    assert actual == {
        row[0]: (pytest.approx(distance, rel=1e-8), distance > 22.458)
        for row, distance in zip(complete_rows, distances, strict=True)
    }


def test_segments_converge_with_no_higher_inertia_than_score_bands(inputs):
    scored_df = read_scored(*inputs).dropna(subset="composite_score")
    ranked = sorted(
        rows(scored_df, "composite_score", "supplier_id", *CONTRIBUTION_COLUMNS)
    )
    points = np.array([row[2:] for row in ranked])

    actual = collect_by_key(
        jobs.supplier_segments(*inputs), "supplier_id", "segment", "distance"
    )

    segments, distances = map(
        np.array, zip(*(actual[row[1]] for row in ranked), strict=True)
    )
    assert len(actual) == len(ranked) and set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), segments]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.95
    bands = np.array_split(points, 5)
    assert (distances**2).sum() <= sum(
        band.var(axis=0).sum() * len(band) for band in bands
    )


@pytest.mark.parametrize(("rare", "clusters"), [((1, 2, 3, 50), 5), ((7,), 2)])
def test_kmeans_fills_empty_clusters_without_splitting_identical_points(
    spark, rare, clusters
):
    values = [0.1] * 96 + list(rare)
    points_df = create_df(
        spark, "x double, band int", [(x, n // 20) for n, x in enumerate(values)]
    )
    assignments = set(
        rows(refine_clusters(points_df, ["x"], F.col("band"), 5), "x", "cluster")
    )
    assert len(assignments) == len({cluster for _, cluster in assignments}) == clusters


def test_kmeans_raises_when_not_converged(spark):
    points_df = create_df(
        spark, "x double, band int", [(float(n), int(n > 0)) for n in range(100)]
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        refine_clusters(points_df, ["x"], F.col("band"), 2, max_passes=2)


def test_lateness_model_beats_supplier_late_rate_baseline_on_holdout(spark, sample_dir):
    holdout = fetch_sql_rows(sample_dir, render_sql("late_rate_yardstick"))

    predictions = rows(jobs.late_delivery_model(spark, sample_dir))

    assert sorted((line_id, late) for line_id, _, late in predictions) == sorted(
        row[:2] for row in holdout
    )
    assert all(0 <= probability <= 1 for _, probability, _ in predictions)
    brier_score = np.mean(
        [(p - late) ** 2 for _, p, late in predictions if late is not None]
    )
    assert brier_score < np.mean(
        [(p - late) ** 2 for _, late, p in holdout if late is not None]
    )


@pytest.mark.parametrize(
    ("job", "cutoff", "columns"),
    [
        (
            jobs.late_delivery_model,
            datetime(2025, 7, 1),
            ["line_id", "late_probability"],
        ),
        (
            jobs.lead_time_forecast,
            datetime(2025, 10, 1),
            ["supplier_id", "forecast_days"],
        ),
    ],
)
def test_receipts_after_the_cutoff_do_not_leak_into_predictions(
    spark, data, awkward_dir, job, cutoff, columns
):
    def perturb_future_receipt(line):
        if line["received_at"] is None or line["received_at"] < cutoff:
            return line
        return {
            **line,
            "received_at": line["received_at"] + timedelta(40),
            "rejected_quantity": 9,
        }

    perturbed_dir = data(
        purchase_lines=map(perturb_future_receipt, edge_case_tables()["purchase_lines"])
    )
    original, perturbed = (
        sorted(rows(job(spark, data_dir), *columns))
        for data_dir in (awkward_dir, perturbed_dir)
    )
    assert original and original == [
        (key, pytest.approx(value)) for key, value in perturbed
    ]


@pytest.mark.parametrize("training_lines", [0, 400])
def test_lateness_model_handles_empty_history_or_constant_features(
    spark, data, training_lines
):
    common_fields = {
        "supplier_id": "A",
        "ordered_on": date(2025, 1, 1),
        "promised_on": date(2025, 2, 1),
    }
    history = [
        {
            "line_id": line_id,
            **common_fields,
            "received_at": datetime(2025, 2, 1 + line_id % 2),
        }
        for line_id in range(training_lines)
    ]
    new_line = {
        "line_id": -1,
        "ordered_on": date(2025, 8, 1),
        "promised_on": date(2025, 7, 1),
    }
    predictions = rows(
        jobs.late_delivery_model(spark, data(purchase_lines=[*history, new_line]))
    )
    assert predictions == [(-1, pytest.approx(0.5, abs=0.05), None)]


def test_lateness_regression_learns_from_few_lines_just_before_cutoff(spark, data):
    def make_line(line_id):
        is_rushed = line_id % 2
        promised_on = date(2025, 6, 15)
        return {
            "line_id": line_id,
            "ordered_on": promised_on - timedelta(5 if is_rushed else 60),
            "promised_on": promised_on,
            "received_at": datetime(2025, 6, 15 + is_rushed),
        }

    lines_df = read_table(
        spark, data(purchase_lines=map(make_line, range(20))), PURCHASE_LINES
    )
    predictions = rows(
        LatenessModel.train(lines_df, date(2025, 7, 1)).predict(lines_df)
    )
    assert all(abs(probability - late) < 0.4 for _, probability, late in predictions)


def test_saved_model_predicts_late_rate_of_open_lines(spark, sample_dir, output_dir):
    query = render_sql("open_line_outcomes", "2025-08-01")
    supplier_ids, open_counts, received_counts, late_counts = zip(
        *fetch_sql_rows(sample_dir, query), strict=True
    )
    jobs.late_delivery_model(spark, sample_dir, output_dir)

    model_dir = f"{output_dir}/{jobs.LATENESS_MODEL}"
    risk_rows = jobs.open_order_risk(
        spark, sample_dir, date(2025, 8, 1), model_dir
    ).collect()

    assert {row.supplier_id: row.open_lines for row in risk_rows} == dict(
        zip(supplier_ids, open_counts, strict=True)
    )
    predicted_late_rate = sum(row.expected_late_lines for row in risk_rows) / sum(
        open_counts
    )
    assert predicted_late_rate == pytest.approx(
        sum(late_counts) / sum(received_counts), abs=0.04
    )


def test_forecast_beats_trailing_three_month_mean(spark, sample_dir):
    query = f"SELECT * FROM ({render_sql('monthly_delivery_trend')})"
    series = group_by_key(
        (row[0], (row[1], row[3])) for row in fetch_sql_rows(sample_dir, query)
    )
    expected = {}
    for supplier_id, months in series.items():
        history = [days for month, days in sorted(months) if month < date(2025, 10, 1)]
        for month in (
            date(2025, month_num, 1) for month_num in (10, 11, 12) if len(history) >= 6
        ):
            expected[supplier_id, month] = pytest.approx(
                (np.mean(history[-3:]), dict(months).get(month))
            )

    forecast_rows = rows(jobs.lead_time_forecast(spark, sample_dir))

    assert {row[:2]: row[3:] for row in forecast_rows} == expected
    assert all(0 <= row[2] < np.inf for row in forecast_rows)
    forecast, baseline, actual = np.array(
        [row[2:] for row in forecast_rows if row[4] is not None]
    ).T
    assert np.abs(forecast - actual).mean() < np.abs(baseline - actual).mean()


@pytest.mark.parametrize("damping", [1, 0.8])
def test_trend_decays_by_damping_factor_over_long_horizon(spark, damping):
    months = [
        ("A", date(2022 + n // 12, n % 12 + 1, 1), 50, 10.0 + n) for n in range(24)
    ]
    schema = (
        "supplier_id string, month_start date, deliveries long, avg_lead_days double"
    )
    forecast_df = forecast_lead_times(
        create_df(spark, schema, months), date(2024, 1, 1), 25, 6, damping
    )
    first, second, third = (
        days for _, days in sorted(rows(forecast_df, *forecast_df.columns[1:3]))[::12]
    )
    assert second > first and third - second == pytest.approx(
        (second - first) * damping**12
    )


def test_supplier_with_slightly_lower_risk_is_suggested(spark):
    scores = [("A", "X", 39.9), ("B", "X", 39.1), ("C", "X", 39.9), ("D", "X", 20.0)]
    offers = [(key, material) for key in "ABCD" for material in "klm"] + [("A", "own")]
    suggestions_df = rank_second_sources(
        create_df(spark, "supplier_id string, material string", offers),
        create_df(
            spark, "supplier_id string, country string, composite_score double", scores
        ),
    )
    assert collect_by_key(
        suggestions_df, "suggestion_rank", "suggested_supplier_id"
    ) == {1: "D", 2: "B"}


def test_suggested_sources_are_new_lower_risk_and_ranked(inputs):
    query = f"SELECT material, supplier_id FROM ({render_sql('known_records')})"
    suppliers_by_material = group_by_key(fetch_sql_rows(inputs.data_dir, query))

    suggestions = recommend_second_sources(*inputs).collect()

    assert suggestions
    for row in suggestions:
        assert (
            suppliers_by_material[row.material]
            == {row.current_supplier_id}
            != {row.suggested_supplier_id}
        )
        assert row.suggested_score < (
            40 if row.current_score is None else row.current_score
        )
        assert 0 < row.confidence <= row.family_coverage <= 1
    rankings = group_by_key(
        (row.material, (row.suggestion_rank, row.confidence)) for row in suggestions
    )
    for ranking in rankings.values():
        ranks, confidences = zip(*sorted(ranking), strict=True)
        assert (
            ranks == (1, 2, 3)[: len(ranks)]
            and list(confidences) == sorted(confidences)[::-1]
        )


def test_recall_on_held_out_second_sources(spark, sample_dir):
    """Hold out the safer of a material's two suppliers when neither is a catalogue distributor."""
    holdout = fetch_sql_rows(sample_dir, render_sql("safer_of_two_sources"))
    holdout_df = create_df(spark, "material string, supplier_id string", holdout)
    train_df = read_records(spark, sample_dir).join(
        holdout_df, holdout_df.columns, "left_anti"
    )

    suggestions_df = rank_second_sources(train_df, read_scored(spark, sample_dir))

    # Three random picks from the 2,000 suppliers would give a recall well below 1%.
    hits = set(holdout) & set(rows(suggestions_df, "material", "suggested_supplier_id"))
    assert len(holdout) > 200 and len(hits) / len(holdout) > 0.35
