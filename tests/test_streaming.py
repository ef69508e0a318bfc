"""Tests that streams match a single pass despite out-of-order input and failures between writes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from functools import partial
from shutil import copytree, ignore_patterns
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.datasets import edge_case_tables, record, supplier
from tests.support import (
    assert_matches_sql,
    data_files,
    rows,
    fail_on_call,
    read_stored_rows,
)
from tierwatch.plans.scoring.jobs import factor_bounds
from tierwatch.sources import filesystem
from tierwatch.sources.schemas import RECORDS
from tierwatch.sources.tables import BATCH_SIZE_SETTING
from tierwatch.sources.warehouse import Warehouse
from tierwatch.streaming import jobs, scores
from tierwatch.streaming.runner import INTERVAL_SETTING

# (job name, input feeds, call at which to inject a failure in the second micro-batch)
INTERRUPTION_CASES = [
    ("stream_record_ingest", ["record_messages"], (Warehouse, "append_batch", 2)),
    ("stream_compliance_alerts", ["record_changes"], (Warehouse, "append_batch", 1)),
    (
        "stream_material_sourcing",
        ["supply_chain_records"],
        (filesystem, "create_text", 1),
    ),
    ("stream_risk_scores", ["record_changes"], (filesystem, "create_text", 2)),
    ("stream_risk_scores", ["record_changes"], (Warehouse, "replace", 1)),
    ("stream_weekly_deliveries", ["purchase_lines"], (filesystem, "create_text", 1)),
    ("stream_disruption_bursts", ["disruption_events"], (filesystem, "create_text", 2)),
    (
        "stream_late_after_disruption",
        ["disruption_events", "purchase_lines"],
        (Warehouse, "append_batch", 1),
    ),
]


@pytest.mark.parametrize(
    ("name", "feeds", "stop"),
    INTERRUPTION_CASES,
    ids=[c[0] for c in INTERRUPTION_CASES],
)
def test_result_is_independent_of_batching_and_restarts(
    spark, data, awkward_dir, output_dir, monkeypatch, name, feeds, stop
):
    job = getattr(jobs, name)
    tables = edge_case_tables()
    data_dir = data(**{**tables, **{feed: tables[feed][0::2] for feed in feeds}})
    job(spark, data_dir, output_dir)

    data(**{feed: tables[feed][1::2] for feed in feeds})
    fail_on_call(monkeypatch, *stop)
    with pytest.raises(StreamingQueryException, match="SimulatedStop"):
        job(spark, data_dir, output_dir)

    assert_matches_sql(job(spark, data_dir, output_dir), name, awkward_dir)
    assert_fails_without_checkpoint(lambda path: job(spark, data_dir, path), output_dir)


def assert_fails_without_checkpoint(run_job, output_dir):
    copy_dir = copytree(
        output_dir, f"{output_dir}-copy", ignore=ignore_patterns("_checkpoints")
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        run_job(copy_dir)


def test_missing_checkpoint_is_detected_after_single_batch(
    spark, worked_example_dir, output_dir
):
    run_job = partial(jobs.stream_material_sourcing, spark, worked_example_dir)
    run_job(output_dir)
    assert_fails_without_checkpoint(run_job, output_dir)


def test_tier_alerts_with_stored_bounds_are_independent_of_batching_and_restarts(
    spark, data, awkward_dir, tmp_path, output_dir, monkeypatch
):
    session = spark.newSession()
    tables = edge_case_tables()
    bounds_dir = str(tmp_path / "bounds")
    session.conf.set(BATCH_SIZE_SETTING, "1")
    factor_bounds(spark, awkward_dir, bounds_dir)
    records = tables[RECORDS.name]
    data_dir = data(
        supplier_master=tables["supplier_master"], supply_chain_records=records[0::3]
    )
    run_job = partial(jobs.stream_tier_alerts, session, data_dir, bounds_dir=bounds_dir)
    run_job(output_dir)

    for offset in (1, 2):
        data(supply_chain_records=records[offset::3])
    fail_on_call(monkeypatch, filesystem, "create_text", 2)
    with pytest.raises(StreamingQueryException, match="SimulatedStop"):
        run_job(output_dir)

    assert_matches_sql(run_job(output_dir), "stream_tier_alerts", awkward_dir)
    assert_fails_without_checkpoint(run_job, output_dir)


def test_late_record_retracts_alert_with_frozen_bounds(spark, data, output_dir):
    data_dir = data(
        supplier_master=[supplier("A"), supplier("B")], supply_chain_records=[]
    )
    assert rows(jobs.stream_tier_alerts(spark, data_dir, output_dir)) == []

    data(supply_chain_records=[record(1, "A", sole_source=1), record(2, "B")])
    alerts = jobs.stream_tier_alerts(spark, data_dir, output_dir)
    assert rows(alerts, "supplier_id", "composite_score", "previous_tier") == [
        ("A", 65, None)
    ]

    data(supply_chain_records=[record(3, "A", record_date=date(2025, 1, 1))] * 9)
    assert rows(jobs.stream_tier_alerts(spark, data_dir, output_dir)) == []


def test_late_event_merges_two_disruption_runs(spark, data, output_dir):
    def make_events(*weeks):
        return [
            {
                "incident_id": n,
                "supplier_id": "A",
                "material": "salt",
                "started_at": week_start(n),
            }
            for n in weeks
        ]

    def week_start(week):
        return datetime(2025, 1, 1) + timedelta(weeks=week)

    data_dir = data(disruption_events=make_events(0, 1, 2, 4, 5))
    assert rows(jobs.stream_disruption_bursts(spark, data_dir, output_dir)) == [
        ("A", week_start(0), week_start(2), 3, 1)
    ]
    data(disruption_events=make_events(3, 0))
    assert rows(jobs.stream_disruption_bursts(spark, data_dir, output_dir)) == [
        ("A", week_start(0), week_start(5), 6, 1)
    ]


def test_stream_with_trigger_interval_keeps_ingesting_files(
    spark, data, tmp_path, output_dir
):
    def make_uncertified_batch(row_id):
        header = {
            "change_id": row_id,
            "change_kind": "upsert",
            "changed_at": datetime(2026, 1, 1),
        }
        return [{**header, **record(row_id, "A", regulatory_compliance="None")}]

    def wait_for_batch(batch_id):
        commit_glob = f"output/_checkpoints/*/commits/{batch_id}"
        deadline = monotonic() + 120
        while (
            not any(tmp_path.glob(commit_glob))
            and monotonic() < deadline
            and not future.done()
        ):
            sleep(0.1)

    session = spark.newSession()
    session.conf.set(INTERVAL_SETTING, "200 milliseconds")
    data_dir = data(
        supplier_master=[supplier("A")], record_changes=make_uncertified_batch(1)
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_compliance_alerts, session, data_dir, output_dir
        )
        wait_for_batch(0)
        data(record_changes=make_uncertified_batch(2))
        wait_for_batch(1)
        for query in session.streams.active:
            query.stop()
    assert (
        future.result().count()
        == len(read_stored_rows(output_dir, "compliance_alerts"))
        == 2
    )


def test_tier_alerts_scale_task_count_with_batch_size(
    spark, data, output_dir, monkeypatch
):
    monkeypatch.setattr(scores, "DAILY_ROWS_PER_TASK", 50, raising=False)
    supplier_ids = [f"S{n}" for n in range(600)]
    records = [record(n, key, sole_source=n % 2) for n, key in enumerate(supplier_ids)]
    data_dir = data(
        supplier_master=map(supplier, supplier_ids), supply_chain_records=records
    )

    alerts = jobs.stream_tier_alerts(spark, data_dir, output_dir)

    assert_matches_sql(alerts, "stream_tier_alerts", data_dir)
    files = data_files(f"{output_dir}/{scores.DAILY_TOTALS.name}")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 100
