"""Test change feed merges: incremental and out-of-order batches, replays and crash recovery."""

import pytest

from tests.datasets import edge_case_tables
from tests.support import (
    SimulatedStop,
    assert_matches_sql,
    data_files,
    rows,
    fail_on_call,
    read_stored_rows,
    write_tables,
)
from tierwatch.plans.changes import jobs
from tierwatch.plans.ingest.jobs import load_suppliers, replace_tables
from tierwatch.plans.inputs import read_records
from tierwatch.sources import filesystem


def test_late_changes_do_not_overwrite_newer_ones(
    spark_at_scale, awkward_dir, output_dir, tmp_path
):
    tables = edge_case_tables()
    newest_first = sorted(
        tables["record_changes"], key=lambda c: c["changed_at"], reverse=True
    )
    for batch_id, batch in enumerate((newest_first[:120], newest_first[100:])):
        feed_dir = write_tables(
            tmp_path / f"feed{batch_id}",
            supply_chain_records=tables["supply_chain_records"],
            record_changes=batch,
        )
        merged = jobs.merge_record_changes(spark_at_scale, feed_dir, output_dir)
    assert_matches_sql(merged, "merge_record_changes", awkward_dir)
    assert read_records(spark_at_scale, output_dir).count() == merged.count()


def test_replaying_feed_writes_no_data_files(spark, awkward_dir, output_dir):
    jobs.merge_supplier_changes(spark, awkward_dir, output_dir)
    files_before = data_files(output_dir)
    jobs.merge_supplier_changes(spark, awkward_dir, output_dir)
    assert data_files(output_dir) == files_before


def test_changes_are_reapplied_after_full_refresh(spark, awkward_dir, output_dir):
    jobs.merge_supplier_changes(spark, awkward_dir, output_dir)
    replace_tables(spark, awkward_dir, output_dir)
    merged = jobs.merge_supplier_changes(spark, awkward_dir, output_dir)
    assert_matches_sql(merged, "merge_supplier_changes", awkward_dir)


def test_merge_preserves_rows_loaded_by_another_job(spark, sample_dir, output_dir):
    load_suppliers(spark, sample_dir, output_dir)
    loaded_ids = {
        row["supplier_id"] for row in read_stored_rows(output_dir, "supplier_master")
    }
    changed_ids = {
        row["supplier_id"]
        for row in read_stored_rows(sample_dir, "supplier_changes.parquet")
    }

    merged = jobs.merge_supplier_changes(spark, sample_dir, output_dir)

    unchanged = rows(merged.filter("last_change_id IS NULL"), "supplier_id")
    assert len(unchanged) > 100 and sorted(unchanged) == sorted(
        zip(loaded_ids - changed_ids)
    )


@pytest.mark.parametrize("failing_commit", [1, 2])
def test_merge_recovers_from_failure_at_any_commit(
    spark, awkward_dir, output_dir, monkeypatch, failing_commit
):
    fail_on_call(monkeypatch, filesystem, "create_text", failing_commit)
    with pytest.raises(SimulatedStop):
        jobs.merge_supplier_changes(spark, awkward_dir, output_dir)
    merged = jobs.merge_supplier_changes(spark, awkward_dir, output_dir)
    assert_matches_sql(merged, "merge_supplier_changes", awkward_dir)
