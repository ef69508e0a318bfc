"""Tests for table reads and writes, scratch storage and keyed table updates."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedStop,
    assert_same_rows,
    collect_by_key,
    data_files,
    rows,
    fail_on_call,
)
from tierwatch.session import default_settings
from tierwatch.sources import filesystem, scratch
from tierwatch.sources.formats import WRITE_OPTIONS
from tierwatch.sources.keyed import COMPACTION_SETTING, KeyedTable
from tierwatch.sources.schemas import COUNT, ID, RECORD_CHANGES, SUPPLIERS, define_table
from tierwatch.sources.tables import read_table
from tierwatch.sources.warehouse import Warehouse, open_warehouse

COUNTERS = define_table("counters", id=ID, total=COUNT)


def get_source_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file:")).parent


@pytest.mark.parametrize("file_format", WRITE_OPTIONS)
@pytest.mark.parametrize(
    "table", [SUPPLIERS, RECORD_CHANGES], ids=lambda table: table.name
)
def test_values_round_trip_in_every_format(
    spark, awkward_dir, output_dir, table, file_format
):
    original_df = read_table(spark, awkward_dir, table)
    Warehouse(spark, output_dir, file_format).replace(
        f"{table.name}.{file_format}", original_df
    )
    assert_same_rows(rows(read_table(spark, output_dir, table)), rows(original_df))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="supplier_master"):
        read_table(spark, str(tmp_path), SUPPLIERS)


def test_output_dir_cannot_overwrite_input(spark, tmp_path):
    for output_path in (f"file://{tmp_path}/data/", str(tmp_path)):
        with pytest.raises(ValueError, match="overwritten"):
            open_warehouse(spark, output_path, f"{tmp_path}/data")


def test_pinned_settings_cannot_change(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    warehouse.pin("rules", lanes=4)
    warehouse.pin("rules", lanes=4)
    with pytest.raises(ValueError, match="new output folder"):
        warehouse.pin("rules", lanes=5)


def test_staging_uses_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    outer_dir = get_source_dir(scratch.stage(spark.range(3)))
    with scratch.scratch_scope(spark):
        staged_df, row_count = scratch.stage_counted(spark.range(5))
        scoped_dir = get_source_dir(staged_df)
        assert row_count == 5 and scoped_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_dir.exists() and not scoped_dir.exists()


def test_release_ignores_dirs_not_created_by_current_run(spark, tmp_path):
    scratch.release(spark, str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_root_falls_back_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "/tables"}
    )
    assert scratch.get_scratch_root(session) == "/tables/checkpoints"


@pytest.fixture
def counters(spark, output_dir):
    """Return a function that opens a table seeded with ids 0 to 39, each with a total of 0."""

    def open_table():
        return KeyedTable(Warehouse(spark, output_dir), COUNTERS, "id")

    open_table().create(spark.range(40).withColumn("total", F.lit(0)))
    return open_table


def add_one(stored_rows):
    return stored_rows.withColumn("total", F.col("total") + 1)


def test_update_writes_only_changed_rows(spark, counters, output_dir):
    counters().create(spark.range(10_000).withColumn("total", F.lit(0)))
    mtimes_before = {file: file.stat().st_mtime_ns for file in data_files(output_dir)}

    counters().update(spark.range(0, 10_000, 100), add_one)

    assert mtimes_before == {file: file.stat().st_mtime_ns for file in mtimes_before}
    new_files = data_files(output_dir) - set(mtimes_before)
    assert sum(pq.read_metadata(file).num_rows for file in new_files) <= 2 * 100
    expected = {n: int(n % 100 == 0) for n in range(10_000)}
    assert (
        collect_by_key(read_table(spark, output_dir, COUNTERS), "id", "total")
        == expected
    )


def test_compaction_preserves_deletes_and_multi_row_keys(spark, counters):
    with default_settings(spark, {COMPACTION_SETTING: "2"}):
        counters().put(spark.range(40), spark.range(2).withColumn("total", F.lit(9)))
        counters().update(spark.range(1), lambda df: df.union(add_one(df)))
        assert sorted(rows(counters().read())) == [(0, 9), (0, 10), (1, 9)]
        counters().update(spark.range(1, 5), add_one)
    actual_df = counters().read()
    assert sorted(rows(actual_df)) == [(0, 9), (0, 10), (1, 10)]
    assert len({Path(file).parent for file in actual_df.inputFiles()}) == 2


def test_batch_replay_is_idempotent(spark, counters):
    for batch_id in (0, 0, 1, 1):
        counters().update(spark.range(40), add_one, batch_id)
    assert rows(counters().read(), "total") == [(2,)] * 40


def test_batch_id_reset_raises_instead_of_skipping_batches(spark, counters):
    counters().update(spark.range(40), add_one, batch_id=5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        counters().update(spark.range(40), add_one, batch_id=0)


def test_interrupted_update_is_not_visible_until_retried(
    spark, counters, output_dir, monkeypatch
):
    files_before = data_files(output_dir)
    fail_on_call(monkeypatch, filesystem, "create_text", 1)
    with pytest.raises(SimulatedStop):
        counters().update(spark.range(40), add_one, batch_id=0)
    min(data_files(output_dir) - files_before).write_bytes(b"")
    assert rows(counters().read(), "total") == [(0,)] * 40

    counters().update(spark.range(40), add_one, batch_id=0)

    assert rows(counters().read(), "total") == [(1,)] * 40
