"""Run checkpointed streaming queries with a `foreachBatch` sink."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tierwatch.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    stored_partition_count,
)
from tierwatch.sources import filesystem
from tierwatch.sources.scratch import scratch_scope, stage
from tierwatch.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

INTERVAL_SETTING = "spark.tierwatch.stream.interval"

# State never expires, so store it on disk in RocksDB instead of on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> bool:
    """Apply `pre_aggregate` and `write_batch` to each new micro-batch and return whether any ran.

    The query processes the available data and stops, unless `spark.tierwatch.stream.interval` is
    set (e.g. to "1 minute"), in which case it runs until stopped. An interrupted batch is replayed
    with the same ID, so `write_batch` must be idempotent.
    """
    spark, checkpoint_dir = warehouse.spark, warehouse.path("_checkpoints", name)
    had_batch = False

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal had_batch
        if not had_batch:
            _bind_tables_to_query(warehouse, name, checkpoint_dir)
        had_batch = True
        # Staging evaluates the stateful operators only once and moves the batch out of the
        # streaming session, where adaptive query execution is disabled.
        with scratch_scope(spark):
            write_batch(stage(pre_aggregate(batch_df), spark), batch_id)
        _log.info("finished batch %d of %s", batch_id, name)

    _bind_tables_to_query(warehouse, name, checkpoint_dir)
    interval = spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    # A query copies the session's settings when it starts.
    shuffle_conf = {SHUFFLE_PARTITIONS: str(stored_partition_count(spark))}
    with default_settings(spark, {**_ROCKSDB_STATE_CONF, **shuffle_conf}):
        query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return had_batch


def _bind_tables_to_query(warehouse: Warehouse, name: str, checkpoint_dir: str) -> None:
    """Bind a stream's output tables to its checkpoint's query ID and raise on a mismatch.

    A query with a new checkpoint resets its batch IDs, which would skip or duplicate rows.
    """
    spark = warehouse.spark
    metadata_path = filesystem.join(checkpoint_dir, "metadata")
    has_started = filesystem.exists(spark, metadata_path)
    query_metadata = {
        "id": (
            json.loads(filesystem.read_text(spark, metadata_path))["id"]
            if has_started
            else None
        )
    }
    if warehouse.frozen(f"{name}_query", lambda: query_metadata) != query_metadata:
        raise RuntimeError(
            f"the checkpoint that built {name} is gone from {checkpoint_dir}; "
            "restore it or use a new output folder"
        )
