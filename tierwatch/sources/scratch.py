"""Stage intermediate results as Parquet in the cluster's shared checkpoint directory.

Staging materializes a DataFrame once, truncates its lineage and protects it from executor loss.
Unlike caching or checkpointing, it also gives the optimiser accurate sizes for join planning.
"""

import atexit
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierwatch.functions.rows import named
from tierwatch.session import default_settings, is_local_mode
from tierwatch.sources import filesystem

_STAGING_CONF = {
    # Shuffle files are no longer needed once the DataFrame has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit Arrow batch size: several copies of each batch are held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_owned_scratch_dirs: set[str] = set()
_staging_dir_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_dirs: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a one-machine session may go without; it gets a folder below `spark.sql.warehouse.dir`.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return filesystem.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")


def allocate_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path, deleted when the enclosing `scratch_scope` or process exits."""
    scratch_dir = filesystem.join(
        get_scratch_root(spark), "tierwatch", f"{purpose}-{uuid4().hex}"
    )
    _owned_scratch_dirs.add(scratch_dir)
    if (scope_dirs := _scope_dirs.get()) is not None:
        scope_dirs.append(scratch_dir)
    else:
        atexit.register(_release_if_reachable, spark, scratch_dir)
    return scratch_dir


def release(spark: SparkSession, folder: str) -> None:
    """Delete `folder` only if this process allocated it with `allocate_scratch_dir`."""
    if folder in _owned_scratch_dirs:
        _owned_scratch_dirs.remove(folder)
        fs, hadoop_path = filesystem.get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def _release_if_reachable(spark: SparkSession, folder: str) -> None:
    with suppress(Py4JError, ConnectionError):
        release(spark, folder)


def stage(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, in the `spark` session if given.

    The files are deleted when the enclosing `scratch_scope` exits, or at process exit if there is
    no scope. An already staged DataFrame is returned unchanged.
    """
    if frame in _staging_dir_by_df:
        return frame
    spark = spark or frame.sparkSession
    staging_dir = allocate_scratch_dir(spark, "stage")
    with default_settings(frame.sparkSession, _STAGING_CONF):
        frame.write.parquet(staging_dir)
    staged_df = spark.read.schema(frame.schema).parquet(staging_dir)
    _staging_dir_by_df[staged_df] = staging_dir
    return staged_df


def stage_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    staged_df = stage(frame.observe(observation, *named(**aggregates)))
    return staged_df, observation.get


def stage_counted(frame: DataFrame) -> tuple[DataFrame, int]:
    """Stage a DataFrame and count its rows in the same pass."""
    staged_df, metrics = stage_with_metrics(frame, rows=F.count("*"))
    return staged_df, metrics["rows"]


def discard(*frames: DataFrame) -> None:
    """Delete the files of staged DataFrames that are no longer needed."""
    for frame in frames:
        release(frame.sparkSession, _staging_dir_by_df.pop(frame))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread allocated inside the block."""
    scope_dirs: list[str] = []
    token = _scope_dirs.set(scope_dirs)
    try:
        yield
    finally:
        _scope_dirs.reset(token)
        for scratch_dir in scope_dirs:
            release(spark, scratch_dir)
