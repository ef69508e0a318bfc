"""A Parquet table with upserts and deletes by key. Cost scales with change size, not table size.

An interrupted update commits nothing, and a retry overwrites its partial output. Concurrent
writers are not supported. Read the table with `read_table`: a plain Parquet reader sees only the
base files, without the change sets.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.sources import filesystem
from tierwatch.sources.changes import TOMBSTONE_COLUMN, ChangeLog
from tierwatch.sources.schemas import Table
from tierwatch.sources.tables import create_empty_df
from tierwatch.sources.warehouse import Warehouse

COMPACTION_SETTING = "spark.tierwatch.table.maxChangeSets"


class KeyedTable:
    """A stored table that supports lookups, upserts and deletes on a single key column."""

    def __init__(self, warehouse: Warehouse, table: Table, key: str) -> None:
        self._warehouse = warehouse
        self._table = table
        self._key = key
        self._spark = warehouse.spark
        self._folder = warehouse.path(table.name)
        self._log = ChangeLog.load(self._spark, self._folder)

    def exists(self) -> bool:
        return self._log is not None

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all rows, or those matching the distinct `keys`. Empty until the table exists."""
        if not self._log:
            return create_empty_df(self._spark, self._table.schema)
        return self._log.applied_to(self._base(), keys)

    def last_changes(self, keys: DataFrame) -> DataFrame | None:
        """Return the latest changes and tombstones for `keys`, or None if no change sets exist."""
        if not (self._log and self._log.paths()):
            return None
        return self._log.latest(self._spark, self._table.schema, keys)

    def create(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Create the table with `df` as its initial data."""
        self._warehouse.replace(self._table.name, df.select(self._typed_columns()))
        self._commit(ChangeLog(self._folder, self._key, batch_id=batch_id))

    def adopt(self) -> bool:
        """Convert a table written by another job, if any, to a keyed table and deduplicate it."""
        names = filesystem.list_directory(self._spark, self._folder)
        if "_temporary" in names or all(name.startswith(("_", ".")) for name in names):
            return False
        df = self._base()
        duplicate_keys = df.groupBy(self._key).count().filter(F.col("count") > 1)
        deduped = df.distinct().join(duplicate_keys, self._key, "left_semi")
        self._write(
            deduped.withColumn(TOMBSTONE_COLUMN, F.lit(False)),
            ChangeLog(self._folder, self._key),
        )
        return True

    def update(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Replace the rows matching the distinct `keys` with the result of applying `transform`.

        `transform` must only return rows for those keys. With a `batch_id`, the update is applied
        exactly once even if the batch is replayed, so `transform` need not be idempotent.
        """
        if batch_id is not None and self._log and self._log.batch_id is not None:
            if batch_id < self._log.batch_id:
                raise RuntimeError(
                    f"{self._table.name} is ahead of its stream's checkpoint"
                )
            if batch_id == self._log.batch_id:
                return
        self.put(keys, transform(self.read(keys)), batch_id)

    def put(self, keys: DataFrame, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `df` for the given distinct keys. Keys with no rows in `df` are deleted."""
        if not self._log:
            self.create(df, batch_id)
            return
        df = df.select(*self._typed_columns(), F.lit(False).alias(TOMBSTONE_COLUMN))
        tombstones = keys.select(self._key, F.lit(True).alias(TOMBSTONE_COLUMN))
        self.append(df.unionByName(tombstones, allowMissingColumns=True), batch_id)

    def append(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Append changes that supersede all earlier rows for their keys. Reads skip tombstones."""
        log = self._log if batch_id is None else replace(self._log, batch_id=batch_id)
        self._write(changes, log)
        if len(self._log.paths()) > int(self._spark.conf.get(COMPACTION_SETTING, "32")):
            self.compact()

    def compact(self) -> None:
        """Merge the change sets into one, so that readers no longer scan the superseded ones."""
        if len(self._log.paths()) > 1:
            latest_changes = self._log.latest(self._spark, self._table.schema, None)
            self._write(latest_changes, replace(self._log, first=self._log.last + 1))

    def _base(self) -> DataFrame:
        return self._warehouse.read(self._table.name, self._table.schema)

    def _typed_columns(self) -> list[Column]:
        return [F.col(field.name).cast(field.dataType) for field in self._table.schema]

    def _write(self, changes: DataFrame, log: ChangeLog) -> None:
        log = replace(log, last=log.last + 1)
        changes.select(*self._typed_columns(), TOMBSTONE_COLUMN).write.parquet(
            log.paths()[-1], "overwrite"
        )
        self._commit(log)

    def _commit(self, log: ChangeLog) -> None:
        log.commit(self._spark)
        self._log = log
