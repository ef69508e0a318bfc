"""Merge a change feed of upserts and deletes into a stored table.

Conflicts are resolved per key by the latest `changed_at`, then the highest `change_id`. The table
tracks the last change applied to each key, including deleted keys. Feeds can therefore be replayed,
overlap or arrive out of order: a stale change never overwrites a newer one or restores a deleted
row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.operators.ordered import first_per_group
from tierwatch.sources.changes import TOMBSTONE_COLUMN
from tierwatch.sources.keyed import KeyedTable
from tierwatch.sources.schemas import ID, TIMESTAMP, Table
from tierwatch.sources.scratch import stage
from tierwatch.sources.warehouse import Warehouse


def is_delete() -> Column:
    """Check whether `change_kind` is exactly 'delete'. Any other kind is a full-row upsert."""
    return F.col("change_kind") == "delete"


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key."""
    return first_per_group(changes, [key], [F.desc("changed_at"), F.desc("change_id")])


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the snapshot with the changes applied, without updating any table."""
    key = snapshot.columns[0]
    latest_changes = stage(get_latest_changes(changes, key))
    unchanged = snapshot.distinct().join(latest_changes, key, "left_anti")
    return unchanged.union(latest_changes.filter(~is_delete()).select(snapshot.columns))


class MergedTable:
    """A stored copy of `table`, keyed by its first column, with each row's `last_change_id`."""

    def __init__(self, warehouse: Warehouse, table: Table, snapshot: DataFrame) -> None:
        """Open the existing table, even if another job wrote it, or create it from `snapshot`."""
        self._key = table.columns[0]
        versioned_table = table.extended(last_change_id=ID, changed_at=TIMESTAMP)
        self._rows = KeyedTable(warehouse, versioned_table, self._key)
        if not (self._rows.exists() or self._rows.adopt()):
            null_version_columns = {
                "last_change_id": F.lit(None),
                "changed_at": F.lit(None),
            }
            self._rows.create(snapshot.distinct().withColumns(null_version_columns))

    def read(self) -> DataFrame:
        return self._rows.read().drop("changed_at")

    def merge(self, changes: DataFrame) -> DataFrame:
        """Apply a change feed and return the updated table."""
        self.apply(self.unapplied(changes))
        return self.read()

    def unapplied(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, if it is newer than the last one applied."""
        latest_changes = stage(get_latest_changes(changes, self._key))
        applied = self._rows.last_changes(latest_changes)
        if applied is None:
            return latest_changes
        version = F.struct("changed_at", "change_id")
        applied = applied.withColumnRenamed("last_change_id", "change_id")
        applied_versions = applied.select(self._key, version.alias("seen"))
        is_newer = F.col("seen").isNull() | (version > F.col("seen"))
        return stage(
            latest_changes.join(applied_versions, self._key, "left")
            .filter(is_newer)
            .drop("seen")
        )

    def replaced_by(self, pending_changes: DataFrame) -> DataFrame:
        """Return the existing rows these changes will update or delete. Call before `apply`."""
        return self._rows.read(pending_changes)

    def apply(self, pending_changes: DataFrame) -> None:
        """Apply the result of `unapplied` in a single append, without reading existing rows."""
        if not pending_changes.isEmpty():
            changes = pending_changes.withColumnRenamed("change_id", "last_change_id")
            self._rows.append(changes.withColumn(TOMBSTONE_COLUMN, is_delete()))
