"""Merge-on-read change sets stored alongside a table.

Updates never rewrite a table's base files. Each update adds a versioned directory under `_changes`
containing the upserted rows and a tombstone for each deleted key, then commits it by writing a
small JSON file. For each key, the latest change set that contains it takes precedence.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierwatch.operators.joins import skew_join
from tierwatch.sources import filesystem

TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class ChangeLog:
    """Commit state of the table in `folder`: versions `first` to `last` and the last batch ID."""

    folder: str
    key: str
    first: int = 1
    last: int = 0
    batch_id: int | None = None

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "ChangeLog | None":
        """Load the latest committed state, or return None if this is not a keyed table."""
        log_dir = filesystem.join(folder, "_changes")
        commits = [
            name
            for name in filesystem.list_directory(spark, log_dir)
            if name.endswith(".json")
        ]
        if not commits:
            return None
        commit_json = filesystem.read_text(spark, filesystem.join(log_dir, commits[-1]))
        return ChangeLog(folder, **json.loads(commit_json))

    def commit(self, spark: SparkSession) -> None:
        state = {
            name: value for name, value in asdict(self).items() if name != "folder"
        }
        path = filesystem.join(self.folder, "_changes", f"{self.last:012d}.json")
        filesystem.create_text(spark, path, json.dumps(state))

    def paths(self) -> list[str]:
        """Return the directories of the active change sets, oldest first."""
        versions = range(self.first, self.last + 1)
        return [
            filesystem.join(self.folder, "_changes", f"_version={v}") for v in versions
        ]

    def latest(
        self, spark: SparkSession, schema: StructType, keys: DataFrame | None
    ) -> DataFrame:
        """Return the latest rows or tombstone per changed key, optionally filtered to `keys`."""
        log_schema = (
            StructType([*schema])
            .add(TOMBSTONE_COLUMN, "boolean")
            .add("_version", "long")
        )
        log_dir = filesystem.join(self.folder, "_changes")
        changes = self._among(
            spark.read.load(self.paths(), "parquet", log_schema, basePath=log_dir), keys
        )
        if self.first < self.last:
            latest_versions = changes.groupBy(self.key).agg(
                F.max("_version").alias("_version")
            )
            changes = skew_join(
                changes, latest_versions, [self.key, "_version"], "left_semi"
            )
        return changes.drop("_version")

    def applied_to(self, base: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Merge the changes into `base` to get the current rows, optionally filtered to `keys`."""
        base = self._among(base, keys)
        if not self.paths():
            return base
        changes = self.latest(base.sparkSession, base.schema, keys)
        unchanged = skew_join(
            base, changes.select(self.key).distinct(), self.key, "left_anti"
        )
        return unchanged.unionByName(
            changes.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
        )

    def _among(self, df: DataFrame, keys: DataFrame | None) -> DataFrame:
        if keys is None:
            return df
        return skew_join(df, keys.select(self.key), self.key, "left_semi")
