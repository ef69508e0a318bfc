"""Job output storage, with one subdirectory per table and idempotent writes."""

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierwatch.sources import filesystem, scratch
from tierwatch.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from tierwatch.sources.tables import create_empty_df

_log = logging.getLogger(__name__)

_CONCURRENT_WRITES = 6


@dataclass(frozen=True)
class Warehouse:
    """A collection of named tables that share a root directory and file format."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in WRITE_OPTIONS:
            raise ValueError(f"file_format must be one of {', '.join(WRITE_OPTIONS)}")

    def path(self, *parts: str) -> str:
        return filesystem.join(self.root, *parts)

    def section(self, *parts: str, file_format: str = "parquet") -> "Warehouse":
        """Return a warehouse for a subdirectory or a different file format."""
        return Warehouse(self.spark, self.path(*parts), file_format)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        if not filesystem.exists(self.spark, self.path(name)):
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).format(self.file_format)
        df = reader.load(self.path(name), **READ_OPTIONS[self.file_format])
        return df.select(schema.fieldNames())

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        self._save(df, name)
        return self.read(name, df.schema)

    def replace_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently so small writes do not leave executors idle.

        Pass a callable for any table that needs to run preparation steps before its write.
        """

        def overwrite_table(name: str) -> DataFrame:
            source = tables[name]
            return self.replace(name, source() if callable(source) else source)

        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(overwrite_table), name
                )
                for name in tables
            }
        return {name: future.result() for name, future in futures.items()}

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch to a table as its own partition, which a retry overwrites.

        Spark's append mode is not idempotent: it also commits files left behind by a killed
        attempt.
        """
        self._save(df, filesystem.join(name, f"batch_id={batch_id}"))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        values_to_clear: Iterable[object] = (),
    ) -> None:
        """Overwrite the partitions present in `df` and truncate those in `values_to_clear`."""
        # Rebalance to limit the files per partition while still splitting skewed partitions.
        rebalanced_df = df.hint("rebalance", partition_col)
        self._save(
            rebalanced_df,
            name,
            partitionBy=partition_col,
            partitionOverwriteMode="dynamic",
        )
        for value in values_to_clear:
            partition = filesystem.join(name, f"{partition_col}={value}")
            if filesystem.exists(self.spark, self.path(partition)):
                self.replace(partition, df.drop(partition_col).limit(0))

    def frozen(
        self, name: str, compute: Callable[[], dict[str, Any]]
    ) -> dict[str, Any]:
        """Load previously persisted values, or compute them and persist them if any is not None."""
        path = self.path("_frozen", f"{name}.json")
        if filesystem.exists(self.spark, path):
            return json.loads(filesystem.read_text(self.spark, path))
        values = compute()
        if any(value is not None for value in values.values()):
            filesystem.create_text(self.spark, path, json.dumps(values))
        return values

    def pin(self, name: str, **settings: Any) -> None:
        """Persist `settings` on the first run and raise ValueError if a later run changes them."""
        stored_settings = self.frozen(name, lambda: settings)
        if stored_settings != settings:
            raise ValueError(
                f"{self.root} was started with {stored_settings}; use a new output folder"
            )

    def _save(self, df: DataFrame, name: str, **options: str) -> None:
        path = self.path(name)
        options = {**WRITE_OPTIONS[self.file_format], **options}
        df.write.save(path, self.file_format, "overwrite", **options)
        _log.info("wrote %s", path)


def open_warehouse(
    spark: SparkSession, output_dir: str | None, data_dir: str
) -> Warehouse:
    """Open a warehouse at `output_dir`, which must not contain `data_dir`.

    If `output_dir` is None, results go to a new scratch directory and are deleted like staged data.
    """
    if output_dir is None:
        return Warehouse(spark, scratch.allocate_scratch_dir(spark, "output"))
    output_uri, data_uri = (
        filesystem.qualify_path(spark, path) + "/" for path in (output_dir, data_dir)
    )
    if data_uri.startswith(output_uri):
        raise ValueError(
            "the output folder must not hold the data folder: it would be overwritten"
        )
    return Warehouse(spark, str(output_dir))
