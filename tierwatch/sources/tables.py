"""Read input tables from a data directory using their declared schemas.

A table is a file or directory named `<name>.parquet`, `.orc`, `.json` or `.csv`, or a Parquet
directory named `<name>`. Jobs write the last form, so one job's output can be another's input.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructField, StructType

from tierwatch.sources import filesystem
from tierwatch.sources.changes import ChangeLog
from tierwatch.sources.formats import READ_OPTIONS
from tierwatch.sources.schemas import Table

BATCH_SIZE_SETTING = "spark.tierwatch.stream.maxBytesPerBatch"


def _resolve_table_source(
    spark: SparkSession, data_dir: str, table: Table
) -> tuple[str, str]:
    """Return a table's file or directory name and its format."""
    formats_by_name = {
        f"{table.name}.{file_format}": file_format for file_format in READ_OPTIONS
    }
    for name, file_format in {**formats_by_name, table.name: "parquet"}.items():
        if filesystem.exists(spark, filesystem.join(data_dir, name)):
            return name, file_format
    raise FileNotFoundError(f"no table {table.name} in {data_dir}")


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, applying its change log if it has one."""
    return _read_with_changes(spark, data_dir, table, table.schema).select(
        table.columns
    )


def read_raw_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with the schema inferred from its files, for use with `conform_to_schema`."""
    return _read_with_changes(spark, data_dir, table, None)


def _read_with_changes(
    spark: SparkSession, data_dir: str, table: Table, schema: StructType | None
) -> DataFrame:
    name, file_format = _resolve_table_source(spark, data_dir, table)
    path = filesystem.join(data_dir, name)
    df = spark.read.load(path, file_format, schema, **READ_OPTIONS[file_format])
    change_log = ChangeLog.load(spark, path) if name == table.name else None
    return change_log.applied_to(df) if change_log else df


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Stream a table's existing and new files in size-limited micro-batches."""
    name, file_format = _resolve_table_source(spark, data_dir, table)
    path = filesystem.join(data_dir, name)
    if name == table.name and ChangeLog.load(spark, path):
        raise ValueError(
            f"{path} is updated by key, so its files are not a stream of its rows"
        )
    if filesystem.is_file(spark, path):
        # The file source requires a directory or glob, so match a single file with a glob.
        path = filesystem.join(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(table.schema).format(file_format)
    reader = reader.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_SIZE_SETTING, str(2**36))
    )
    return reader.load(path, **READ_OPTIONS[file_format]).select(table.columns)


def conform_to_schema(
    df: DataFrame,
    table: Table,
    defaults: Mapping[str, Any] | None = None,
    flags: Collection[str] = (),
) -> DataFrame:
    """Cast a DataFrame from any source, such as JDBC or a catalog, to a table's declared schema.

    Extra columns are dropped and missing ones are filled with their default, or null. In `flags`
    columns, true and false map to 1 and 0. Values invalid for the target type become null,
    including NaN or fractions in integer columns and booleans in non-flag numeric columns.
    """
    source_types = {name.lower(): source_type for name, source_type in df.dtypes}

    def cast_field(field: StructField) -> Column:
        if field.name not in source_types:
            return F.lit((defaults or {}).get(field.name)).cast(field.dataType)
        value = F.col(field.name)
        if source_types[field.name] == "boolean":
            value = value.cast("string")
        if not isinstance(field.dataType, IntegralType):
            return value.try_cast(field.dataType)
        decimal_value = value.try_cast("decimal(38,18)")
        int_value = F.when(
            decimal_value % 1 == 0, decimal_value.try_cast(field.dataType)
        )
        if field.name not in flags:
            return int_value
        flag_text = F.lower(value.cast("string"))
        return (
            F.when(flag_text == "true", 1)
            .when(flag_text == "false", 0)
            .otherwise(int_value)
        )

    return df.select([cast_field(field).alias(field.name) for field in table.schema])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from any query plan."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few driver-side rows, such as model coefficients."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
