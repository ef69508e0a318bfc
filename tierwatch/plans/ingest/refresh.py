"""Full refresh of the model's input tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.rows import explode_rows
from tierwatch.sources.schemas import RECORDS, RISK_SCORES, SUPPLIERS
from tierwatch.sources.tables import create_empty_df
from tierwatch.sources.warehouse import Warehouse


def write_input_tables(
    warehouse: Warehouse, suppliers: DataFrame, records: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite both inputs without cleaning, truncate the scores, and return all three by name.

    Scores are truncated first so that a partial failure never leaves stale scores with new inputs.
    """
    empty_scores = warehouse.replace(
        RISK_SCORES.name, create_empty_df(warehouse.spark, RISK_SCORES.schema)
    )
    inputs = warehouse.replace_all({SUPPLIERS.name: suppliers, RECORDS.name: records})
    return {**inputs, RISK_SCORES.name: empty_scores}


def build_load_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and null count for each column of each table."""
    return reduce(
        DataFrame.union, (_summarise_table(name, df) for name, df in tables.items())
    )


def _summarise_table(table_name: str, df: DataFrame) -> DataFrame:
    non_null_counts = [F.count(column).alias(column) for column in df.columns]
    return df.agg(F.count("*").alias("_rows"), *non_null_counts).select(
        explode_rows(
            {
                "table_name": F.lit(table_name),
                "column_name": F.lit(column),
                "row_count": F.col("_rows"),
                "null_count": F.col("_rows") - F.col(column),
            }
            for column in df.columns
        )
    )
