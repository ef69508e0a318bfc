"""Surrogate key generation for new records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.operators.ordered import rows_before, with_running_aggregates


def next_free_id(records: DataFrame, numbered_records: DataFrame) -> int:
    """Return the smallest positive id greater than every existing id."""
    existing_ids = records.select("id").union(numbered_records.select("id"))
    return existing_ids.agg(F.greatest(F.max("id"), F.lit(0))).first()[0] + 1


def number_new_records(
    incoming: DataFrame, existing: DataFrame, first_id: int
) -> DataFrame:
    """Return the `incoming` records whose `message_id` is not in `existing`, with new ids.

    Ids are consecutive from `first_id` in `message_id` order. They do not depend on partitioning,
    so they are deterministic across task retries.
    """
    new_records = incoming.join(existing, "message_id", "left_anti")
    return (
        with_running_aggregates(new_records, [], ["message_id"], earlier=rows_before())
        .withColumn("id", F.col("earlier") + first_id)
        .select(incoming.columns)
    )
