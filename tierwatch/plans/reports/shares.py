"""The grand total used to calculate spend shares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.plans.scoring.scores import SPEND_OF_ALL_RECORDS


def with_grand_total(
    df: DataFrame, records: DataFrame, scored: DataFrame | None = None
) -> DataFrame:
    """Add `grand_total`, the total spend of all records, including those of unknown suppliers.

    Spend shares can therefore sum to less than 100%. `records` is scanned only if the total is not
    available in the column metadata of `scored`.
    """
    metadata = {} if scored is None else scored.schema["total_spend"].metadata
    if SPEND_OF_ALL_RECORDS in metadata:
        total = metadata[SPEND_OF_ALL_RECORDS]
    else:
        total = records.agg(F.sum("annual_spend_usd")).first()[0]
    return df.withColumn("grand_total", F.lit(total).cast("decimal(38,2)"))
