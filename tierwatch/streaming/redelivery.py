"""Streaming deduplication of redelivered rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def first_arrivals(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by `keys` across all micro-batches.

    Select the required columns first, because this step prevents column pruning.

    Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would be
    shuffled to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {"_row": np.arange(len(batch)), **{k: batch[k] for k in keys}}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
