"""Data skew detection: find hot keys that would overload a task."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.session import SHUFFLE_PARTITIONS

_log = logging.getLogger(__name__)

# Splits are hash-partitioned, so use several small ones per task to even out random imbalance.
_SPLITS_PER_TASK = 4

_MIN_SLOTS, _MAX_SLOTS = 2**12, 2**18
_BUCKETS_PER_SPLIT = 4
_HOT_BUCKET_FACTOR = 8


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark estimates a frame to be within `spark.sql.autoBroadcastJoinThreshold`.

    Spark would hand such a frame whole to every task, so none of its keys can overload one. A frame
    of unknown size is not small, and with the threshold at -1 nothing is.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(estimated_bytes) <= sql_conf.autoBroadcastJoinThreshold()


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def target_split_count(df: DataFrame) -> int:
    """Return the number of splits needed to balance load across shuffle partitions."""
    return shuffle_partition_count(df) * _SPLITS_PER_TASK


@dataclass(frozen=True)
class HotKeys:
    """Heavily skewed hash buckets and the number of splits for each."""

    slot: Column
    pieces_by_slot: dict[int, int]

    def is_hot(self) -> Column:
        return self.slot.isin(list(self.pieces_by_slot))

    def pieces(self) -> Column:
        """Return the number of splits for a row's key, or 1 if the key is not hot."""
        splits_by_bucket = F.create_map(
            *(F.lit(n) for entry in self.pieces_by_slot.items() for n in entry)
        )
        return F.coalesce(F.try_element_at(splits_by_bucket, self.slot), F.lit(1))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], key_counts: DataFrame | None = None
) -> HotKeys | None:
    """Detect hot keys, or return None if `df` is broadcastable or not skewed.

    Counting rows per hash bucket instead of per key bounds the shuffle and result sizes. A regular
    key that collides with a hot key is also treated as hot, which is harmless.

    If row counts per key are known, pass the keys and their `count` as `key_counts` to skip a scan.
    """
    if is_broadcastable(df):
        return None
    num_splits = target_split_count(df)
    num_buckets = min(max(num_splits * _BUCKETS_PER_SPLIT, _MIN_SLOTS), _MAX_SLOTS)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
    by_bucket = (
        df.groupBy(bucket).count()
        if key_counts is None
        else key_counts.groupBy(bucket).sum("count")
    )
    counts = dict(by_bucket.collect())
    total = sum(counts.values())
    threshold = max(total / num_splits, _HOT_BUCKET_FACTOR * ceil(total / num_buckets))
    splits_by_bucket = {
        bucket_id: ceil(count * num_splits / total)
        for bucket_id, count in counts.items()
        if count > threshold
    }
    if not splits_by_bucket:
        return None
    _log.info(
        "splitting hot values of %s; the largest has %d rows",
        keys,
        max(counts.values()),
    )
    return HotKeys(bucket, splits_by_bucket)
