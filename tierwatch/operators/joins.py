"""Skew-aware equi-joins that distribute hot keys across tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
That excludes the common case here: rows joined back to their own aggregate. These joins salt the
hot keys instead. None forces a broadcast of either input; Spark chooses one when a side is small.
"""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_broadcastable,
    target_split_count,
    shuffle_partition_count,
)
from tierwatch.sources.scratch import stage, stage_counted

_BITMAP_WORDS = 2**19


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


class SaltedFacts:
    """The large side of a join, with its hot keys detected once and cached across joins."""

    def __init__(
        self,
        facts: DataFrame,
        on: str | Sequence[str],
        key_counts: DataFrame | None = None,
    ) -> None:
        self._facts = facts
        self._keys = _as_list(on)
        self._counted = key_counts

    def join(
        self,
        dimension: DataFrame,
        how: str = "inner",
        where: Column | None = None,
        nulls_match: bool = False,
    ) -> DataFrame:
        """Join the facts to `dimension`, salting hot keys. See `skew_join`."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join cannot be spread: it would repeat unmatched rows"
            )
        facts, keys = self._facts, self._keys
        if not is_broadcastable(dimension) and self._hot_keys:
            # Align the key types, since equal values of different types hash differently.
            dimension = dimension.withColumns(
                {key: F.col(key).cast(facts.schema[key].dataType) for key in keys}
            )
            salt_count = self._hot_keys.pieces()
            # Salting by input partition is stable across task retries and splits up duplicate rows.
            facts = facts.withColumn("_salt", F.spark_partition_id() % salt_count)
            dimension = dimension.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
            )
            keys = [*keys, "_salt"]
        key_aliases = {key: f"_dimension_{key}" for key in keys}
        predicates = [
            (
                F.col(key).eqNullSafe(F.col(alias))
                if nulls_match
                else F.col(key) == F.col(alias)
            )
            for key, alias in key_aliases.items()
        ]
        condition = reduce(and_, predicates if where is None else [*predicates, where])
        joined = facts.join(dimension.withColumnsRenamed(key_aliases), condition, how)
        return joined.drop("_salt", *key_aliases.values())

    @cached_property
    def _hot_keys(self) -> HotKeys | None:
        return find_hot_keys(self._facts, self._keys, self._counted)


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join possibly skewed `facts` to a `dimension` that has one or a few rows per key.

    If either side is small, this is a plain join. Otherwise one counting pass finds the hot keys of
    `facts`; their rows are salted and only their `dimension` rows are replicated.
    `how` is inner, left, left_semi or left_anti, and `where` is an additional join predicate.
    """
    return SaltedFacts(facts, on).join(dimension, how, where, nulls_match)


def bitmap_left_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run a left `skew_join` that avoids shuffling most unmatched rows.

    A fixed-size bitmap of the `dimension` keys (a single-hash Bloom filter) identifies the rows
    that may match. This helps when few rows match. `facts` is read more than once.
    """
    keys, dimension = _as_list(on), stage(dimension)
    if is_broadcastable(dimension):
        return skew_join(facts, dimension, keys, "left")
    key_hash = F.xxhash64(
        *(F.col(key).cast(facts.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = stage(dimension.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits")))
    probed = facts.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    joined = skew_join(
        probed.filter(may_match).drop(*bitmap.columns), dimension, keys, "left"
    )
    unmatched = probed.filter(~may_match).drop(*bitmap.columns)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def tiled_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], tile_rows: int = 1024
) -> DataFrame:
    """Run a many-to-many inner join in which either or both sides may be skewed.

    Each hot key's matches are split into a grid of tiles, targeting `tile_rows` rows per side, and
    each tile is joined independently. Small inputs are checked too, since their output can be
    large. Both inputs are read more than once, so stage expensive ones first.
    """
    keys = _as_list(on)
    max_splits = target_split_count(left)

    def count_splits(on_side: Column) -> Column:
        return F.least(F.ceil(F.count_if(on_side) / tile_rows), F.lit(max_splits))

    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    grids = (
        tagged_keys.groupBy(keys)
        .agg(
            count_splits(F.col("_left")).alias("_rows"),
            count_splits(~F.col("_left")).alias("_columns"),
        )
        .filter(F.greatest("_rows", "_columns") > 1)
    )
    grids, hot_key_count = stage_counted(grids)
    if not hot_key_count:
        return left.join(right, keys)

    def assign_tiles(side: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        """Hash each row to one position on `hash_axis` and replicate it along `replica_axis`."""
        bucket_count, replica_count = (
            F.coalesce(name, F.lit(1)) for name in (hash_axis, replica_axis)
        )
        return (
            skew_join(side, grids, keys, "left")
            .filter(replica_count > 0)
            .withColumn(hash_axis, F.pmod(F.xxhash64(*side.columns), bucket_count))
            .withColumn(
                replica_axis, F.explode(F.sequence(F.lit(0), replica_count - 1))
            )
            # Set the partition count explicitly, or Spark would coalesce tiles that look small.
            .repartition(shuffle_partition_count(side), *tile_keys)
        )

    tile_keys = [*keys, "_rows", "_columns"]
    # Size estimates ignore the replicated rows, so force a sort-merge join to prevent a broadcast.
    left = assign_tiles(left, "_rows", "_columns")
    right = assign_tiles(right, "_columns", "_rows")
    return left.join(right.hint("merge"), tile_keys).drop("_rows", "_columns")
