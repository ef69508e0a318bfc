"""Connected components of similar items, computed within buckets without materialising all pairs.

Each task compares the members of a bucket, skips pairs it has already connected, and emits at most
one edge per member. Hot buckets are handled in two passes:

1. Each is hash-partitioned into slices, with a few members replicated to every slice. This connects
   a large cluster of near-duplicates with linear work. Such a cluster fills many buckets that would
   all find the same component, so this pass processes each item in only a few of its hot buckets.
2. In every hot bucket, members outside the largest component are compared with all others, one
   pair of slices (a tile) at a time. Pairs within the largest component are skipped, and no link
   is missed.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.arrays import Batches, group_sums, mix64, run_bounds
from tierwatch.operators.components import connected_components
from tierwatch.operators.joins import skew_join
from tierwatch.operators.ordered import top_per_group
from tierwatch.sources.scratch import discard, stage, stage_counted

# Takes a batch of members and returns a function that checks which row index pairs are linked.
LinkPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

SLICE_ROWS = 2048
_BYTES_PER_ROW = 4096
_HOT_BUCKET_MIN_SLICES = 0.25
_INITIAL_HOT_BUCKETS = 4
_REPLICATED_MEMBERS = 8
_PAIRS_PER_BATCH = 2**16


def signature_pools(
    items: DataFrame,
    entries: DataFrame,
    test: LinkPredicate,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Link `items (id, signature)` that share a bucket in `entries (bucket, id)` and pass `test`.

    Most buckets are singletons, so signatures are joined only to entries in shared buckets.
    Returns `id` and `component` for every linked item.
    """
    # Range partitioning on (bucket, id) co-locates each bucket but splits huge ones across tasks.
    ordered = entries.repartitionByRange("bucket", "id").sortWithinPartitions("bucket")
    shared_entries = ordered.mapInArrow(
        _deduplicate_buckets, "bucket long, id long"
    ).distinct()
    members = shared_entries.join(items.select("id", "signature"), "id")
    return find_linked_components(members, test, F.length("signature"), slice_rows)


def find_linked_components(
    members: DataFrame,
    test: LinkPredicate,
    size_bytes: Column,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Find the connected components of `members (bucket, id, ...)` from links within buckets.

    Returns `id` and `component` for every linked member. A slice holds about `slice_rows` members,
    or fewer if `size_bytes` is large. The slice size does not affect the result.
    """
    load = F.greatest(F.lit(1), size_bytes / _BYTES_PER_ROW) / slice_rows
    members = stage(members.withColumns({"label": F.col("id"), "load": load}))
    hot_buckets, n_hot_buckets = stage_counted(
        members.groupBy("bucket")
        .agg(F.count("*").alias("rows"), F.sum("load").alias("slices"))
        .filter(
            (F.col("slices") > _HOT_BUCKET_MIN_SLICES)
            & (F.col("rows") > _REPLICATED_MEMBERS)
        )
        .withColumn("slices", F.ceil("slices"))
    )
    first_pass = skew_join(members, hot_buckets, "bucket", "left").fillna(
        1, ["rows", "slices"]
    )
    if n_hot_buckets:
        hot_members = first_pass.filter("rows > 1")
        bucket_order = [F.xxhash64("bucket")]
        selected = top_per_group(
            hot_members, ["id"], bucket_order, _INITIAL_HOT_BUCKETS, "rank"
        )
        first_pass = first_pass.filter("rows = 1").union(selected.drop("rank"))
    labels = connected_components(_find_edges(_slice_with_replicas(first_pass), test))
    if n_hot_buckets:
        second_pass = skew_join(members, hot_buckets, "bucket", "left_semi")
        second_pass = second_pass.join(labels.toDF("id", "component"), "id", "left")
        second_pass = stage(
            second_pass.withColumn("label", F.coalesce("component", "id"))
        )
        labels = connected_components(
            _find_edges(_build_residual_tiles(second_pass), test).union(labels)
        )
        discard(second_pass)
    discard(members, hot_buckets)
    return labels.toDF("id", "component")


def select_survivors(items: DataFrame, labels: DataFrame) -> DataFrame:
    """Select the occurrence to keep for each duplicate in `items (id, first, occurrences)`.

    Returns `id` and `survivor`: the minimum `first` of the item's component in `labels`, or the
    item's own `first` if it has no component.
    """
    survivors = (
        items.join(labels, "id")
        .groupBy("component")
        .agg(F.min("first").alias("survivor"))
    )
    near_duplicates = skew_join(labels, survivors, "component").select("id", "survivor")
    exact_duplicates = items.filter("occurrences > 1").join(labels, "id", "left_anti")
    return near_duplicates.union(exact_duplicates.select("id", "first"))


def _deduplicate_buckets(batches: Batches) -> Batches:
    """Drop singleton buckets and re-key the rest by a hash of their members so duplicates merge.

    The first and last buckets of a batch may span other batches, so they are left unchanged.
    """
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        ids = batch["id"].to_numpy()
        bounds = run_bounds(buckets)
        sizes = np.diff(bounds)
        bucket_keys = group_sums(mix64(ids), bounds).view(np.int64)
        keep_mask = sizes > 1
        bucket_keys[[0, -1]], keep_mask[[0, -1]] = buckets[[0, -1]], True
        output_keys = np.repeat(bucket_keys[keep_mask], sizes[keep_mask])
        yield pa.record_batch(
            {"bucket": output_keys, "id": ids[np.repeat(keep_mask, sizes)]}
        )


def _assign_slice(slice_count_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "id"), F.col(slice_count_col))


def _slice_with_replicas(members: DataFrame) -> DataFrame:
    is_replicated = (
        F.pmod(F.xxhash64("id", "bucket"), F.col("rows")) < _REPLICATED_MEMBERS
    )
    all_slices = F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)
    slices = F.when(is_replicated, all_slices).otherwise(
        F.array(_assign_slice("slices"))
    )
    exploded = members.withColumn("slice", F.explode(slices))
    return exploded.withColumns(
        {"tile": F.xxhash64("bucket", "slice"), "side": F.col("id")}
    )


def _build_residual_tiles(members: DataFrame) -> DataFrame:
    """Pair each slice of members outside their bucket's largest component with all its slices."""
    component_loads = members.groupBy("bucket", "label").agg(
        F.sum("load").alias("load")
    )
    largest = F.max(F.struct("load", "label"))
    layouts = stage(
        component_loads.groupBy("bucket")
        .agg(
            F.count("*").alias("groups"),
            largest["label"].alias("largest"),
            F.ceil(largest["load"]).alias("inner"),
            F.greatest(F.lit(1), F.ceil(F.sum("load") - largest["load"])).alias(
                "outer"
            ),
        )
        .filter(F.col("groups") > 1)
    )
    in_largest = F.col("label") == F.col("largest")
    n_outer = F.col("outer")
    slice_id = F.when(in_largest, n_outer + _assign_slice("inner")).otherwise(
        _assign_slice("outer")
    )
    n_paired_slices = F.when(in_largest, n_outer).otherwise(n_outer + F.col("inner"))
    exploded = (
        skew_join(members, layouts, "bucket")
        .withColumn("own", slice_id)
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), n_paired_slices - 1))
        )
    )
    tile = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), F.col("id")).otherwise(F.col("own"))
    return exploded.withColumns({"tile": tile, "side": side})


def _find_edges(tiled: DataFrame, test: LinkPredicate) -> DataFrame:
    """Return edges between labels with the same connectivity as the links between tile sides."""
    ordered = tiled.repartition("tile").sortWithinPartitions("tile")
    return ordered.mapInArrow(partial(_find_tile_edges, test), "a long, b long")


def _find_tile_edges(test: LinkPredicate, batches: Batches) -> Batches:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = run_bounds(rows["tile"].to_numpy())[-2]
        if last_tile_start:
            yield _spanning_edges(rows[:last_tile_start], test)
        pending = [rows[last_tile_start:]]
    for rows in pending:
        yield _spanning_edges(rows, test)


def _spanning_edges(rows: pa.RecordBatch, test: LinkPredicate) -> pa.RecordBatch:
    """Compare rows within each tile at increasing offsets, skipping already connected pairs."""
    bounds = run_bounds(rows["tile"].to_numpy())
    side = rows["side"].to_numpy()
    tile_end = np.repeat(bounds[1:], np.diff(bounds))
    labels, node = np.unique(rows["label"].to_numpy(), return_inverse=True)
    root = np.arange(len(labels))
    are_linked = test(rows)
    active, offset = np.arange(len(rows)), 1
    while len(active := active[active + offset < tile_end[active]]):
        offsets = np.arange(
            offset, offset + min(offset, max(1, _PAIRS_PER_BATCH // len(active)))
        )
        left = np.repeat(active, len(offsets))
        right = np.add.outer(active, offsets).ravel()
        in_tile = right < tile_end[left]
        left = left[in_tile]
        right = right[in_tile]
        component = root[node]
        should_compare = (component[left] != component[right]) & (
            side[left] != side[right]
        )
        left = left[should_compare]
        right = right[should_compare]
        linked = are_linked(left, right)
        root = _union_components(root, node[left[linked]], node[right[linked]])
        offset += len(offsets)
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return pa.record_batch({"a": labels[non_roots], "b": labels[root[non_roots]]})


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
