"""Connected components by randomised graph contraction.

Each level merges every node into the lowest-ranked node it is known to be connected to, which
removes a constant fraction of the nodes on average. The number of levels is therefore logarithmic
even for long chains (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Each task also runs union-find on its own edges, merging beyond direct neighbours, which eliminates
most of the levels.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.operators.joins import skew_join
from tierwatch.sources.scratch import discard, stage, stage_counted

Batches = Iterator[pa.RecordBatch]


def connected_components(edges: DataFrame, edges_at_once: int = 1_000_000) -> DataFrame:
    """Return one `(node, component)` row for each node of the undirected edges `(a, b)`.

    Each component is labelled with one of its nodes. Self-loops are ignored, so a node with no
    other edge is omitted. A task holds about `edges_at_once` edges in memory.
    """
    edges, edge_count = stage_counted(_drop_self_loops(edges))
    labels = edges.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    levels: list[DataFrame] = []
    while edge_count:
        # Coalesce into full partitions: more edges per task means fewer levels.
        coalesced = edges.coalesce(ceil(edge_count / edges_at_once))
        parents = stage(_choose_parents(coalesced, len(levels), edges_at_once))
        levels.append(parents)
        if edge_count <= edges_at_once:
            break
        previous_edges = edges
        contracted = _replace_with_parents(
            _replace_with_parents(edges, "a", parents), "b", parents
        )
        edges, edge_count = stage_counted(_drop_self_loops(contracted).distinct())
        discard(previous_edges)
    if levels:
        labels = levels.pop()
    for parents in reversed(levels):
        previous_labels = labels
        labels = stage(_replace_with_parents(parents, "component", labels))
        discard(previous_labels, parents)
    return labels


def label_set_components(memberships: DataFrame) -> DataFrame:
    """Label each set in `(set_id, element)` rows with a `component`, connecting sets that overlap."""
    # Link all sets containing an element to one hub set, which needs only one edge per row.
    hubs = memberships.groupBy("element").agg(F.min("set_id").alias("hub"))
    edges = (
        skew_join(memberships, hubs, "element").select("set_id", "hub").toDF("a", "b")
    )
    labels = connected_components(edges).toDF("set_id", "component")
    sets = memberships.select("set_id").distinct().join(labels, "set_id", "left")
    return sets.withColumn("component", F.coalesce("component", "set_id"))


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    normalised = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalised.filter(F.col("a") != F.col("b"))


def _replace_with_parents(
    rows: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    joined = skew_join(rows, parents.toDF(column, "_parent"), column, "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).drop("_parent")


def _choose_parents(edges: DataFrame, level: int, edges_at_once: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"{endpoint}_rank": F.xxhash64(F.lit(level), endpoint) for endpoint in "ab"}
    )
    roots = ranked.mapInArrow(
        _make_root_finder(edges_at_once),
        f"node {node_type}, root {node_type}, root_rank long",
    )
    return roots.groupBy("node").agg(
        F.min(F.struct("root_rank", "root")).root.alias("component")
    )


def _make_root_finder(edges_at_once: int) -> Callable[[Batches], Batches]:
    """Build the per-partition union-find as a closure, so executors do not need this package."""

    def union_find(edges: pa.Table) -> list[pa.RecordBatch]:
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        rank = np.empty(len(endpoints.dictionary), dtype=np.int64)
        rank[codes] = np.concatenate([edges["a_rank"], edges["b_rank"]])
        rank_order = np.argsort(rank)
        a, b = np.split(np.argsort(rank_order)[codes], 2)
        root = np.arange(len(rank))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(rank_order)
        columns = {
            "node": nodes,
            "root": nodes.take(root),
            "root_rank": rank[rank_order][root],
        }
        return pa.table(columns).to_batches(max_chunksize=65_536)

    def find_roots(batches: Batches) -> Batches:
        buffer, buffered_count = [], 0
        for batch in batches:
            for offset in range(0, batch.num_rows, edges_at_once):
                buffer.append(batch.slice(offset, edges_at_once))
                buffered_count += buffer[-1].num_rows
                if buffered_count >= edges_at_once:
                    yield from union_find(pa.Table.from_batches(buffer))
                    buffer, buffered_count = [], 0
        if buffer:
            yield from union_find(pa.Table.from_batches(buffer))

    return find_roots
