"""Diffuse node values to a fixed point over a bipartite graph of nodes and groups.

Nodes and groups are each hash-partitioned into blocks. The channels between a node block and a
group block are precomputed, so each step shuffles plain numeric arrays without keys. All of a
node's links to a block share one channel. A large group instead has one channel per node block, so
neither a large group nor a high-degree node overloads its block.
"""

from collections.abc import Callable
from itertools import count
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.rows import named
from tierwatch.operators.joins import SaltedFacts, skew_join
from tierwatch.sources.scratch import discard, stage, stage_with_metrics

_LINKS_PER_BLOCK = 2**20
_LARGE_GROUP_MEMBERS_PER_BLOCK = 4
_STEPS_PER_STAGE = 5

# Double precision limits the smallest error; a larger error would save time only on small graphs.
_FINEST_ERROR, _COARSEST_ERROR = 1e-13, 5e-11

_BLOCK_SCHEMA = (
    "block int, ids binary, values binary, degrees binary, "
    "peers binary, peer_starts binary, end_vertices binary, end_channels binary"
)
_MESSAGE_SCHEMA = "block int, sender int, sums binary"


def diffuse(
    nodes: DataFrame,
    memberships: DataFrame,
    own_share: float = 0.5,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Add a `diffused` column x to `(node, value)` rows that solves, to within `tolerance`,

        x = own_share * value + (1 - own_share) * mean over its groups of the group's mean x.

    `memberships` holds distinct `(node, group)` rows; a node in no group keeps its value. If P is
    the operator that takes both means, x is a function of P applied to the values, and P's
    eigenvalues lie in [0, 1]. A Chebyshev polynomial approximates that function in well under half
    the steps of fixed-point iteration, and the number of steps is known in advance. Values are
    aggregated per group, which avoids a pairwise join of a large group's members.
    """
    if not 0.25 <= own_share <= 1:
        raise ValueError("own_share must lie between 0.25 and 1")
    nodes, bounds = stage_with_metrics(
        nodes.withColumn("_node", F.monotonically_increasing_id()),
        low=F.min("value"),
        high=F.max("value"),
    )
    groups = memberships.groupBy("group").count()
    groups = stage(groups.withColumn("_group", F.monotonically_increasing_id()))
    links = skew_join(memberships, nodes.select("node", "_node"), "node").drop("node")
    links = SaltedFacts(links, "group", groups).join(groups)
    links, metrics = stage_with_metrics(
        links.select("_node", "_group", "count"), rows=F.count("*")
    )
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    block_count = max(parallelism, ceil(metrics["rows"] / _LINKS_PER_BLOCK))
    node_blocks, group_blocks = _build_bipartite_blocks(nodes, links, block_count)
    discard(groups, links)

    # Each node's error is bounded by the polynomial's error times this norm of the values.
    norm = sqrt(node_blocks.agg(F.sum("squares")).first()[0] or 1)
    constant_term, *higher_terms = _polynomial_coefficients(own_share, tolerance / norm)
    means = node_blocks.select("block", *named(sender=F.lit(0), sums=F.lit(b"")))
    for step, term in enumerate(reversed(higher_terms), start=1):
        estimates = _delivered(
            means, node_blocks, _make_averaging_step(term), _MESSAGE_SCHEMA
        )
        means = _delivered(
            estimates, group_blocks, _make_averaging_step(0), _MESSAGE_SCHEMA
        )
        # Steps within one query reuse the block shuffles; periodic staging truncates the lineage.
        if step % _STEPS_PER_STAGE == 0:
            means = stage(means)
    last_step = _make_averaging_step(constant_term, is_last=True)
    diffused = stage(
        _delivered(means, node_blocks, last_step, "_node long, diffused double")
    )
    discard(node_blocks, group_blocks)
    solution = F.coalesce("diffused", "value")
    clamped = F.least(F.greatest(solution, F.lit(bounds["low"])), F.lit(bounds["high"]))
    return (
        nodes.join(diffused, "_node", "left")
        .withColumn("diffused", clamped)
        .drop("_node")
    )


def _build_bipartite_blocks(
    nodes: DataFrame, links: DataFrame, block_count: int
) -> tuple[DataFrame, DataFrame]:
    """Build the node and group blocks. An endpoint maps a vertex to a channel to a `peer` block."""

    def get_block_id(vertex_col: str) -> Column:
        return F.pmod(F.xxhash64(vertex_col), F.lit(block_count)).cast("int")

    def select_endpoints(rows: DataFrame, vertex_col: str, peer_col: str) -> DataFrame:
        channel = F.when(is_large, -1 - F.col("_group")).otherwise(F.col("_node"))
        return rows.select(
            *named(
                vertex=F.col(vertex_col), peer=get_block_id(peer_col), channel=channel
            )
        )

    def count_occurrences(rows: DataFrame) -> DataFrame:
        return rows.groupBy(rows.columns).count()

    def pack_blocks(rows: DataFrame) -> DataFrame:
        by_block = rows.withColumn("block", get_block_id("vertex")).groupBy("block")
        return stage(
            by_block.applyInArrow(
                _make_block_packer(), f"{_BLOCK_SCHEMA}, squares double"
            )
        )

    is_large = F.col("count") > _LARGE_GROUP_MEMBERS_PER_BLOCK * block_count
    values = nodes.select(F.col("_node").alias("vertex"), F.col("value").cast("double"))
    node_rows = count_occurrences(
        select_endpoints(links, "_node", "_group")
    ).unionByName(values, allowMissingColumns=True)
    small_group_rows = select_endpoints(
        links.filter(~is_large), "_group", "_node"
    ).withColumn("count", F.lit(1))
    group_rows = count_occurrences(
        select_endpoints(links.filter(is_large), "_group", "_node")
    ).union(small_group_rows)
    return pack_blocks(node_rows), pack_blocks(
        group_rows.withColumn("value", F.lit(0.0))
    )


def _delivered(
    messages: DataFrame, blocks: DataFrame, step: Callable, schema: str
) -> DataFrame:
    names = [field.split()[0] for field in _BLOCK_SCHEMA.split(",")]
    blocks = blocks.select(
        F.col("block").alias("own"), *(F.col(n).alias(n) for n in names[1:])
    )
    return (
        blocks.groupBy("own")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(step, schema)
    )


def _make_block_packer() -> Callable[[pa.Table], pa.Table]:
    """Build a function that packs a block's endpoints into one row.

    It is a closure so that executors do not need this package installed.
    """

    def pack(rows: pa.Table) -> pa.Table:
        endpoints = rows.filter(rows["peer"].is_valid())
        value_rows = rows.filter(rows["peer"].is_null())
        endpoints = endpoints.sort_by(
            [(name, "ascending") for name in ("peer", "channel", "vertex")]
        )
        ids = np.unique(rows["vertex"].to_numpy(), return_counts=True)[0]
        values = np.zeros(len(ids))
        values[np.searchsorted(ids, value_rows["vertex"].to_numpy())] = value_rows[
            "value"
        ].to_numpy()
        vertices = np.searchsorted(ids, endpoints["vertex"].to_numpy())
        degrees = np.bincount(vertices, endpoints["count"].to_numpy(), len(ids)).astype(
            np.float64
        )
        peer = endpoints["peer"].to_numpy()
        channel = endpoints["channel"].to_numpy()
        starts_channel = np.ones(len(endpoints), bool)
        starts_channel[1:] = (peer[1:] != peer[:-1]) | (channel[1:] != channel[:-1])
        peers, peer_starts = np.unique(peer[starts_channel], return_index=True)
        arrays = {
            "ids": ids if len(value_rows) else ids[:0],
            "values": values,
            "degrees": degrees,
            "peers": peers,
            "peer_starts": peer_starts,
            "end_vertices": vertices.astype(np.int32),
            "end_channels": np.packbits(starts_channel),
        }
        packed = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table(
            {"block": rows["block"][:1], **packed, "squares": [degrees @ values**2]}
        )

    return pack


def _make_averaging_step(
    term: float, is_last: bool = False
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a step that computes each vertex's mean incoming value plus `term` times its own value.

    The step emits messages to peer blocks, or the per-node results if `is_last` is set.
    """

    def average(block: pa.Table, messages: pa.Table) -> pa.Table:
        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(block[name][0].as_py(), dtype)

        vertices = read_array("end_vertices", np.int32)
        degrees = read_array("degrees", np.float64)
        starts_channel = np.unpackbits(
            read_array("end_channels", np.uint8), count=len(vertices)
        )
        channels = np.cumsum(starts_channel, dtype=np.int64) - 1
        result = term * read_array("values", np.float64)
        if received := b"".join(messages.sort_by("sender")["sums"].to_pylist()):
            totals = np.bincount(
                vertices, np.frombuffer(received)[channels], len(degrees)
            )
            result += totals / np.maximum(degrees, 1)
        if is_last:
            has_links = degrees > 0
            return pa.table(
                {
                    "_node": read_array("ids", np.int64)[has_links],
                    "diffused": result[has_links],
                }
            )
        peers = read_array("peers", np.int32)
        sums = np.split(
            np.bincount(channels, result[vertices]), read_array("peer_starts", np.int64)
        )
        sums = pa.array([peer_sums.tobytes() for peer_sums in sums[1:]], pa.binary())
        sender = np.full_like(peers, block["own"][0].as_py())
        return pa.table({"block": peers, "sender": sender, "sums": sums})

    return average


def _polynomial_coefficients(own_share: float, max_error: float) -> list[float]:
    """Return the coefficients, constant first, of the lowest-degree fit within the error limit."""

    def response(eigenvalue: np.ndarray) -> np.ndarray:
        return own_share / (1 - (1 - own_share) * eigenvalue)

    grid = np.linspace(0, 1, 1001)
    fits = (
        Chebyshev.interpolate(response, degree, domain=[0, 1]) for degree in count()
    )
    error_limit = np.clip(max_error, _FINEST_ERROR, _COARSEST_ERROR)
    fit = next(
        fit for fit in fits if np.abs(fit(grid) - response(grid)).max() <= error_limit
    )
    return fit.convert(kind=Polynomial).coef.tolist()
