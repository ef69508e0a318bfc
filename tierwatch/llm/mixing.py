"""Interleave sources so that every prefix of the output matches the target weights.

Each source is a stream of fixed-size blocks. With weight w, block k (zero-based) is released at
slot floor(k / w) and due before slot ceil((k + 1) / w). Earliest-deadline-first scheduling meets
all deadlines, so no source is ever a full block ahead of or behind its share (Baruah, Cohen,
Plaxton and Varvel, "Proportionate progress", 1996).

Weights are never rounded. The schedule is computed in chunks, each by a single task using only the
weights, and every document then looks up the slot of its block.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import islice
from math import gcd, inf, lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwatch.llm.arrays import Batches
from tierwatch.llm.documents import pack_rows, unpack_rows
from tierwatch.operators.skew import target_split_count, shuffle_partition_count
from tierwatch.sources.scratch import stage, stage_with_metrics
from tierwatch.sources.tables import create_local_df

Weights = Mapping[str | None, float]

# Capped because the weights of all sources are sent to every task.
MAX_SOURCES = 100_000

_SLOTS_PER_CHUNK = 2**16
_WINDOW_COLUMNS = ("number", "block", "release", "deadline", "slot")


def temperature_weights(
    docs: DataFrame, exponent: float = 0.5
) -> dict[str | None, float]:
    """Weight sources by document count raised to `exponent`: 1 is proportional, 0 is uniform."""
    doc_counts = (
        docs.groupBy(F.col("source").cast("string")).count().take(MAX_SOURCES + 1)
    )
    if len(doc_counts) > MAX_SOURCES:
        raise ValueError(f"over {MAX_SOURCES} sources; group them before mixing")
    total = sum(count**exponent for count in sorted(row["count"] for row in doc_counts))
    return {source: count**exponent / total for source, count in doc_counts}


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    length: int | None = None,
    block_size: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Sample `length` documents (default: the input row count), interleaved by source weight.

    Each source is shuffled by `seed` and read in blocks of `block_size` documents. Sources smaller
    than their share are repeated, and larger ones are downsampled. Returns one row per sample: all
    input columns, `target_weight`, `epoch` (times the row was sampled before), `block` (within its
    source), `release`, `deadline`, `slot` and `position` (the read order, 0 to `length` - 1). Input
    columns with those names are overwritten.

    Weights are normalised over the sources that have documents; a source without a positive weight
    is excluded. The key None sets the weight of documents with a null source. Texts pass through
    unchanged, even if null, empty or very long. Duplicate rows and rows with a null id are treated
    like any other. Empty input returns an empty result.
    """
    if block_size < 1 or len(weights) > MAX_SOURCES:
        raise ValueError(
            f"block_size must be positive, and sources at most {MAX_SOURCES}"
        )
    if not all(0 <= weight < inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id")
    source = F.col("source").cast("string").alias("source")
    shard = F.struct(
        source, F.pmod(shuffle_key, F.lit(target_split_count(docs))).alias("number")
    )
    packed_df = pack_rows(docs, shard.alias("shard"), shuffle_key.alias("shuffled"))

    # Rank each source per shard so that no single task has to hold all of a large source.
    shard_counts, metrics = stage_with_metrics(
        packed_df.groupBy("shard").count(), rows=F.sum("count")
    )
    source_window = Window.partitionBy("shard.source").orderBy("shard.number")
    offsets = shard_counts.withColumn(
        "offset", F.sum("count").over(source_window) - F.col("count")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        "shuffled", F.xxhash64("row.text")
    )
    if length is None:
        length = metrics["rows"] or 0
    plans_df = _shard_plans(offsets, weights, length, block_size)
    # Each task hashes only a few shards per source; a sort-merge join would sort the texts again.
    scheduled_df = (
        packed_df.withColumn("place", F.row_number().over(shard_window) - 1)
        .join(plans_df.hint("shuffle_hash"), "shard")
        .withColumn("draw", F.col("first_draw") + F.col("place"))
        .withColumn("block", F.expr(f"draw div {block_size}"))
        .withColumn(
            "window", F.expr(f"get(windows, int(block - first_draw div {block_size}))")
        )
        .withColumn(
            "position", F.col("window.slot") * block_size + F.col("draw") % block_size
        )
        .filter(F.col("position") < length)
    )
    return unpack_rows(
        scheduled_df,
        target_weight=F.col("weight"),
        epoch=F.col("epoch"),
        block=F.col("block"),
        release=F.col("window.release"),
        deadline=F.col("window.deadline"),
        slot=F.col("window.slot"),
        position=F.col("position"),
    )


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to the smallest integers with exactly the same ratios."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = lcm(*(weight.denominator for weight in exact_weights))
    shares = [int(weight * scale) for weight in exact_weights]
    divisor = gcd(*shares)
    return [share // divisor for share in shares]


def earliest_deadline_order(
    shares: Sequence[int], start: int, end: int
) -> Iterator[tuple]:
    """Yield (source, block, release, deadline, slot) for each slot in [`start`, `end`).

    Deadline ties go to the lowest source index. Scheduling begins at the earliest release of any
    block whose window contains `start`. Blocks released before that are due by `start`, so they
    take priority over blocks due later, and only the number still pending matters, not which ones.
    """
    period = sum(shares)

    def get_release(source: int, block: int) -> int:
        return block * period // shares[source]

    def get_deadline(source: int, block: int) -> int:
        return -(-(block + 1) * period // shares[source])

    first_slot = min(
        get_release(source, start * share // period)
        for source, share in enumerate(shares)
    )
    next_block = [first_slot * share // period for share in shares]
    active = [
        (get_deadline(*pair), pair[0])
        for pair in enumerate(next_block)
        if get_release(*pair) < first_slot
    ]
    for _, source in sorted(active)[: first_slot - sum(next_block)]:
        next_block[source] += 1
    waiting = sorted((get_release(*pair), pair[0]) for pair in enumerate(next_block))
    ready = []
    for slot in range(first_slot, end):
        while waiting and waiting[0][0] <= slot:
            release, source = heapq.heappop(waiting)
            heapq.heappush(
                ready, (get_deadline(source, next_block[source]), source, release)
            )
        deadline, source, release = heapq.heappop(ready)
        if slot >= start:
            yield source, next_block[source], release, deadline, slot
        next_block[source] += 1
        heapq.heappush(waiting, (get_release(source, next_block[source]), source))


def _build_schedule(
    spark: SparkSession, shares: Sequence[int], slots: int
) -> DataFrame:
    """Return one row per slot with its source index (`number`), block, release and deadline."""
    # A chunk replays up to one window of the lowest-weight source, so make it at least that long.
    chunk_size = max(
        _SLOTS_PER_CHUNK, min(slots, sum(shares) // min(shares, default=1))
    )
    num_chunks = -(-slots // chunk_size) if shares else 0
    chunks_df = spark.range(num_chunks)
    chunks_df = chunks_df.repartition(
        max(1, min(num_chunks, shuffle_partition_count(chunks_df)))
    )
    schema = ", ".join(f"{name} long" for name in _WINDOW_COLUMNS)
    return chunks_df.mapInArrow(
        partial(_generate_block_windows, shares, chunk_size, slots), schema
    )


def _generate_block_windows(
    shares: Sequence[int], stretch: int, slots: int, batches: Batches
) -> Batches:
    for batch in batches:
        for start in (chunk_id * stretch for chunk_id in batch["id"].to_pylist()):
            schedule = earliest_deadline_order(
                shares, start, min(start + stretch, slots)
            )
            while rows := list(islice(schedule, _SLOTS_PER_CHUNK)):
                yield pa.record_batch(
                    dict(zip(_WINDOW_COLUMNS, zip(*rows), strict=True))
                )


def _shard_plans(
    offsets: DataFrame, weights: Weights, length: int, block_size: int
) -> DataFrame:
    """Return one row per shard and `epoch` with its `weight`, `first_draw` and block `windows`."""
    spark = offsets.sparkSession
    source = F.col("shard.source")
    join_condition = source.eqNullSafe(F.col("wanted"))
    active_sources = [
        {"wanted": name} for name, weight in weights.items() if weight > 0
    ]
    active_shards = offsets.join(
        F.broadcast(create_local_df(spark, active_sources, "wanted string")),
        join_condition,
    )
    doc_counts = active_shards.groupBy("wanted").agg(F.sum("count")).collect()
    doc_counts.sort(key=lambda row: (row.wanted is None, row.wanted))

    shares = (
        to_integer_shares([weights[name] for name, _ in doc_counts])
        if doc_counts
        else []
    )
    period = sum(shares)
    slots = -(-length // block_size)
    source_rows = [
        {
            "wanted": name,
            "number": source_idx,
            "size": size,
            "weight": share / period,
            "most_draws": -(-slots * share // period) * block_size,
        }
        for source_idx, ((name, size), share) in enumerate(
            zip(doc_counts, shares, strict=True)
        )
    ]
    schema = "wanted string, number long, size long, weight double, most_draws long"
    blocks_sql = f"sequence(first_draw div {block_size}, (first_draw + count - 1) div {block_size})"
    block_window = F.struct("slot", "release", "deadline")
    return stage(
        offsets.join(
            F.broadcast(create_local_df(spark, source_rows, schema)), join_condition
        )
        .filter("offset < most_draws")
        .repartition(shuffle_partition_count(offsets), "shard")
        .withColumn(
            "epoch",
            F.explode(F.expr("sequence(0L, (most_draws - 1 - offset) div size)")),
        )
        .withColumn("first_draw", F.expr("epoch * size + offset"))
        .withColumn("block", F.explode(F.expr(blocks_sql)))
        # Both sides expand far beyond their few input rows, so neither is safe to broadcast.
        .join(_build_schedule(spark, shares, slots).hint("merge"), ["number", "block"])
        .groupBy("shard", "weight", "epoch", "first_draw")
        .agg(F.sort_array(F.collect_list(block_window)).alias("windows"))
    )
