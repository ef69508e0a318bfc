"""Prefilter the many items that have no bucket collisions, without shuffling their rows."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.arrays import Batches, mix64, run_bounds
from tierwatch.sources.scratch import stage

_ENTRIES_PER_SHARD = 2**19
_BITS_PER_ITEM = 4
_PAGE_BITS, _MOST_PAGES = 2**19, 2**10


def block_buckets(items: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and id for each 32-bit signature block in `items (id, signature)`."""
    signatures = b"".join(items["signature"].to_numpy(False))
    blocks = np.frombuffer(signatures, np.uint32).reshape(len(items), -1)
    buckets = blocks + (np.arange(blocks.shape[1]) << 32)
    return buckets.ravel(), np.repeat(items["id"].to_numpy(), blocks.shape[1])


def split_singletons(items: DataFrame, num_blocks: int) -> tuple[DataFrame, DataFrame]:
    """Split `items (id, signature, ...)` into singletons (no shared block) and match candidates.

    Rows are looked up by id in a bitmap of at most 64 MB, so ids must be hashes. False positives
    put some singletons among the candidates, but there are no false negatives. Both outputs read
    `items`, so stage it first.
    """
    num_items = items.count()
    shards = num_items * num_blocks // _ENTRIES_PER_SHARD + 1
    num_pages = min(num_items * _BITS_PER_ITEM // _PAGE_BITS + 1, _MOST_PAGES)
    page = F.pmod(F.shiftright("id", 32), F.lit(num_pages))
    bit = F.pmod("id", F.lit(_PAGE_BITS))
    bitmap_df = stage(
        items.select("id", "signature")
        .mapInArrow(partial(_pack_shard_entries, shards), "shard long, entries binary")
        .groupBy("shard")
        .applyInArrow(_find_colliding_ids, "id long")
        .select(page.alias("page"), bit.alias("bit"))
        .groupBy("page")
        .applyInArrow(_build_bitmap_page, "page long, words array<long>")
    )
    joined_df = items.withColumn("page", page).join(
        F.broadcast(bitmap_df), "page", "left"
    )
    is_singleton = (
        F.coalesce(F.getbit(F.col("words")[F.shiftright(bit, 6)], bit % 64), F.lit(0))
        == 0
    )
    return joined_df.filter(is_singleton).select(items.columns), joined_df.filter(
        ~is_singleton
    ).select(items.columns)


def _pack_shard_entries(shards: int, batches: Batches) -> Batches:
    """Pack each batch into one row per shard, with one entry per distinct bucket.

    Entries that already collide within the batch are also sent together to an arbitrary shard, so
    hot buckets do not cause skew.
    """
    for batch in batches:
        buckets, ids = block_buckets(batch)
        order = np.argsort(buckets := mix64(buckets))
        entries = np.stack([buckets[order], ids[order].view(np.uint64)], axis=1)
        bucket_bounds = run_bounds(entries[:, 0])
        first_entries, sizes = entries.take(bucket_bounds[:-1], axis=0), np.diff(
            bucket_bounds
        )
        bucket_shards = (first_entries[:, 0] >> 32) * shards >> 32
        shard_bounds = run_bounds(bucket_shards)
        chunks = [
            first_entries[start:end] for start, end in pairwise(shard_bounds.tolist())
        ]
        chunks.append(entries[np.repeat(sizes > 1, sizes)])
        shard_ids = [
            *bucket_shards[shard_bounds[:-1]].tolist(),
            int(ids.sum()) % shards,
        ]
        yield pa.record_batch(
            {"shard": shard_ids, "entries": [chunk.tobytes() for chunk in chunks]}
        )


def _find_colliding_ids(shard: pa.Table) -> pa.Table:
    entries = np.frombuffer(b"".join(shard["entries"].to_pylist()), np.int64)
    order = np.argsort(entries[::2])
    sizes = np.diff(run_bounds(entries[::2][order]))
    return pa.table(
        {"id": np.unique(entries[1::2][order[np.repeat(sizes > 1, sizes)]])}
    )


def _build_bitmap_page(page: pa.Table) -> pa.Table:
    bits = np.zeros(_PAGE_BITS, bool)
    bits[page["bit"].to_numpy()] = True
    words = np.packbits(bits, bitorder="little").view("<i8")
    return pa.table({"page": page["page"][:1], "words": [words]})
