"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, "PatternHunter", 2002). Documents and benchmark items are joined on their seeds, and
each hit gives a candidate alignment that is then verified word by word.

A size-capped Bloom filter of the benchmark seeds prunes non-matching seeds before the join. It has
no false negatives; a very large benchmark only raises the false positive rate.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.arrays import (
    Batches,
    mix64,
    odd_multipliers,
    run_bounds,
    slice_batches,
)
from tierwatch.llm.documents import (
    KEY_TYPE,
    keyed_rows,
    keyed_texts,
    unpack_rows,
    sanitize_text,
)
from tierwatch.llm.words import plain_words
from tierwatch.operators.joins import skew_join
from tierwatch.sources.scratch import discard, stage, stage_counted

_HITS_TYPE = "array<struct<seed: long, word: long>>"
_OVERLAP_SCHEMA = "item_id long, start long, end long, n_words long, n_substituted long"

# The Bloom filter is capped at 2**23 blocks of 8 bytes (64 MB).
_MIN_CELL_BITS, _MAX_CELL_BITS = 10, 23
_CELLS_PER_SEED = 4
_BITS_PER_SEED = 6


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed masks and the window length, in words, used to verify their hits.

    A window is an overlap if its substitution count is low enough that a seed hit is guaranteed.
    The default masks tolerate 3 substitutions in 16 words. For shorter items they tolerate 2 in
    13-15 words, 1 in 9-12 and none in 6-8.
    """

    masks: tuple[str, ...] = ("111111", "10110111", "11101011")
    window: int = 16

    def __post_init__(self) -> None:
        if not self.masks or any(
            set(mask) - set("01") or "1" not in mask for mask in self.masks
        ):
            raise ValueError("masks must be strings of 1 and 0, each with a 1")
        if self.window < min(map(len, self.masks)):
            raise ValueError("the window must hold at least one mask")

    @cached_property
    def tolerances(self) -> list[int]:
        """Maximum substitutions with a guaranteed hit, by window length; -1 if no mask fits."""
        tolerances, max_substitutions = [], -1
        for length in range(self.window + 1):
            seeds = [
                {shift + pos for pos, bit in enumerate(mask) if bit == "1"}
                for mask in self.masks
                for shift in range(length - len(mask) + 1)
            ]
            while all(
                any(seed.isdisjoint(substitutions) for seed in seeds)
                for substitutions in combinations(range(length), max_substitutions + 1)
            ):
                max_substitutions += 1
            tolerances.append(max_substitutions)
        return tolerances

    def overlaps(self, matches: np.ndarray) -> list[tuple[int, int]]:
        """Return the first and last matching word index of each run of windows within tolerance."""
        window = min(self.window, len(matches))
        kernel = np.ones(window, int)
        is_overlap = np.convolve(~matches, kernel, "valid") <= self.tolerances[window]
        is_covered = np.convolve(is_overlap, kernel) > 0
        match_idx = np.flatnonzero(is_covered & matches)
        bounds = run_bounds(np.cumsum(~is_covered)[match_idx])
        return list(zip(match_idx[bounds[:-1]], match_idx[bounds[1:] - 1], strict=True))


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SeedFamily = SeedFamily()
) -> DataFrame:
    """Report where documents overlap the `(item_id, text)` rows of a benchmark.

    Returns one row per input row: `doc_id`, `contaminated`, and `overlaps`, an array of `item_id`,
    `start` and `end` (zero-based, end-exclusive code point offsets), `n_words` and `n_substituted`.

    Matching ignores case and punctuation and covers the full text, regardless of length. An overlap
    is a run of windows that match an item within the tolerance of `seeds`; words aligned outside
    the document count as substitutions. Items shorter than the window must match as a whole. Items
    shorter than every mask never match, and neither do null or empty texts. Null ids are treated
    as regular ids, duplicate rows get identical results, and other columns are ignored. If the
    benchmark is empty, no document is flagged.
    """
    overlaps_df = _find_overlaps(docs_df, benchmark_df, seeds)
    overlap = F.struct("item_id", "start", "end", "n_words", "n_substituted")
    doc_overlaps_df = overlaps_df.groupBy("key").agg(
        F.sort_array(F.collect_set(overlap)).alias("overlaps")
    )
    return (
        keyed_texts(docs_df)
        .join(doc_overlaps_df, "key", "left")
        .select(
            "key.doc_id",
            F.col("overlaps").isNotNull().alias("contaminated"),
            F.coalesce("overlaps", F.array()).alias("overlaps"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    contaminated_keys_df = _find_overlaps(docs_df, benchmark_df, seeds).select("key")
    return unpack_rows(
        keyed_rows(docs_df).join(contaminated_keys_df, "key", "left_anti")
    )


def _find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SeedFamily
) -> DataFrame:
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    items_df = items_df.withColumn("item", F.xxhash64("item_id", "text"))
    item_hits_df = items_df.mapInArrow(
        partial(_extract_seed_hits, seeds, None),
        f"item_id long, text string, item long, hits {_HITS_TYPE}",
    )
    item_seeds_df, seed_count = stage_counted(
        item_hits_df.select("item", F.inline("hits")).withColumnRenamed(
            "word", "item_word"
        )
    )
    bitmap = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds_df, seed_count)
    )
    candidates_df = stage(
        keyed_texts(docs_df).mapInArrow(
            partial(_extract_seed_hits, seeds, bitmap),
            f"key {KEY_TYPE}, text string, hits {_HITS_TYPE}",
        )
    )
    alignments_df = (
        skew_join(candidates_df.select("key", F.inline("hits")), item_seeds_df, "seed")
        .groupBy("key", "item")
        .agg(F.collect_set(F.col("word") - F.col("item_word")).alias("shifts"))
    )
    pairs_df = skew_join(
        alignments_df, items_df.withColumnRenamed("text", "item_text"), "item"
    )
    pairs_df = pairs_df.join(candidates_df.select("key", "text"), "key")
    overlaps_df = stage(
        pairs_df.mapInArrow(
            partial(_verify_overlaps, seeds), f"key {KEY_TYPE}, {_OVERLAP_SCHEMA}"
        )
    )
    discard(item_seeds_df, candidates_df)
    bitmap.unpersist()
    return overlaps_df


def _build_bloom_filter(item_seeds_df: DataFrame, seed_count: int) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's high bits pick the block, low bits the bits to set."""
    required_bits = (seed_count * _CELLS_PER_SEED).bit_length()
    index_bits = min(max(required_bits, _MIN_CELL_BITS), _MAX_CELL_BITS)
    bit_exprs = [
        f"shiftleft(1L, int(shiftright(seed, {6 * n}) & 63))"
        for n in range(_BITS_PER_SEED)
    ]
    seeds_by_block = item_seeds_df.groupBy(
        F.shiftrightunsigned("seed", 64 - index_bits).alias("cell")
    )
    blocks = seeds_by_block.agg(
        F.bit_or(F.expr(" | ".join(bit_exprs))).alias("marks")
    ).toArrow()
    bitmap = np.zeros(2**index_bits, np.int64)
    bitmap[blocks["cell"].to_numpy()] = blocks["marks"].to_numpy()
    return bitmap.view(np.uint64)


def _probe_bloom_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the seed hashes that may be in the Bloom filter."""
    index_bits = len(bitmap).bit_length() - 1
    blocks = bitmap[(hashes >> np.uint64(64 - index_bits)).view(np.int64)]
    indices = np.flatnonzero(blocks != 0)
    for n in range(_BITS_PER_SEED):
        bit_pos = (hashes[indices] >> np.uint64(6 * n)) & np.uint64(63)
        indices = indices[(blocks[indices] >> bit_pos) & np.uint64(1) == 1]
    return indices


def _extract_seed_hits(
    seeds: SeedFamily, bitmap: Broadcast | None, batches: Batches
) -> Batches:
    """Append each row's seeds as `hits`, filtered by `bitmap` if given, and drop rows with none."""
    multipliers = odd_multipliers(len(seeds.masks) * max(map(len, seeds.masks)))
    multipliers = multipliers.reshape(len(seeds.masks), -1)
    for batch in slice_batches(batches):
        words = plain_words(batch["text"])
        hashes, hits_per_mask = words.hashes(), []
        for mask, factors in zip(seeds.masks, multipliers, strict=True):
            count = max(len(hashes) - len(mask) + 1, 0)
            positions = [pos for pos, bit in enumerate(mask) if bit == "1"]
            seed_hashes = mix64(
                sum(hashes[pos : pos + count] * factors[pos] for pos in positions)
            )
            starts = (
                np.arange(count)
                if bitmap is None
                else _probe_bloom_filter(bitmap.value, seed_hashes)
            )
            row_idx = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + len(mask) <= words.bounds[row_idx + 1]
            hits = np.stack(
                [
                    row_idx,
                    seed_hashes[starts].view(np.int64),
                    starts - words.bounds[row_idx],
                ]
            )
            hits_per_mask.append(hits[:, in_bounds])
        hits = np.hstack(hits_per_mask)
        row_idx, hit_hashes, word_idx = hits[:, np.argsort(hits[0], kind="stable")]
        bounds = run_bounds(row_idx)
        hits_per_row = pa.ListArray.from_arrays(
            bounds.astype(np.int32),
            pa.StructArray.from_arrays([hit_hashes, word_idx], ["seed", "word"]),
        )
        yield batch.take(row_idx[bounds[:-1]]).append_column("hits", hits_per_row)


def _verify_overlaps(seeds: SeedFamily, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        doc_words = plain_words(batch["text"])
        item_words = plain_words(batch["item_text"])
        documents = np.split(doc_words.hashes(), doc_words.bounds[1:-1])
        items = np.split(item_words.hashes(), item_words.bounds[1:-1])
        overlaps = []
        for row_idx, shifts in enumerate(batch["shifts"].to_pylist()):
            doc_hashes = documents[row_idx]
            item_hashes = items[row_idx]
            for shift in shifts:
                positions = shift + np.arange(len(item_hashes))
                in_bounds = (positions >= 0) & (positions < len(doc_hashes))
                matches = in_bounds & (
                    doc_hashes.take(positions, mode="clip") == item_hashes
                )
                offset = doc_words.bounds[row_idx] + shift
                overlaps += [
                    (
                        row_idx,
                        offset + first,
                        offset + last,
                        np.count_nonzero(~matches[first:last]),
                    )
                    for first, last in seeds.overlaps(matches)
                ]
        row_idx, first, last, n_substituted = (
            np.array(overlaps, np.int64).reshape(-1, 4).T
        )
        start, end = doc_words.offsets(first, last)
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_idx),
                "item_id": batch["item_id"].take(row_idx),
                "start": start,
                "end": end,
                "n_words": last - first + 1,
                "n_substituted": n_substituted,
            }
        )
