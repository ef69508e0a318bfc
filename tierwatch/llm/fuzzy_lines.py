"""Exact and fuzzy line-level deduplication across a corpus.

Lines are normalised, and exact duplicates are merged by a 64-bit hash. Each distinct line gets a
SimHash of its words (Charikar, "Similarity estimation techniques from rounding algorithms", 2002),
split into 32-bit blocks. Lines that share a block are candidate pairs. By the pigeonhole principle,
this covers every pair whose Hamming distance is less than the number of blocks. Candidates are then
verified by edit similarity. This links the closest duplicates, but similar lines can differ in any
number of bits, so an exact character-level similarity join then adds all missing links. The first
occurrence in each connected component is kept.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.arrays import (
    Batches,
    sizes_to_bounds,
    distinct_per_group,
    expand_group_indices,
    from_binary,
    group_sums,
    mix64,
    slice_batches,
    to_binary,
)
from tierwatch.llm.documents import KEY_TYPE, keyed_rows, keyed_texts, unpack_rows
from tierwatch.llm.edit_bands import are_within_edits
from tierwatch.llm.edit_join import SLICE_CHARACTERS, similarity_edges
from tierwatch.llm.linkage import (
    SLICE_ROWS,
    find_linked_components,
    signature_pools,
    select_survivors,
)
from tierwatch.llm.sieve import block_buckets, split_singletons
from tierwatch.llm.words import Words, plain_words
from tierwatch.operators.components import connected_components
from tierwatch.operators.joins import skew_join
from tierwatch.sources.scratch import discard, stage

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_VOTES_PER_BYTE = 255

# Exact edit distance is quadratic, so an upper bound is tried first for lines above this length.
_LONG_LINE, _ANCHOR_LENGTH = 2000, 40

# Number of words to skip in each line to realign them after a mismatch, smallest total first.
_SKIPS = sorted(product(range(4), repeat=2), key=sum)[1:]


@dataclass(frozen=True)
class SimHash:
    """A SimHash with `blocks` 32-bit blocks. More blocks leave fewer links for the exact join.

    Pairs that share a block but differ in more than a `max_difference` fraction of all bits are
    treated as random collisions.
    """

    blocks: int = 8
    max_difference: float = 0.25

    def __post_init__(self) -> None:
        if self.blocks < 2 or self.blocks % 2:
            raise ValueError("blocks must be a positive even number")

    def signatures(self, word_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one row of signature blocks per line, weighting distinct words equally.

        Every line must contain at least one word.
        """
        features, bounds = distinct_per_group(word_hashes, bounds)
        sizes = np.diff(bounds)
        # Pack eight one-byte vote counters into each integer, chunking words to avoid overflow.
        chunk_counts = -(-sizes // _VOTES_PER_BYTE)
        line_idx, chunk_idx = expand_group_indices(chunk_counts)
        chunk_starts = bounds[line_idx] + chunk_idx * _VOTES_PER_BYTE
        counters = np.empty((len(line_idx), self.blocks * 4), np.uint64)
        for column in range(0, counters.shape[1], 8):
            features = mix64(features)
            for shift in range(8):
                bits = (features >> np.uint64(shift)) & _LOWEST_BIT_OF_EACH_BYTE
                counters[:, column + shift] = np.add.reduceat(bits, chunk_starts)
        counters = counters.view(np.uint8)
        votes = counters[chunk_idx == 0].astype(np.int32)
        np.add.at(votes, line_idx[chunk_idx > 0], counters[chunk_idx > 0])
        # Break ties alternately to 0 and 1 to avoid biasing lines with an even word count.
        majority = (
            2 * votes + np.arange(votes.shape[1], dtype=np.int32) % 2 > sizes[:, None]
        )
        return np.packbits(majority, axis=1).view(np.uint32)

    def are_candidates(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return a mask of signature pairs that share a block and are within `max_difference`."""
        differing_bits = np.bitwise_count(first ^ second)
        is_close = differing_bits.sum(axis=-1) <= self.max_difference * 32 * self.blocks
        return is_close & (differing_bits == 0).any(axis=-1)


def dedup_lines(
    docs: DataFrame,
    similarity: float = 0.9,
    simhash: SimHash = SimHash(),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Keep only the first occurrence, by `doc_id` and position, of each group of similar lines.

    Returns every document with all its columns, the rewritten `text`, `n_lines` (the original
    count) and `removed_lines` (zero-based positions). Input columns with those names are replaced.

    Texts are split on line feeds, and each line is normalised to lowercase, space-separated words
    without punctuation. Two lines are linked if 1 - edit distance / max length of their normalised
    forms is at least `similarity`; long lines are not truncated. Lines without words are always
    kept, so null and empty texts are unchanged. A text with every line removed becomes empty.
    Duplicate rows are dropped. Null ids sort first, and texts with the same id are ordered by hash.
    Empty input returns an empty result.
    """
    rows = _remove_duplicate_lines(docs, similarity, simhash, slice_rows)
    return unpack_rows(
        rows,
        text=F.col("text"),
        n_lines=F.when(F.col("row.text") != "", F.size("lines")).otherwise(0),
        removed_lines=F.coalesce("removed", F.array()),
    )


def drop_repeated_lines(
    docs: DataFrame, similarity: float = 0.9, simhash: SimHash = SimHash()
) -> DataFrame:
    """Like `dedup_lines`, but keep only the input columns and drop documents that become blank."""
    rows = _remove_duplicate_lines(docs, similarity, simhash, SLICE_ROWS)
    # Avoid a filter: predicate pushdown past the rewrite would re-split the text once per line.
    should_keep = F.col("removed").isNull() | F.col("text").rlike(r"\S")
    rows = rows.select(
        "row", F.explode(F.when(should_keep, F.array("text"))).alias("text")
    )
    return unpack_rows(rows, text=F.col("text"))


def edit_distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance using Myers' bit-parallel algorithm.

    The common prefix and suffix are stripped first.
    """
    for _ in range(2):
        prefix_length = len(commonprefix([first, second]))
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    char_masks: dict[str, int] = {}
    for position, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    v_pos = mask = (1 << len(first)) - 1
    v_neg = 0
    for character in second:
        matches = char_masks.get(character, 0) | v_neg
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
    return len(second) + v_pos.bit_count() - v_neg.bit_count()


def is_within_edits(first: str, second: str, allowed: int) -> bool:
    """Check whether the edit distance is at most `allowed`. Cheap bounds decide most cases."""
    if abs(len(first) - len(second)) > allowed:
        return False
    if _whole_word_edits_suffice(first, second, allowed):
        return True
    if len(first) > _LONG_LINE and _edit_distance_upper_bound(first, second) <= allowed:
        return True
    return edit_distance(first, second) <= allowed


def _whole_word_edits_suffice(first: str, second: str, allowed: int) -> bool:
    """Check whether replacing mismatched words in full costs at most `allowed` character edits."""

    def cost(words: list[str]) -> int:
        return sum(map(len, words)) + len(words)

    left, right = first.split(" "), second.split(" ")
    a = b = 0
    while a < len(left) and b < len(right) and allowed >= 0:
        step = (1, 1)
        if left[a] != right[b]:
            skips = (
                (i, j)
                for i, j in _SKIPS
                if left[a + i : a + i + 2] == right[b + j : b + j + 2]
            )
            step = next(skips, step)
            allowed -= max(cost(left[a : a + step[0]]), cost(right[b : b + step[1]]))
        a, b = a + step[0], b + step[1]
    return cost(left[a:]) + cost(right[b:]) <= allowed


def _edit_distance_upper_bound(first: str, second: str) -> int:
    """Compute an upper bound on edit distance by recursively splitting at shared substrings."""
    if len(first) > _LONG_LINE:
        for split in range(
            len(first) // 2, (len(first) + _LONG_LINE // 2) // 2, _ANCHOR_LENGTH
        ):
            anchor = first[split : split + _ANCHOR_LENGTH]
            if (match_idx := second.find(anchor)) >= 0:
                prefix_bound = _edit_distance_upper_bound(
                    first[:split], second[:match_idx]
                )
                return prefix_bound + _edit_distance_upper_bound(
                    first[split:], second[match_idx:]
                )
    return edit_distance(first, second)


def normalise_lines(lines: pa.Array) -> list[str]:
    """Return each line as its normalised words joined by single spaces."""
    return _join_normalised_words(plain_words(lines)).to_pylist()


def _join_normalised_words(words: Words) -> pa.Array:
    has_words = words.counts() > 0
    keep_mask = words.data != ord(" ")
    keep_mask[words.ends] = True
    keep_mask[words.ends[words.bounds[1:][has_words] - 1]] = False
    offsets = sizes_to_bounds(words.ends - words.starts + 1)[
        words.bounds
    ] - sizes_to_bounds(has_words)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(words.data[keep_mask]),
    ]
    return pa.Array.from_buffers(pa.string(), len(has_words), buffers)


def _remove_duplicate_lines(
    docs: DataFrame, similarity: float, simhash: SimHash, slice_rows: int
) -> DataFrame:
    """Return each distinct `row` with its `lines`, `removed` positions and rewritten `text`."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    schema = (
        f"key {KEY_TYPE}, line int, id long, signature binary, length int, text string"
    )
    occurrences = stage(
        keyed_texts(docs).mapInArrow(partial(_compute_line_signatures, simhash), schema)
    )
    # Most lines occur once and have no candidate, so they are not shuffled until the exact join.
    singletons, candidates = split_singletons(occurrences, simhash.blocks)
    threshold = Fraction(str(similarity))
    lines, components = _group_by_simhash(candidates, threshold, simhash, slice_rows)
    components = _add_exact_join_links(
        components, lines, singletons, threshold, slice_rows
    )
    removals = stage(_find_removed_positions(components, lines, singletons, candidates))
    discard(occurrences, lines)
    rows = keyed_rows(docs).join(removals, "key", "left").dropDuplicates(["key"])
    lines, removed = F.col("lines"), F.col("removed")
    rewritten = F.array_join(
        F.transform("kept", lambda position: lines[position]), "\n"
    )
    return (
        rows.withColumn("lines", F.split("row.text", "\n"))
        .withColumn(
            "kept", F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        )
        .withColumn(
            "text", F.when(removed.isNull(), F.col("row.text")).otherwise(rewritten)
        )
    )


def _group_by_simhash(
    occurrences: DataFrame, similarity: Fraction, simhash: SimHash, slice_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines with their group `label`, and each linked line's `component`."""
    lines = stage(
        occurrences.groupBy("id").agg(
            F.min(F.struct("key", "line")).alias("first"),
            F.count("*").alias("occurrences"),
            *(F.first(name).alias(name) for name in ("signature", "length", "text")),
        )
    )
    entries = lines.select("id", "signature").mapInArrow(
        _block_entries, "bucket long, id long"
    )
    pools = signature_pools(
        lines, entries, partial(_make_candidate_predicate, simhash), slice_rows
    )
    members = lines.select("id", "signature", "text").join(
        pools.toDF("id", "bucket"), "id"
    )
    link_predicate = partial(_make_similarity_predicate, simhash, similarity)
    components = find_linked_components(
        members, link_predicate, F.octet_length("text"), slice_rows
    )
    labelled = lines.join(components, "id", "left").withColumn(
        "label", F.coalesce("component", "id")
    )
    labelled = stage(labelled.drop("signature", "component"))
    discard(lines)
    return labelled, components


def _add_exact_join_links(
    components: DataFrame,
    lines: DataFrame,
    singletons: DataFrame,
    similarity: Fraction,
    slice_rows: int,
) -> DataFrame:
    """Recompute the connected components after adding the links that SimHash missed."""
    all_lines = lines.select("id", "label", "length", "text")
    all_lines = all_lines.union(
        singletons.select("id", F.col("id").alias("label"), "length", "text")
    )
    slice_characters = SLICE_CHARACTERS * slice_rows // SLICE_ROWS
    edges = similarity_edges(
        all_lines, all_lines, similarity, is_within_edits, slice_characters
    )
    return connected_components(edges.union(components)).toDF("id", "component")


def _find_removed_positions(
    components: DataFrame,
    lines: DataFrame,
    singletons: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    """Return each document's `removed` line positions. `lines` is `candidates` deduplicated."""
    location = F.struct("key", "line")
    columns = ["key", "line", "id"]
    linked = stage(singletons.select(columns).join(components, "id", "left_semi"))
    items = lines.select("id", "first", "occurrences").union(
        linked.select("id", location, F.lit(1))
    )
    occurrences = candidates.select(columns).unionByName(linked)
    return (
        skew_join(occurrences, select_survivors(items, components), "id")
        .filter(location != F.col("survivor"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("line")).alias("removed"))
    )


def _line_ids(word_hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    positional_hashes = mix64(
        word_hashes + expand_group_indices(sizes)[1].view(np.uint64)
    )
    return group_sums(positional_hashes, sizes_to_bounds(sizes)).view(np.int64)


def _compute_line_signatures(simhash: SimHash, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        doc_idx, position = expand_group_indices(pc.list_value_length(lines).to_numpy())
        words = plain_words(lines.flatten())
        nonempty = np.flatnonzero(words.counts())
        hashes = words.hashes()
        sizes = words.counts()[nonempty]
        normalised = _join_normalised_words(words).take(nonempty)
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_idx[nonempty]),
                "line": position[nonempty].astype(np.int32),
                "id": _line_ids(hashes, sizes),
                "signature": to_binary(
                    simhash.signatures(hashes, sizes_to_bounds(sizes))
                ),
                "length": pc.utf8_length(normalised),
                "text": normalised,
            }
        )


def _block_entries(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(list(block_buckets(batch)), names=["bucket", "id"])


def _make_candidate_predicate(simhash: SimHash, members: pa.RecordBatch):
    signatures = from_binary(members["signature"], np.uint32)
    return lambda left, right: simhash.are_candidates(
        signatures[left], signatures[right]
    )


def _make_similarity_predicate(
    simhash: SimHash, similarity: Fraction, members: pa.RecordBatch
):
    are_candidates = _make_candidate_predicate(simhash, members)
    texts = members["text"]
    tolerance = 1 - similarity
    lengths = pc.utf8_length(texts).to_numpy().tolist()
    allowed = np.array(
        [length * tolerance.numerator // tolerance.denominator for length in lengths]
    )

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        linked = are_candidates(left, right)
        left, right = left[linked], right[linked]
        max_edits = np.maximum(allowed[left], allowed[right])
        linked[linked.copy()] = are_within_edits(
            texts, left, right, max_edits, is_within_edits
        )
        return linked

    return are_similar
