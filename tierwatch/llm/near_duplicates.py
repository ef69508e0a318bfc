"""Detect near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures.

A signature keeps `bits` bits of each of many MinHash values (Li and König, "b-bit minwise
hashing", 2010), so similar sets have signatures with a small Hamming distance. When split into
chunks, two signatures within the distance threshold must have a chunk with at most `chunk_errors`
mismatches (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing",
2012). Each chunk is therefore indexed once per combination of masked positions, so every such pair
shares a bucket.

Documents with identical shingle sets are deduplicated first. Candidate pools are then built from
signatures alone, and only candidate texts are re-read to verify matches on their full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations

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
    odd_multipliers,
    slice_batches,
    text_slices,
    to_binary,
)
from tierwatch.llm.documents import KEY_TYPE, keyed_rows, keyed_texts, unpack_rows
from tierwatch.llm.linkage import (
    SLICE_ROWS,
    find_linked_components,
    signature_pools,
    select_survivors,
)
from tierwatch.llm.words import spaced_words
from tierwatch.operators.joins import skew_join
from tierwatch.sources.scratch import stage

_SIGNATURES_PER_BATCH = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Signature layout: `chunks` chunks of `chunk_length` positions, each `bits` bits wide.

    With the defaults, pairs with similarity exactly 0.8 exceed `max_distance` about once in ten
    thousand, and pairs with similarity 0.85 less than once in ten million. For a lower similarity
    threshold, use shorter chunks or allow more errors.
    """

    chunks: int = 24
    chunk_length: int = 6
    chunk_errors: int = 1
    bits: int = 8

    def __post_init__(self) -> None:
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError(
                "there must be a chunk, with fewer errors allowed than it has places"
            )
        if not 1 <= self.bits <= 8:
            raise ValueError("bits must be from 1 to 8")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature of `length` values per set; all zeros for an empty set."""
        non_empty = np.flatnonzero(np.diff(bounds))
        values = shingles.astype(np.uint32)
        starts = bounds[non_empty]
        min_hashes = np.empty((self.length, len(non_empty)), np.uint64)
        for position, multiplier in enumerate(
            odd_multipliers(self.length).astype(np.uint32)
        ):
            min_hashes[position] = np.minimum.reduceat(values * multiplier, starts)
        signatures = np.zeros((len(bounds) - 1, self.length), np.uint8)
        signatures[non_empty] = mix64(min_hashes).T >> np.uint64(64 - self.bits)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash every chunk of each signature once per combination of masked positions."""
        hashes = mix64(signatures + 256 * np.arange(self.length))
        hashes = hashes.reshape(len(signatures), self.chunks, self.chunk_length)
        chunk_hashes = hashes.sum(axis=2)
        masks = combinations(range(self.chunk_length), self.chunk_errors)
        return np.hstack(
            [chunk_hashes - hashes[:, :, list(mask)].sum(axis=2) for mask in masks]
        )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    index: MultiIndex = MultiIndex(),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least `similarity`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    group) and `kept` (whether the row has that id). Other input columns are ignored.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its
    distinct n-grams of `shingle_words` words, without truncation; a text with fewer words forms a
    single shingle. A null, empty or blank text has an empty set and matches nothing. Duplicate rows
    get identical results. A row with a null id is grouped like any other, and is kept only if no
    group member has an id. Empty input returns an empty result.
    """
    return _find_duplicate_groups(
        docs, shingle_words, similarity, index, slice_rows
    ).select(
        "key.doc_id",
        "n_shingles",
        F.col("survivor.doc_id").alias("component_id"),
        F.col("survivor.doc_id").eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_groups` group, preserving all columns.

    Keeps the row with the smallest id, or one copy if that row is duplicated. Texts with no words
    are all kept.
    """
    groups_df = _find_duplicate_groups(
        docs, shingle_words, similarity, index, SLICE_ROWS
    )
    survivors_df = groups_df.filter(F.col("key") == F.col("survivor"))
    return unpack_rows(
        keyed_rows(docs).join(survivors_df, "key", "left_semi").dropDuplicates(["key"])
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array plus offsets."""
    words = spaced_words(pc.ascii_lower(texts))
    word_counts = words.counts()
    hashes = words.hashes()
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    text_idx, positions = expand_group_indices(shingle_counts)
    starts = words.bounds[text_idx] + positions
    text_lengths = word_counts[text_idx]
    shingles = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(odd_multipliers(shingle_words)):
        shingles += (
            hashes.take(starts + offset, mode="clip")
            * multiplier
            * (offset < text_lengths)
        )
    return distinct_per_group(mix64(shingles), sizes_to_bounds(shingle_counts))


def _find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    index: MultiIndex,
    slice_rows: int,
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `survivor` (the key retained for its group)."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and similarity above 0 and at most 1"
        )
    if (1 - similarity) * (1 - 0.5**index.bits) * index.length > index.max_distance:
        raise ValueError(f"{index} would miss most pairs of similarity {similarity}")
    texts_df = keyed_texts(docs)
    signatures_df = stage(
        texts_df.mapInArrow(
            partial(_sign, shingle_words, index),
            f"key {KEY_TYPE}, id long, n_shingles long, signature binary",
        )
    )
    nulls_last_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    distinct_sets = stage(
        signatures_df.filter("n_shingles > 0")
        .groupBy("id", "signature")
        .agg(F.min(nulls_last_key).alias("first"), F.count("*").alias("occurrences"))
    )
    entries = distinct_sets.select("id", "signature").mapInArrow(
        partial(_index_entries, index), "bucket long, id long"
    )
    pools = signature_pools(
        distinct_sets, entries, partial(_make_signature_predicate, index), slice_rows
    )
    candidate_keys = distinct_sets.select("id", "signature", "first.key").join(
        pools.toDF("id", "bucket"), "id"
    )
    candidates = (
        candidate_keys.join(texts_df, "key").dropDuplicates(["key"]).drop("key")
    )
    make_predicate = partial(
        _make_jaccard_predicate, shingle_words, Fraction(str(similarity)), index
    )
    components = find_linked_components(
        candidates, make_predicate, F.octet_length("text"), slice_rows
    )
    return skew_join(
        signatures_df.drop("signature"),
        select_survivors(distinct_sets, components),
        "id",
        "left",
    ).select("key", "n_shingles", F.coalesce("survivor.key", "key").alias("survivor"))


def _sign(shingle_words: int, index: MultiIndex, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        shingles, bounds = shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "id": group_sums(shingles, bounds).view(np.int64),
                "n_shingles": np.diff(bounds),
                "signature": to_binary(index.signatures(shingles, bounds)),
            }
        )


def _index_entries(index: MultiIndex, batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _SIGNATURES_PER_BATCH):
            batch_slice = batch.slice(start, _SIGNATURES_PER_BATCH)
            buckets = index.buckets(
                from_binary(batch_slice["signature"], np.uint8)
            ).view(np.int64)
            ids = np.repeat(batch_slice["id"].to_numpy(), buckets.shape[1])
            yield pa.record_batch({"bucket": buckets.ravel(), "id": ids})


def _make_signature_predicate(index: MultiIndex, members: pa.RecordBatch):
    signatures = from_binary(members["signature"], np.uint8)

    def within_max_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (signatures[left] != signatures[right]).sum(axis=1) <= index.max_distance

    return within_max_distance


def _make_jaccard_predicate(
    shingle_words: int, similarity: Fraction, index: MultiIndex, members: pa.RecordBatch
):
    within_max_distance, member_sets = _make_signature_predicate(index, members), []
    for row_slice in text_slices(members["text"]):
        shingles, bounds = shingle_sets(members["text"][row_slice], shingle_words)
        member_sets += np.split(shingles, bounds[1:-1])

    def meets_threshold(left_set: np.ndarray, right_set: np.ndarray) -> bool:
        nearest = right_set.take(right_set.searchsorted(left_set), mode="clip")
        intersection_size = int(np.count_nonzero(nearest == left_set))
        union_size = len(left_set) + len(right_set) - intersection_size
        return (
            intersection_size * similarity.denominator
            >= union_size * similarity.numerator
        )

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = within_max_distance(left, right)
        pairs = zip(left[matches].tolist(), right[matches].tolist(), strict=True)
        matches[matches.copy()] = [
            meets_threshold(member_sets[a], member_sets[b]) for a, b in pairs
        ]
        return matches

    return are_similar
