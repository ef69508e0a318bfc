"""Exact edit similarity self-join that connects all similar texts, with no false negatives.

The longer text of a pair is split into more segments than its edit limit, so some appear unchanged,
at nearly the same position, in the shorter text (Li, Deng, Wang and Feng, "Pass-Join", 2011).
Single segments often match by chance. A seed is therefore an unchanged segment followed by one with
at most one edit, wrapping around from the last segment to the first. One edit in a segment breaks
one seed and multiple edits break two, so as many seeds as segments are guaranteed to survive. Edit
distance is computed only for candidate pairs that share that many seeds.

Texts are partitioned by length into slices. Each task indexes the seeds of one slice (the build
side) and streams the texts that are shorter by at most the edit limit (the probe side). The cost is
quadratic in the number of slices of similar length, so tasks run in waves. Each wave shuffles about
one copy of the texts and then releases its shuffle data.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.arrays import (
    Batches,
    sizes_to_bounds,
    expand_group_indices,
    odd_multipliers,
    run_bounds,
    slice_batches,
)
from tierwatch.llm.edit_bands import EditPredicate, are_within_edits, code_points
from tierwatch.sources.scratch import stage
from tierwatch.sources.tables import create_local_df

SLICE_CHARACTERS = 2**25
_ROW_OVERHEAD = 64
_PROBE_SLICES = 8
_MIN_WAVE_SLICES = 8
_PROBE_BYTES = 2**22
_CHARACTERS_PER_BATCH = 2**17
_MATCHES_PER_BATCH = 2**18
_MAX_SEGMENT_LENGTH = 9
_HOT_MATCHES_PER_CHARACTER = 8
_HOT_SLOT_THRESHOLD = 16
_INITIAL_ATTEMPTS = 8
_MULTIPLIERS = odd_multipliers(_MAX_SEGMENT_LENGTH + 1).astype(np.uint32)
_EDGE_SCHEMA = "a long, b long"

# An index entry encodes its text and seed in 32 bits, which is enough for a slice of this size.
_MAX_SLICE_SIZE = 2**27


@dataclass(frozen=True)
class _LengthBand:
    """Partitioning plan for a range of text lengths.

    The build side (lengths `low` to `high`) is split into `slices`, and the probe side (`reach` to
    `high`) into `parts`. Each (slice, part) combination is a tile. `load` is the size of one tile.
    """

    reach: int
    low: int
    high: int
    slices: int
    parts: int
    load: int


def similarity_edges(
    texts_df: DataFrame,
    lengths_df: DataFrame,
    similarity: Fraction,
    test: EditPredicate,
    slice_characters: int = SLICE_CHARACTERS,
) -> DataFrame:
    """Return edges `(a, b)` between labels that connect all similar texts.

    `texts_df` has columns `(id, label, length, text)`. Texts must be non-empty, and those sharing a
    label are treated as already connected. Every wave reads `texts_df`, so stage it first if it is
    expensive to compute. `lengths_df` holds each text's `length` in code points. The connected
    components do not depend on `slice_characters`. `test` verifies pairs of very long texts.
    """
    slice_characters = min(slice_characters, _MAX_SLICE_SIZE)
    counts = sorted(lengths_df.groupBy("length").count().collect())
    sizes = {length: count * (length + _ROW_OVERHEAD) for length, count in counts}
    wave_capacity = max(sum(sizes.values()), _MIN_WAVE_SLICES * slice_characters)
    edges_df = create_local_df(texts_df.sparkSession, [], _EDGE_SCHEMA)
    for wave in _plan_waves(
        _plan_length_bands(sizes, similarity, slice_characters), wave_capacity
    ):
        tiled_df = _tiled(texts_df, list(sizes), wave)
        wave_edges_df = tiled_df.mapInArrow(
            partial(_find_tile_edges, 1 - similarity, test), _EDGE_SCHEMA
        )
        edges_df = edges_df.union(stage(wave_edges_df))
    return edges_df


def _plan_length_bands(
    sizes: dict[int, int], similarity: Fraction, slice_characters: int
) -> Iterator[_LengthBand]:
    """Group similar lengths into one-slice bands. Only a single-length band can span several."""
    lengths = list(sizes)
    offsets = sizes_to_bounds(list(sizes.values())).tolist()
    start = 0
    while start < len(lengths):
        capacity_end = bisect_right(offsets, offsets[start] + slice_characters) - 1
        similarity_end = bisect_right(lengths, lengths[start] * min(1 / similarity, 2))
        end = max(start + 1, min(capacity_end, similarity_end))
        probe_start = bisect_left(lengths, lengths[start] * similarity)
        build_size = offsets[end] - offsets[start]
        probe_size = offsets[end] - offsets[probe_start]
        slices = -(-build_size // slice_characters)
        parts = -(-probe_size // (_PROBE_SLICES * slice_characters))
        load = (probe_size + build_size // slices * (parts - 1)) // parts
        yield _LengthBand(
            lengths[probe_start], lengths[start], lengths[end - 1], slices, parts, load
        )
        start = end


def _plan_waves(
    bands: Iterator[_LengthBand], capacity: int
) -> Iterator[list[tuple[_LengthBand, int]]]:
    """Group all tiles, as `(band, index within band)`, into waves that fit within `capacity`."""
    wave, load = [], 0
    for band in bands:
        for tile_index in range(band.slices * band.parts):
            if wave and load + band.load > capacity:
                yield wave
                wave, load = [], 0
            wave.append((band, tile_index))
            load += band.load
    if wave:
        yield wave


def _tiled(
    texts_df: DataFrame, lengths: list[int], wave: list[tuple[_LengthBand, int]]
) -> DataFrame:
    """Repartition texts into one partition per tile of a wave, with build-side rows first."""
    offsets = {band: tile - tile_index for tile, (band, tile_index) in enumerate(wave)}
    plan = [
        {"length": length, "offset": offset, **vars(band)}
        for band, offset in offsets.items()
        for length in lengths[
            bisect_left(lengths, band.reach) : bisect_right(lengths, band.high)
        ]
    ]
    schema = "length int, offset int, low int, slices int, parts int"
    plan = F.broadcast(create_local_df(texts_df.sparkSession, plan, schema))
    slices = F.col("slices")
    parts = F.col("parts")
    tile_index = F.col("number")
    slice_id = F.pmod("id", slices).cast("int")
    part_id = F.pmod(F.hash("id"), parts)
    is_in_band = F.col("length") >= F.col("low")
    build_tiles = F.sequence(slice_id * parts, (slice_id + 1) * parts - 1)
    probe_tiles = F.sequence(part_id, slices * parts - 1, parts)
    tile_indices = F.when(
        is_in_band, F.array_union(build_tiles, probe_tiles)
    ).otherwise(probe_tiles)
    return (
        texts_df.filter(F.col("length").between(wave[0][0].reach, wave[-1][0].high))
        .join(plan, "length")
        .withColumn("number", F.explode(tile_indices))
        .select(
            *("id", "label", "length", "text"),
            (F.col("offset") + tile_index).alias("tile"),
            (is_in_band & (F.floor(tile_index / parts) == slice_id)).alias("is_cut"),
            (tile_index % parts == part_id).alias("is_searched"),
        )
        .filter(F.col("tile").between(0, len(wave) - 1))
        .repartitionById(len(wave), "tile")
        .sortWithinPartitions(F.col("tile") * 2 - F.col("is_cut").cast("int"))
    )


def _find_tile_edges(slack: Fraction, test: EditPredicate, batches: Batches) -> Batches:
    def split_by_tile_and_side() -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
        for batch in batches:
            tiles = batch["tile"].to_numpy()
            is_build = batch["is_cut"].to_numpy(False)
            for start, end in pairwise(run_bounds(tiles * 2 - is_build).tolist()):
                yield (tiles[start], is_build[start]), batch[start:end]

    tile = indexed_tile_id = None
    for (tile_id, is_build), group in groupby(split_by_tile_and_side(), itemgetter(0)):
        rows = map(itemgetter(1), group)
        if is_build:
            rows = [pa.concat_batches(list(rows))]
            tile, indexed_tile_id = _Tile(_TextBatch(rows[0]), slack, test), tile_id
        if tile_id == indexed_tile_id:
            probe_batches = (
                chunk.filter(chunk["is_searched"])
                for chunk in slice_batches(rows, _PROBE_BYTES)
            )
            batch_edges = (
                tile.edges_to(_TextBatch(chunk))
                for chunk in probe_batches
                if len(chunk)
            )
            if edges := list(chain.from_iterable(batch_edges)):
                yield pa.record_batch(
                    list(np.array(edges, np.int64).T), names=["a", "b"]
                )


def _batch_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into consecutive batches whose sizes total roughly `target_size`."""
    bounds = run_bounds(sizes_to_bounds(sizes)[:-1] // target_size)
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def _keys(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Pack 32-bit hashes and values into 64-bit keys that sort by hash."""
    return hashes.astype(np.uint64) << 32 | values.view(np.uint64)


def _encode_with_wraparound(
    texts: pa.Array, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the texts, each followed by its own prefix, and their offsets."""
    joined = "".join(
        [text + text[:_MAX_SEGMENT_LENGTH] for text in texts.to_numpy(False)]
    )
    starts = sizes_to_bounds(lengths + np.minimum(lengths, _MAX_SEGMENT_LENGTH))
    return code_points(joined + " " * 2 * _MAX_SEGMENT_LENGTH), starts


class _NgramHashes(dict):
    """Lazy cache of character n-gram hashes by width, each derived from a smaller width."""

    def __init__(self, codes: np.ndarray) -> None:
        self[1] = codes

    def __missing__(self, width: int) -> np.ndarray:
        half = 2 ** (width - 1).bit_length() // 2
        self[width] = self[half][: half - width] * _MULTIPLIERS[width]
        self[width] += self[half][width - half :]
        return self[width]


def _share_short_segments(
    longer: str, shorter: str, max_edits: int, width: int
) -> bool:
    """Check that at most `max_edits` segments of `longer` have no nearby match in `shorter`.

    Similar texts share about half of their half-width segments, which rarely happens by chance.
    """

    def positional_hashes(text: str) -> np.ndarray:
        hashes = _NgramHashes(code_points(text))[width]
        return (np.arange(len(hashes)) // (max_edits + 1) << 32) + hashes

    nearby = np.add.outer(np.arange(-1, 2) << 32, positional_hashes(longer)[::width])
    return (~np.isin(nearby, positional_hashes(shorter)).any(axis=0)).sum() <= max_edits


class _TextBatch:
    """The text, label, id and length columns of a record batch."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.texts = rows["text"]
        self.labels = rows["label"].to_numpy()
        self.ids = rows["id"].to_numpy()
        self.lengths = rows["length"].to_numpy()


class _Tile:
    """A tile's indexed build-side texts and a union-find of the components found so far."""

    def __init__(
        self, build_batch: _TextBatch, slack: Fraction, test: EditPredicate
    ) -> None:
        self.cut, self.test = build_batch, test
        lengths, length_indices = np.unique(build_batch.lengths, return_inverse=True)
        self.allowed = np.array([int(length * slack) for length in lengths.tolist()])[
            length_indices
        ]
        self.width = min(
            int((build_batch.lengths // (self.allowed + 1)).min()), _MAX_SEGMENT_LENGTH
        )
        self.labels, label_indices, counts = np.unique(
            build_batch.labels, return_inverse=True, return_counts=True
        )
        # Number nodes by descending size, so each component's root is its largest node.
        self.node_of_label = np.argsort(np.argsort(-counts, kind="stable"))
        self.node = self.node_of_label[label_indices]
        # The last node is a sentinel for labels that are neither on the build side nor linked to it.
        self.parent, self.outside = np.arange(len(self.labels) + 1), len(self.labels)
        self.linked: dict[int, int] = {}
        self._index()

    def edges_to(self, probe_batch: _TextBatch) -> Iterator[tuple[int, int]]:
        """Yield edges linking probe texts to similar build-side texts that are at least as long."""
        nodes = self._nodes(probe_batch.labels)
        chunks = _batch_by_size(probe_batch.lengths, _CHARACTERS_PER_BATCH)
        results = (self.seeds.search(probe_batch, chunk) for chunk in chunks)
        pairs, hot_probes = map(np.hstack, zip(*results, strict=True))
        yield from self._link(probe_batch, pairs, nodes)
        # A text linked to one member of a large near-duplicate cluster can skip the other members.
        yield from self._link(
            probe_batch, self.seeds.first_matches(probe_batch, hot_probes), nodes
        )
        while hot_probes.size:
            for pairs, remaining in self.seeds.other_groups(
                probe_batch, hot_probes, self._roots(nodes)
            ):
                (longer, shorter, hits), hot_probes = pairs, remaining
                self.wasted += hits[~self._apart(longer, nodes[shorter])].sum()
                yield from self._link(probe_batch, pairs, nodes)
                if self.wasted > len(self.seeds.keys):
                    break
            # Once a large cluster is connected, rebuild the index to skip matches within it.
            if self.wasted > len(self.seeds.keys):
                del self.seeds
                self._index()

    def _index(self) -> None:
        self.seeds = _SeedIndex(
            self.cut, self.allowed, self.width, self._roots(self.node)
        )
        self.wasted = 0

    def _nodes(self, labels: np.ndarray) -> np.ndarray:
        nearest = np.minimum(np.searchsorted(self.labels, labels), self.outside - 1)
        nodes = self.node_of_label[nearest]
        unmatched = np.flatnonzero(self.labels[nearest] != labels)
        nodes[unmatched] = [
            self.linked.get(label, self.outside) for label in labels[unmatched].tolist()
        ]
        return nodes

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self.parent[nodes]
        while ((parents := self.parent[roots]) != roots).any():
            self.parent[roots] = self.parent[parents]
            self.parent[nodes] = roots = self.parent[parents]
        return roots

    def _apart(self, text_indices: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return self._roots(self.node[text_indices]) != self._roots(nodes)

    def _link(
        self, probe_batch: _TextBatch, pairs: np.ndarray, nodes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Verify and link each probe text's candidates in growing rounds, skipping connected ones."""
        longer, shorter, _ = pairs
        is_longer = self.cut.lengths[longer] > probe_batch.lengths[shorter]
        longer, shorter, _ = pairs[
            :, is_longer | (self.cut.ids[longer] > probe_batch.ids[shorter])
        ]
        attempt = expand_group_indices(np.diff(run_bounds(shorter)))[1]
        max_attempts = _INITIAL_ATTEMPTS
        pending = np.arange(len(attempt))
        while len(
            pending := pending[self._apart(longer[pending], nodes[shorter[pending]])]
        ):
            candidates = pending[attempt[pending] < max_attempts]
            pending = pending[attempt[pending] >= max_attempts]
            similar = candidates[
                self._are_similar(longer[candidates], probe_batch, shorter[candidates])
            ]
            max_attempts *= _INITIAL_ATTEMPTS
            for build_row, probe_row in zip(
                longer[similar].tolist(), shorter[similar].tolist(), strict=True
            ):
                low_root, high_root = sorted(
                    self._roots(np.array([self.node[build_row], nodes[probe_row]]))
                )
                if low_root == high_root:
                    continue
                label = int(probe_batch.labels[probe_row])
                if high_root == self.outside:
                    nodes[probe_batch.labels == label] = self.linked[label] = low_root
                else:
                    self.parent[high_root] = low_root
                yield self.cut.labels[build_row], label

    def _are_similar(
        self, longer: np.ndarray, probe_batch: _TextBatch, shorter: np.ndarray
    ) -> np.ndarray:
        def verify_pair(*pair: str | int) -> bool:
            return _share_short_segments(*pair, (self.width + 1) // 2) and self.test(
                *pair
            )

        build_rows, left = np.unique(longer, return_inverse=True)
        probe_rows, right = np.unique(shorter, return_inverse=True)
        texts = pa.concat_arrays(
            [self.cut.texts.take(build_rows), probe_batch.texts.take(probe_rows)]
        )
        return are_within_edits(
            texts, left, right + len(build_rows), self.allowed[longer], verify_pair
        )


class _SeedIndex:
    """A hash index of the build-side seeds.

    The single edit allowed in a seed preserves either the prefix of its second segment or a later
    piece, possibly shifted by one. Each seed therefore has four entries, each hashing the first
    segment together with one piece.

    A text with surplus seeds drops its most frequent ones, and its match threshold is lowered by
    the same number. From high to low bits, a key holds a hash, the text's rank, a duplicate flag
    and the entry's index within that text. Duplicate entries of a text are merged into one flagged
    entry that stores the repeat count instead of the index. Texts are ranked by connected
    component, so a probe text can skip the entries of its own component.

    Searches return candidate pairs as three rows: build text, probe text and match count.
    """

    def __init__(
        self,
        build_batch: _TextBatch,
        max_edits: np.ndarray,
        width: int,
        components: np.ndarray,
    ) -> None:
        self.width = width
        prefix_width = (width - 1) // 2
        suffix_width = (width - 2) // 2
        # Each piece is (offset, width, shifts). A segment too short to split is indexed on its own.
        pieces = [
            (width, prefix_width, [0]),
            (width + prefix_width + 1, suffix_width, [0, -1, 1]),
        ]
        self.pieces = pieces if suffix_width > 0 else [(0, width, [0])]
        self.order = np.argsort(components)
        self.group_starts = sizes_to_bounds(
            np.bincount(components, minlength=len(components) + 1)
        )
        self.lengths, self.allowed = (
            build_batch.lengths[self.order],
            max_edits[self.order],
        )
        self.most_allowed = int(max_edits.max())
        self.ids, self.rank_of_id = np.unique(
            build_batch.ids[self.order], return_index=True
        )
        self.needed, self.leftovers = (
            self.lengths // width - self.allowed,
            self.lengths % width,
        )
        self.number_bits = (4 * (int(self.lengths.max()) // width)).bit_length()
        # An entry with a unique hash can be skipped when probing with its own text.
        self.is_alone = np.zeros((len(components), 2**self.number_bits), bool)
        self.keys = self._without_commonest(build_batch.texts)
        self.keys.sort()
        self.shift = 32 - (len(self.keys) // 2 + 1).bit_length()
        # Each slot has a Bloom filter with four bits per entry, which rejects most probes early.
        self.marks = np.zeros(2**32 >> self.shift, np.uint32)
        self.bounds = np.zeros(len(self.marks) + 1, np.int32)
        self._fill_slots()

    def search(
        self, probe_batch: _TextBatch, chunk: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs for texts with few matches, and deferred probes for hot texts.

        Probes have three rows: text, position and hash. A hash that repeats within a text is
        returned once, with position -1.
        """
        text, position, hashes = probes = self._probes(probe_batch, chunk)
        start, sizes = self._slots(hashes)
        match_counts = np.bincount(text - chunk.start, sizes, chunk.stop - chunk.start)
        is_hot = match_counts > _HOT_MATCHES_PER_CHARACTER * probe_batch.lengths[chunk]
        hot_indices = np.flatnonzero(is_hot[text - chunk.start])
        sizes[hot_indices] = 0
        text_hashes = text[hot_indices] << 32 | hashes[hot_indices]
        _, first, counts = np.unique(text_hashes, return_index=True, return_counts=True)
        position[hot_indices[first[counts > 1]]] = -1
        return (
            self._pairs(probe_batch, probes, start, sizes),
            probes[:, hot_indices[first]],
        )

    def first_matches(self, probe_batch: _TextBatch, probes: np.ndarray) -> np.ndarray:
        """Return candidate pairs using only the first entry for each probe of a hot slot."""
        probes = probes[:, self._slots(probes[2])[1] > _HOT_SLOT_THRESHOLD]
        start = self._position(probes[2], self.group_starts[:1])
        return self._pairs(
            probe_batch, probes, start, np.minimum(len(self.keys) - start, 1)
        )

    def other_groups(
        self, probe_batch: _TextBatch, probes: np.ndarray, components: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of cross-component candidate pairs, each with the remaining probes."""
        text, _, hashes = probes
        start, sizes = self._slots(hashes)
        # Each probe scans two ranges of its slot: before and after its own component.
        endpoints = np.stack([start, *[start + sizes] * 3]).astype(np.int64)
        rank_bounds = self.group_starts[components[text] + np.arange(2)[:, None]]
        clustered = np.flatnonzero(
            (sizes > _HOT_SLOT_THRESHOLD) & (rank_bounds[1] - rank_bounds[0] > 1)
        )
        endpoints[1:3, clustered] = self._position(
            hashes[clustered], rank_bounds[:, clustered]
        )
        start = endpoints[::2]
        sizes = endpoints[1::2] - endpoints[::2]
        bounds = run_bounds(text)
        for texts in _batch_by_size(
            np.add.reduceat(sizes.sum(axis=0), bounds[:-1]), _MATCHES_PER_BATCH
        ):
            chunk = slice(bounds[texts.start], bounds[texts.stop])
            ranges = start[:, chunk].ravel(), sizes[:, chunk].ravel()
            yield self._pairs(
                probe_batch, np.tile(probes[:, chunk], 2), *ranges
            ), probes[:, chunk.stop :]

    def _probes(self, probe_batch: _TextBatch, chunk: slice) -> np.ndarray:
        """Return the text, position and hash of each probe that may match another indexed text."""
        ids = probe_batch.ids[chunk]
        lengths = probe_batch.lengths[chunk]
        codes, starts = _encode_with_wraparound(probe_batch.texts[chunk], lengths)
        nearest = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        indexed = np.flatnonzero(self.ids[nearest] == ids)
        ranks = self.rank_of_id[nearest[indexed]]
        size = starts[-1]
        ngrams = _NgramHashes(codes)
        seeds = np.arange(2**self.number_bits // 4)
        seed_positions = (
            starts[indexed, None] + self._places(ranks[:, None], seeds)
        ).ravel()
        segments = ngrams[self.width][:size] * _MULTIPLIERS[0]
        probes = []
        for piece, (offset, width, _) in enumerate(self.pieces):
            hashes = segments + ngrams[width][offset : offset + size]
            hashes *= _MULTIPLIERS[1]
            bits = self._bits(hashes)
            filters = self.marks.take(hashes >> self.shift, mode="wrap")
            filters &= bits
            may_match = filters == bits
            may_match[seed_positions[self.is_alone[ranks].ravel()[piece::4]]] = False
            hits = np.flatnonzero(may_match)
            text = np.repeat(
                np.arange(len(ids)), np.diff(np.searchsorted(hits, starts))
            )
            probes.append([text + chunk.start, hits - starts[text], hashes[hits]])
        return np.hstack(probes)

    def _pairs(
        self,
        probe_batch: _TextBatch,
        probes: np.ndarray,
        start: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the pairs that share enough seeds, given a key range for each probe."""
        probe, entry = self._matches(probes, start, sizes)
        text = probes[0][probe]
        position = probes[1][probe]
        rank, is_repeated, payload = self._of(entry)
        length_diff = self.lengths[rank] - probe_batch.lengths[text]
        shift = (self._places(rank, payload >> 2) - position) * (
            (position >= 0) & ~is_repeated
        )
        # Both the segment's shift and the remaining length difference count toward the edit limit.
        valid = np.flatnonzero(
            (length_diff >= 0)
            & (abs(shift) + abs(length_diff - shift) <= self.allowed[rank])
        )
        hits = np.sort(text[valid] << 32 | entry[valid])
        rank, is_repeated, payload = self._of(hits & (2**32 - 1))
        seed_counts = np.where(
            is_repeated, payload + 1, np.diff(hits >> 2, prepend=-1) > 0
        )
        bounds = run_bounds(hits >> self.number_bits + 1)
        candidates = np.flatnonzero(
            np.diff(sizes_to_bounds(seed_counts)[bounds])
            >= self.needed[rank[bounds[:-1]]]
        )
        first = bounds[candidates]
        return np.stack(
            [self.order[rank[first]], hits[first] >> 32, bounds[candidates + 1] - first]
        )

    def _matches(
        self, probes: np.ndarray, start: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match probes to entries by hash and, unless either is a repeat, approximate position."""
        (_, position, hashes), flag = probes, 2**self.number_bits
        probe = np.repeat(np.arange(len(sizes)), sizes)
        keys = self.keys.take(
            (start - sizes_to_bounds(sizes)[:-1]).take(probe) + np.arange(len(probe))
        )
        min_entry = np.maximum(position - self.most_allowed // 2, 0) // self.width << 2
        span = np.where(
            position < 0, flag, (self.most_allowed * 3 // 2 // self.width + 2) << 2
        )
        delta = (keys & (2**64 - 2**32 + 2 * flag - 1)) - _keys(
            hashes, min_entry
        ).take(probe)
        is_near = (delta < span.view(np.uint64).take(probe)) | (keys & flag > 0)
        hits = np.flatnonzero(is_near & (delta < 2 * flag))
        return probe[hits], keys[hits].view(np.int64) & (2**32 - 1)

    def _without_commonest(self, texts: pa.Array) -> np.ndarray:
        """Build the seed keys, dropping some frequent seeds and lowering `needed` accordingly."""
        chunks = _batch_by_size(self.lengths, _CHARACTERS_PER_BATCH)
        chunk_hashes = [
            self._hashes(texts.take(self.order[chunk]), chunk) for chunk in chunks
        ]
        keys = np.empty(sum(hashes.size for hashes in chunk_hashes), np.uint64)
        num_keys = 0
        shift = 32 - (len(keys) // _HOT_SLOT_THRESHOLD + 1).bit_length()
        counts = np.zeros(2**32 >> shift, np.int32)
        for hashes in chunk_hashes:
            np.add.at(counts, hashes[0] >> shift, np.int32(1))
        max_dropped = self.needed - np.maximum(
            np.minimum(self.needed, 2), self.needed // 2
        )
        for chunk in reversed(chunks):
            (rank, seed), hashes = (
                expand_group_indices(self.lengths[chunk] // self.width),
                chunk_hashes.pop(),
            )
            rank += chunk.start
            common = np.flatnonzero(
                (frequencies := counts.take(hashes[0] >> shift)) > _HOT_SLOT_THRESHOLD
            )
            common = common[np.lexsort([-frequencies[common], rank[common]])]
            common = common[
                expand_group_indices(np.diff(run_bounds(rank[common])))[1]
                < max_dropped[rank[common]]
            ]
            np.subtract.at(self.needed, rank[common], 1)
            retained = np.delete(np.arange(len(rank)), common)
            rank, seed = rank[retained], seed[retained]
            self.is_alone.view(np.uint32)[rank, seed] = 0x01010101
            entries = (rank << self.number_bits + 1 | seed << 2) + np.arange(
                len(hashes)
            )[:, None]
            keys[num_keys : num_keys + entries.size] = _keys(
                hashes.take(retained, axis=1), entries
            ).ravel()
            num_keys += entries.size
        return keys[:num_keys]

    def _hashes(self, texts: pa.Array, chunk: slice) -> np.ndarray:
        """Return the seed hashes for a range of text ranks, with one column per seed."""
        codes, starts = _encode_with_wraparound(texts, self.lengths[chunk])
        text, seed = expand_group_indices(self.lengths[chunk] // self.width)
        positions = starts[text] + self._places(text + chunk.start, seed)
        ngrams = _NgramHashes(codes)
        segments = ngrams[self.width][positions] * _MULTIPLIERS[0]
        hashes = [
            (segments + ngrams[width][offset + shift :][positions]) * _MULTIPLIERS[1]
            for offset, width, shifts in self.pieces
            for shift in shifts
        ]
        return np.stack(hashes)

    def _fill_slots(self) -> None:
        """Deduplicate sorted keys per text, and set uniqueness flags, slot filters and bounds."""
        num_keys, step = 0, _CHARACTERS_PER_BATCH
        splits = np.searchsorted(self.keys, self.keys[step::step] >> 32 << 32)
        for keys in np.split(self.keys, np.unique(splits[splits > 0])):
            duplicates = np.flatnonzero((keys[1:] ^ keys[:-1]) >> 32 == 0)
            rank, _, entry_index = self._of(
                keys[[duplicates, duplicates + 1],].view(np.int64) & (2**32 - 1)
            )
            self.is_alone[rank, entry_index] = False
            duplicates = duplicates[rank[0] == rank[1]]
            duplicate_bounds = run_bounds(duplicates - np.arange(len(duplicates)))
            first = duplicates[duplicate_bounds[:-1]]
            repeats = np.diff(duplicate_bounds).view(np.uint64)
            keys[first] = (
                keys[first] >> self.number_bits | 1
            ) << self.number_bits | repeats
            keys = np.delete(keys, duplicates + 1)
            self.keys[num_keys : num_keys + len(keys)], hashes = keys, (
                keys >> 32
            ).astype(np.uint32)
            bounds = run_bounds(hashes >> self.shift)
            slots = (hashes[bounds[:-1]] >> self.shift).astype(np.int64)
            self.marks[slots] |= np.bitwise_or.reduceat(self._bits(hashes), bounds[:-1])
            self.bounds[1:][slots] = num_keys + bounds[1:]
            num_keys += len(keys)
        self.keys = self.keys[:num_keys]
        np.maximum.accumulate(self.bounds, out=self.bounds)

    def _places(self, rank: np.ndarray, seed: np.ndarray) -> np.ndarray:
        """Return seed offsets. The `length % width` remainder belongs to the first segment."""
        return self.leftovers[rank] + seed * self.width

    def _slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and key count of each hash's slot."""
        start = self.bounds.take(slots := hashes >> self.shift)
        return start, self.bounds.take(slots + 1) - start

    def _position(self, hashes: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, _keys(hashes, rank << self.number_bits + 1))

    def _of(self, entry: np.ndarray) -> tuple[np.ndarray, ...]:
        """Unpack the low 32 key bits into rank, duplicate flag, and entry index or repeat count."""
        flag = 2**self.number_bits
        return entry >> self.number_bits + 1, entry & flag > 0, entry & flag - 1

    @staticmethod
    def _bits(hashes: np.ndarray) -> np.ndarray:
        hash_bytes = (hashes * _MULTIPLIERS[0]).view(np.uint8)
        hash_bytes &= 7
        return np.left_shift(1, hash_bytes, out=hash_bytes).view(np.uint32)
