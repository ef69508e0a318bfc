"""Vectorized edit distance threshold checks for batches of text pairs.

Only the diagonals of the distance matrix that are reachable within the edit limit are computed,
using one bit each (Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit
distances", 2003). The bands of many pairs are packed into one integer and updated together.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tierwatch.llm.arrays import sizes_to_bounds, run_bounds

# Returns whether the edit distance between two texts is at most the given limit.
EditPredicate = Callable[[str, str, int], bool]

_COLUMNS = 64
_CHARACTER_BUCKETS = 64
_PAIRS_PER_BATCH = 2**14
_BAND_BYTES_PER_BATCH = 2**13
_MAX_CELLS = 2**24


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text as an array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def are_within_edits(
    texts: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
    max_edits: np.ndarray,
    fallback: EditPredicate,
) -> np.ndarray:
    """Return a mask of the pairs `texts[left]`, `texts[right]` that are within `max_edits` edits.

    Very long pairs do not benefit from batching and go to `fallback`, which may have fast paths.
    """
    text_indices, pairs = np.unique(np.concatenate([left, right]), return_inverse=True)
    strings = texts.take(text_indices).to_numpy(False)
    padding = "\0" * _COLUMNS
    pairs = pairs.reshape(2, -1)
    codes = code_points("\0".join([padding, *strings, padding]))
    codes = codes.astype(np.min_scalar_type(codes.max()))
    lengths = np.array([len(text) for text in strings], np.int64)
    ends = sizes_to_bounds(lengths + 1)[1:] + len(padding)
    is_within = np.zeros(len(max_edits), bool)
    pairs = np.where(lengths[pairs[0]] < lengths[pairs[1]], pairs[::-1], pairs)
    counts = _character_counts(codes[len(padding) + 1 : -len(padding)], lengths + 1)
    for batch in np.array_split(
        np.argsort(max_edits), len(max_edits) // _PAIRS_PER_BATCH + 1
    ):
        # Each excess occurrence of a character in the longer text requires an edit.
        min_edits = np.maximum(
            counts[pairs[0, batch]] - counts[pairs[1, batch]], 0
        ).sum(axis=1)
        batch = batch[min_edits <= max_edits[batch]]
        end = ends[pairs[:, batch]]
        length = lengths[pairs[:, batch]]
        limits = max_edits[batch]
        prefix_len = _common_prefix_lengths(codes, end - length, length[1])
        suffix_len = _common_prefix_lengths(
            codes[::-1], len(codes) - end, length[1] - prefix_len
        )
        start, (rows, columns) = (
            end - length + prefix_len,
            length - prefix_len - suffix_len,
        )
        is_within[batch], is_long = rows <= limits, columns * limits > _MAX_CELLS
        for pair in batch[(rows > limits) & is_long]:
            is_within[pair] = fallback(
                strings[pairs[0, pair]], strings[pairs[1, pair]], int(max_edits[pair])
            )
        for chunk in _batch_by_band_width(
            np.flatnonzero((rows > limits) & ~is_long), limits
        ):
            bands = start[:, chunk], end[:, chunk], columns[chunk], limits[chunk]
            is_within[batch[chunk]] = _check_banded_distances(codes, *bands)
    return is_within


def _character_counts(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a bucketed character histogram for each of the concatenated texts."""
    buckets = np.repeat(np.arange(len(lengths)) * _CHARACTER_BUCKETS, lengths)
    buckets += codes & (_CHARACTER_BUCKETS - 1)
    return (
        np.bincount(buckets, minlength=len(lengths) * _CHARACTER_BUCKETS)
        .astype(np.int32)
        .reshape(-1, _CHARACTER_BUCKETS)
    )


def _batch_by_band_width(pairs: np.ndarray, max_edits: np.ndarray) -> list[np.ndarray]:
    """Batch pairs sorted by `max_edits`, splitting when a batch fills or the band width doubles."""
    sizes = _band_bytes(max_edits[pairs])
    bounds = run_bounds(
        sizes_to_bounds(sizes)[:-1] // _BAND_BYTES_PER_BATCH + np.frexp(sizes)[1]
    )
    return [pairs[start:end] for start, end in pairwise(bounds.tolist())]


def _band_bytes(max_edits: np.ndarray) -> np.ndarray:
    """Return the bytes needed for `max_edits + 1` diagonals and a guard bit that stops carries."""
    return (max_edits + 1) // 8 + 1


def _common_prefix_lengths(
    codes: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of `starts`, capped at `max_lengths`."""
    windows = sliding_window_view(codes, _COLUMNS)
    lengths = np.zeros_like(max_lengths)
    active = np.arange(len(max_lengths))
    while len(active):
        left, right = windows[starts[:, active] + lengths[active]]
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), _COLUMNS)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _check_banded_distances(
    codes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    num_columns: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Check that each pair's final diagonal stays within `max_edits` for `num_columns` columns.

    Rows correspond to the longer text. Both texts are padded with zeros, which adds no edits.
    """

    def low_bits_mask(num_bits: np.ndarray) -> np.ndarray:
        return np.packbits(
            np.arange(8 * num_bytes) < num_bits[:, None], axis=1, bitorder="little"
        )

    def count_to_final(deltas: np.ndarray) -> np.ndarray:
        return np.bitwise_count(deltas[active] & above_final[active]).sum(
            axis=1, dtype=np.int64
        )

    num_bytes = int(_band_bytes(max_edits).max())
    length_diff = np.subtract(*(ends - starts))
    upper_width = (max_edits - length_diff) // 2
    band = low_bits_mask(np.full(len(length_diff), 8 * num_bytes - 1))
    above_final = low_bits_mask(upper_width + length_diff)
    vert_pos = band ^ low_bits_mask(upper_width)
    vert_neg = low_bits_mask(upper_width)
    first_dist, final_dist, active, offset = (
        upper_width.copy(),
        length_diff.copy(),
        np.arange(len(length_diff)),
        0,
    )
    while len(active):
        positions = np.arange(offset, offset + _COLUMNS + 8 * num_bytes - 1)[:, None]
        row_indices = np.clip(
            (starts[0] - upper_width)[active] + positions, 0, ends[0, active]
        )
        column_indices = np.minimum(
            starts[1, active] + positions[:_COLUMNS], ends[1, active]
        )
        vert_pos[active], vert_neg[active], zero_cost_steps = _advance_band_state(
            _matches(codes[row_indices], codes[column_indices]),
            band[active],
            vert_pos[active],
            vert_neg[active],
        )
        first_dist[active] += _COLUMNS - zero_cost_steps[:, 0]
        final_dist[active] = (
            first_dist[active] + count_to_final(vert_pos) - count_to_final(vert_neg)
        )
        offset += _COLUMNS
        active = active[
            (final_dist[active] <= max_edits[active]) & (offset < num_columns[active])
        ]
    return final_dist <= max_edits


def _matches(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return a bitmask per column and pair, marking the diagonals where the characters match."""
    diagonals = sliding_window_view(rows, len(columns), axis=0).swapaxes(1, 2)
    matches = np.zeros((len(diagonals) // 8, *columns.shape), np.uint8)
    for bit in reversed(range(8)):
        matches += matches
        matches += (diagonals[bit::8] == columns).view(np.uint8)
    return np.ascontiguousarray(matches.transpose(1, 2, 0))


def _advance_band_state(
    match_masks: np.ndarray, *state: np.ndarray
) -> list[np.ndarray]:
    """Return the updated +1/-1 vertical deltas and the first diagonal's zero-cost step count."""
    shape, zero_cost_steps = state[0].shape, 0
    band, vert_pos, vert_neg = (
        int.from_bytes(bits.tobytes(), "little") for bits in state
    )
    first_diagonal = band & ~(band << 1)
    for column in match_masks:
        matches = int.from_bytes(column.tobytes(), "little")
        diag_zero = (
            ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
        ) & band
        horiz_pos = vert_neg | (diag_zero | vert_pos) ^ band
        diag_shifted = diag_zero >> 1 & band
        vert_pos, vert_neg = (
            vert_pos & diag_zero | (diag_shifted | horiz_pos) ^ band,
            diag_shifted & horiz_pos,
        )
        zero_cost_steps += diag_zero & first_diagonal
    packed = (
        bits.to_bytes(state[0].size, "little")
        for bits in (vert_pos, vert_neg, zero_cost_steps)
    )
    return [np.frombuffer(bits, np.uint8).reshape(shape) for bits in packed]
