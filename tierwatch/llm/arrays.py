"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are about 20x the size of the text and are fastest when they fit in CPU cache.
_SLICE_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudo-random odd multipliers, invertible modulo any power of two."""
    return mix64(np.arange(count)) | np.uint64(1)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes to each element's group index and position in its group."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_bounds(sizes)[group_idx]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_sums(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group of 64-bit hashes modulo 2**64. Empty groups sum to 0."""
    prefix_sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def distinct_per_group(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each group of hashes. Returns the values and their new bounds."""
    sorted_hashes = hashes.copy()
    for start, end in pairwise(bounds.tolist()):
        sorted_hashes[start:end].sort()
    is_first = np.ones(len(sorted_hashes) + 1, dtype=bool)
    is_first[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_first[bounds] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return sorted_hashes[unique_idx], np.searchsorted(unique_idx, bounds)


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one Arrow binary value."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(row_bytes), len(matrix), buffers).cast(
        pa.binary()
    )


def from_binary(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode the output of `to_binary` into a matrix. Requires at least one value."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)


def text_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Return row slices of about `slice_bytes` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    bounds = run_bounds(sizes_to_bounds(sizes)[:-1] // slice_bytes)
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Batches:
    """Split record batches so that each has about `slice_bytes` in its `text` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]
