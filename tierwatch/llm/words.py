"""Vectorized word tokenization and hashing that avoids allocating a string per word."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierwatch.llm.arrays import (
    sizes_to_bounds,
    expand_group_indices,
    group_sums,
    mix64,
)

_SPACE = ord(" ")
_PADDING = b" " * 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def _make_space_translation(characters: str) -> bytes:
    return bytes.maketrans(characters.encode(), b" " * len(characters))


_WHITESPACE_TO_SPACE = _make_space_translation(string.whitespace)
_PUNCTUATION_TO_SPACE = _make_space_translation(string.whitespace + string.punctuation)

# UTF-8 patterns for Latin-1 symbols, general punctuation (with typographic spaces) and CJK punctuation.
_MULTIBYTE_PUNCTUATION = (
    (re.compile(rb"\xc2[\x80-\xbf]"), b"  "),
    (re.compile(rb"\xe2\x80[\x80-\xbf]"), b"   "),
    (re.compile(rb"\xe3\x80[\x80-\x9f]"), b"   "),
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges in a shared buffer.

    Text `i` starts at byte `text_starts[i]` and contains words `bounds[i]:bounds[i + 1]`.
    `data` is `source` with every delimiter byte replaced by a space.
    """

    source: bytes
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_ranges(self.starts, self.ends - self.starts)

    def hash_ranges(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_ranges = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_ranges] - 1) // 8
        group_idx, chunk_idx = expand_group_indices(n_tail_chunks)
        range_idx = long_ranges[group_idx]
        offset = 8 * (chunk_idx + 1)
        tail_chunks = (
            chunks[starts[range_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - offset, 8)]
        )
        hashes[long_ranges] += group_sums(
            mix64(tail_chunks + mix64(offset)), sizes_to_bounds(n_tail_chunks)
        )
        return hashes + lengths.view(np.uint64)

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return text-relative start and end code point offsets for the word spans `first` to `last`."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.source, np.uint8) & 0xC0 == 0x80
        )

        def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_offsets = to_code_points(
            self.text_starts[np.searchsorted(self.bounds, first, "right") - 1]
        )
        return (
            to_code_points(self.starts[first]) - text_offsets,
            to_code_points(self.ends[last]) - text_offsets,
        )


def spaced_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation. Nulls yield no words."""
    source, text_starts = _concat_texts(texts)
    return _split_on_spaces(source, source.translate(_WHITESPACE_TO_SPACE), text_starts)


def plain_words(texts: pa.Array) -> Words:
    """Lowercase texts and split them on whitespace and punctuation. Nulls yield no words."""
    source, text_starts = _concat_texts(pc.utf8_lower(texts))
    normalized = source.translate(_PUNCTUATION_TO_SPACE)
    for pattern, replacement in _MULTIBYTE_PUNCTUATION:
        normalized = pattern.sub(replacement, normalized)
    return _split_on_spaces(source, normalized, text_starts)


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by a space, and return the buffer and their start offsets."""
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    text_starts = sizes_to_bounds(pc.binary_length(delimited).to_numpy())
    return (
        delimited.buffers()[2][: text_starts[-1]].to_pybytes() + _PADDING,
        text_starts,
    )


def _split_on_spaces(
    source: bytes, normalized: bytes, text_starts: np.ndarray
) -> Words:
    data = np.frombuffer(normalized, np.uint8)
    word_boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    return Words(
        source, data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )
