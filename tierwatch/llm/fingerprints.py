"""Compact fuzzy-hash fingerprints that remain similar when a text is edited.

Implements context-triggered piecewise hashing (Kornblum, "Identifying almost identical files using
context triggered piecewise hashing", 2006). A rolling hash of the last 16 bytes triggers a piece
boundary once per block size on average, regardless of offset, and each piece hashes to one Base64
character. The format is `block size:digest:digest at twice the block size`. The block size is the
smallest power of two that gives at most 64 pieces, so the digest always covers the whole text.
"""

import string
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.arrays import mix64
from tierwatch.llm.documents import sanitize_text, with_struct_fields

WINDOW_BYTES = 16
ROLLING_BASE = 1_099_511_628_211
MAX_PIECES = 64
LETTERS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def with_fingerprints(docs_df: DataFrame) -> DataFrame:
    """Add the `fingerprint` of each row's full `text`, replacing any column of that name.

    The fingerprint depends only on the text, so duplicate rows get the same value, and its length
    is bounded. Null text is treated as empty and yields `1::`. Empty input produces empty output.
    """
    return with_struct_fields(
        docs_df, F.struct(fingerprint("text").alias("fingerprint"))
    )


def fingerprint(text: str | Column) -> Column:
    """Compute the fingerprint of a text column."""

    @F.arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array([_fingerprint(value.as_py()) for value in encoded], pa.string())

    return piecewise_hash(sanitize_text(text))


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is the highest `1 - edit distance / longer length` across their shared block sizes.
    Fingerprints whose block sizes differ by more than a factor of two share none and score 0.
    """
    left, right = F.split(left, ":"), F.split(right, ":")
    ratio = left[0].cast("long") / right[0].cast("long")

    def digest_similarity(left_index: int, right_index: int) -> Column:
        max_length = F.greatest(
            F.length(left[left_index]), F.length(right[right_index]), F.lit(1)
        )
        return 1 - F.levenshtein(left[left_index], right[right_index]) / max_length

    return (
        F.when(ratio == 1, F.greatest(digest_similarity(1, 1), digest_similarity(2, 2)))
        .when(ratio == 2, digest_similarity(1, 2))
        .when(ratio == 0.5, digest_similarity(2, 1))
        .when(ratio.isNotNull(), 0.0)
    )


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Compute the polynomial hash of the window ending at each byte by doubling the width."""
    hashes = np.frombuffer(bytes(WINDOW_BYTES - 1) + data, np.uint8).astype(np.uint64)
    width = 1
    while width < WINDOW_BYTES:
        hashes = (
            hashes[:-width] * np.uint64(pow(ROLLING_BASE, width, 2**64))
            + hashes[width:]
        )
        width *= 2
    return mix64(hashes)


def _fingerprint(data: bytes) -> str:
    # Skip the last byte: it always ends the final piece, regardless of its hash.
    hashes = _rolling_hashes(data[:-1])
    level = 0
    if len(hashes) >= MAX_PIECES:
        cutoff_hash = int(np.partition(hashes, MAX_PIECES - 1)[MAX_PIECES - 1])
        level = 65 - cutoff_hash.bit_length()
    return f"{2**level}:{_piecewise_digest(data, hashes, level)}:{_piecewise_digest(data, hashes, level + 1)}"


def _piecewise_digest(data: bytes, hashes: np.ndarray, level: int) -> str:
    """Return one character per piece, splitting at hashes with `level` leading zero bits."""
    ends = np.flatnonzero(hashes <= np.uint64((2**64 - 1) >> level)) + 1
    pieces = pairwise([0, *ends.tolist(), len(data)]) if data else ()
    return "".join(
        [LETTERS[crc32(data[start:end]) % len(LETTERS)] for start, end in pieces]
    )
