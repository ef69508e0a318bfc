"""Tests for fingerprints: agreement with a byte-by-byte reference and similarity after edits."""

from itertools import count
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_extra_columns_survive, documents, text_of
from tests.support import create_df, rows
from tierwatch.llm.arrays import mix64
from tierwatch.llm.fingerprints import (
    LETTERS,
    ROLLING_BASE,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)


def reference_fingerprint(text):
    data, state, states = (text or "").encode(), 0, []
    for byte_in, byte_out in zip(data, bytes(16) + data, strict=False):
        state = (state * ROLLING_BASE + byte_in - byte_out * ROLLING_BASE**16) % 2**64
        states.append(state)
    hashes = mix64(np.array(states, np.uint64)).tolist()

    def compute_digest(level):
        digest, start = "", 0
        for end, rolling_hash in enumerate(hashes, 1):
            if rolling_hash >> (64 - level) == 0 or end == len(data):
                digest = digest + LETTERS[crc32(data[start:end]) % 64]
                start = end
        return digest

    level = next(level for level in count() if len(compute_digest(level)) <= 64)
    return f"{2**level}:{compute_digest(level)}:{compute_digest(level + 1)}"


def test_fingerprints_match_rolling_hash_reference(spark):
    texts = [None, "", "a", "a", "😀" * 16, "x" * 65, "ab " * 3000, "\0" * 200]
    texts += [text_of(size, size) for size in (11, 50, 400, 5000)]
    docs = documents(spark, [(None, text) for text in texts]).withColumn(
        "fingerprint", F.lit(0)
    )

    result = with_fingerprints(docs).collect()

    assert [row.fingerprint for row in result] == [
        reference_fingerprint(text) for text in texts
    ]
    assert result[0].fingerprint == "1::"
    assert_extra_columns_survive(result)
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_similarity_is_robust_to_edits_across_positions_and_text_lengths(spark):
    pairs = []
    for size in (60, 300, 2000, 200_000):
        text, other = text_of(size, size), text_of(size + 1, size)
        tenth = len(text) // 10
        edits = [
            other[:tenth] + text,
            text[: 4 * tenth] + text[5 * tenth :],
            text + other[:tenth],
        ]
        pairs += [("edited", text, edit) for edit in edits]
        pairs += [("same", text, text), ("other", text, other)]
    df = create_df(spark, "kind string, a string, b string", pairs)

    result = rows(
        df.select("kind", fingerprint_similarity(fingerprint("a"), fingerprint("b")))
    )

    bounds = {"same": (1, 1), "edited": (0.7, 0.99), "other": (0, 0.2)}
    assert all(bounds[kind][0] <= score <= bounds[kind][1] for kind, score in result)


def test_compares_only_compatible_block_sizes(spark):
    expected = {
        "4:ABCX:XY": 0.75,
        "8:EX:Z": 0.5,
        "2:ZZZZZZ:ABC": 0.75,
        "16:EF:EF": 0,
        None: None,
    }
    df = create_df(spark, "other string", [(other,) for other in expected])
    query = F.lit("4:ABCD:EF")
    for score in (
        fingerprint_similarity(query, "other"),
        fingerprint_similarity("other", query),
    ):
        assert dict(rows(df.select("other", score))) == pytest.approx(expected)
