"""Tests comparing the batched edit distance check with per-pair edit distances."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tierwatch.llm.edit_bands import are_within_edits
from tierwatch.llm.fuzzy_lines import edit_distance, is_within_edits


def assert_matches_edit_distance(texts):
    pairs = np.array(list(combinations(range(len(texts)), 2)), int).reshape(-1, 2)
    distances = np.array([edit_distance(texts[a], texts[b]) for a, b in pairs], int)
    for max_edits in (distances, distances - 1, distances // 2):
        result = are_within_edits(
            pa.array(texts, pa.string()), *pairs.T, max_edits, is_within_edits
        )
        assert result.tolist() == (distances <= max_edits).tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0😀", max_size=150), max_size=8))
def test_matches_edit_distance_for_arbitrary_texts(texts):
    assert_matches_edit_distance(texts)


def test_matches_edit_distance_for_near_duplicates_of_varying_length():
    # Synthetic data: random strings and progressively corrupted copies.
    rng, texts = Random(1), []
    for length in (63, 64, 65, 500, 5000, 5001):
        chars = rng.choices("abcdé", k=length)
        for _ in range(3):
            texts.append("".join(chars))
            for _ in range(length // 15):
                pos = rng.randrange(len(chars))
                chars[pos : pos + rng.randrange(2)] = rng.choice(["", "a", "b"])
    assert_matches_edit_distance(texts)
