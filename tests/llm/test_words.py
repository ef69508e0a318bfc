"""Test word tokenization on Arrow buffers against a Python regex reference."""

import re
import string

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tierwatch.llm.arrays import distinct_per_group, text_slices
from tierwatch.llm.words import plain_words, spaced_words

TEXTS = st.lists(
    st.none() | st.text("aAbé😀İ.—«\0 \t\n\r\x0b", max_size=40), min_size=1
)


def words_by_offsets(words, texts):
    word_indices = np.arange(len(words.starts))
    spans = zip(words.owners(), *words.offsets(word_indices, word_indices), strict=True)
    return [
        (text_index, texts[text_index][start:end]) for text_index, start, end in spans
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_offsets_match_regex_tokenization(texts):
    for tokenize, delimiters in (
        (spaced_words, ""),
        (plain_words, f"{string.punctuation}—«"),
    ):
        word_lists = [
            re.findall(rf"[^\s{re.escape(delimiters)}]+", text or "") for text in texts
        ]
        expected = [(n, word) for n, words in enumerate(word_lists) for word in words]
        assert (
            words_by_offsets(tokenize(pa.array(["cut off", *texts])[1:]), texts)
            == expected
        )


def test_hashes_match_only_for_identical_words():
    words = ["a", "a\0", "abcdefgh", "abcdefghi", "abcdefghj"]
    words += ["x" * 16 + "y", "x" * 8 + "y" + "x" * 8]
    hashes = (
        spaced_words(pa.array([" ".join(words), "\n".join(words[::-1])]))
        .hashes()
        .tolist()
    )
    assert len(set(hashes)) == len(words) and hashes == hashes[::-1]


def test_deduplicates_within_groups_only():
    values, bounds = distinct_per_group(
        np.array([3, 1, 3, 3, 3, 7]), np.array([0, 3, 3, 6, 6])
    )
    assert (values.tolist(), bounds.tolist()) == ([1, 3, 3, 7], [0, 2, 2, 4, 4])


def test_slices_cover_all_rows_without_splitting_texts():
    slices = text_slices(pa.array(["a", None, "b" * 5000, "", "c"]), slice_bytes=1000)
    assert [(s.start, s.stop) for s in slices] == [(0, 3), (3, 4), (4, 5)]
