"""Tests for fuzzy line deduplication, verified by brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations, product
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_survive,
    documents,
    random_words,
    replace_words,
    reference_components,
    text_of,
)
from tests.support import assert_same_rows, create_df, record_results, rows
from tierwatch.llm import edit_join, fuzzy_lines
from tierwatch.llm.edit_join import similarity_edges
from tierwatch.llm.fuzzy_lines import (
    SimHash,
    dedup_lines,
    drop_repeated_lines,
    edit_distance,
    is_within_edits,
)
from tierwatch.llm.words import plain_words


def reference_edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for char in left:
        row = [prev_row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (char != right_char), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
        prev_row = row
    return prev_row[-1]


def simhashes(lines):
    words = plain_words(pa.array(lines))
    return SimHash().signatures(words.hashes(), words.bounds)


@settings(deadline=None, database=None)
@given(st.text("ab😀", max_size=80), st.text("ab😀", max_size=80))
def test_edit_distance_matches_reference(left, right):
    assert edit_distance(left, right) == reference_edit_distance(left, right)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(*[st.sampled_from(["", " ", "a ", "b ", "ab"])] * 2), max_size=20
    )
)
def test_word_level_fast_path_is_exact(fragment_pairs):
    left, right = ("".join(pair[side] for pair in fragment_pairs) for side in (0, 1))
    distance = reference_edit_distance(left, right)
    assert is_within_edits(left, right, distance)
    assert not is_within_edits(left, right, distance - 1)


@pytest.mark.parametrize(
    "words",
    [random_words(1, 1500), random_words(1, 50) * 30],
    ids=["varied", "repetitive"],
)
def test_long_line_fast_path_is_exact(words):
    left = replace_words(words)
    right = replace_words(words[3:], *range(0, 1500, 37))
    distance = edit_distance(left, right)
    assert is_within_edits(left, right, distance)
    assert not is_within_edits(left, right, distance - 1)


@pytest.mark.parametrize("size", [40, 1000])
def test_simhash_hamming_distance_approximates_angular_distance(size):
    word_sets = [[f"{n}w{i}" for i in range(size)] for n in range(40)]
    original_hashes = simhashes([replace_words(words) for words in word_sets])
    edited_hashes = simhashes(
        [replace_words(words, *range(size // 10)) for words in word_sets]
    )
    hamming_ratio = np.bitwise_count(original_hashes ^ edited_hashes).mean() / 32
    assert hamming_ratio == pytest.approx(np.arccos(0.9) / np.pi, rel=0.1)


@pytest.mark.parametrize(
    ("session", "slice_rows"), [("spark", 2048), ("spark_at_scale", 4)]
)
def test_keeps_first_line_of_each_connected_component(request, session, slice_rows):
    words = random_words(1, 60)
    # Word order does not affect SimHash, so only edit distance distinguishes reordered lines.
    lines = [replace_words(words, pos) for pos in range(0, 60, 3)]
    lines += [
        " ".join(words[shift:] + words[:shift]) for shift in (2, 4, 6, 20, 30, 40, 41)
    ]
    lines += [text_of(seed % 12, 8) for seed in range(100, 121)]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if 10 * edit_distance(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))
    ]
    is_kept = [
        n == root for n, root in reference_components(range(len(lines)), edges).items()
    ]
    line_ids_by_doc = [range(start, start + 4) for start in range(0, len(lines), 4)]
    texts = ["\n".join(lines[n] for n in ids) for ids in line_ids_by_doc]
    docs = documents(request.getfixturevalue(session), enumerate(texts))

    result = dedup_lines(docs, slice_rows=slice_rows)

    assert sum(is_kept[:27]) == 4
    assert rows(result.orderBy("doc_id"), "text", "n_lines", "removed_lines") == [
        (
            "\n".join(lines[n] for n in ids if is_kept[n]),
            4,
            [n % 4 for n in ids if not is_kept[n]],
        )
        for ids in line_ids_by_doc
    ]


def test_removes_similar_lines_regardless_of_word_overlap(spark):
    # One synthetic typo per word puts the line exactly at the similarity threshold.
    words = ["".join(random_words(seed, 3))[:9] for seed in range(30)]
    originals = [" ".join(words) + "s", "strawberry", "blueberry"]
    variants = [
        " ".join(f"{word[:4]}x{word[5:]}" for word in words) + "s",
        "strawbery",
        "bluebery",
    ]
    docs = documents(spark, enumerate(["\n".join(originals), "\n".join(variants)]))
    assert [
        row.removed_lines for row in dedup_lines(docs).sort("doc_id").collect()
    ] == [[], [0, 1]]


@pytest.mark.parametrize(
    ("similarity", "slice_characters"), [("0.9", 700), ("0.6", 10**6)]
)
def test_exact_join_components_match_brute_force(spark, similarity, slice_characters):
    # Synthetic data: random strings and corrupted copies.
    rng, max_edit_ratio, texts = Random(1), 1 - Fraction(similarity), set()
    for length in range(1, 130, 2):
        chars = rng.choices("abcdé😀", k=length)
        for _ in range(4):
            texts.add("".join(chars))
            for _ in range(int(length * max_edit_ratio) + rng.randrange(2)):
                pos = rng.randrange(len(chars) + 1)
                n_removed, replacement = rng.choice([(1, ""), (1, "x"), (0, "x")])
                chars[pos : pos + n_removed] = replacement
    texts = sorted(texts - {""})
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(texts), 2)
        if edit_distance(left, right) <= max_edit_ratio * max(len(left), len(right))
    ]
    schema = "id long, label long, length int, text string"
    df = create_df(
        spark, schema, [(n, n, len(text), text) for n, text in enumerate(texts)]
    )

    result = similarity_edges(
        df, df, 1 - max_edit_ratio, is_within_edits, slice_characters
    ).collect()

    nodes = range(len(texts))
    assert edges and reference_components(nodes, result) == reference_components(
        nodes, edges
    )


def test_exact_join_limits_each_shuffle_to_roughly_input_size(spark, monkeypatch):
    # Synthetic data: equal-length random strings, each with a corrupted copy.
    rng = Random(2)
    originals = ["".join(rng.choices("abcdefgh", k=36)) for _ in range(100)]
    texts = [*originals, *(f"xx{text[1:-1]}" for text in originals)]
    schema = "id long, label long, length int, text string"
    df = create_df(
        spark, schema, [(n, n, len(text), text) for n, text in enumerate(texts)]
    )
    shuffles = record_results(monkeypatch, edit_join, "_tiled")

    result = similarity_edges(df, df, Fraction("0.9"), is_within_edits, 2400).collect()

    assert reference_components(range(200), result) == {n: n % 100 for n in range(200)}
    assert len(shuffles) > 1 and max(
        tiled_df.count() for tiled_df in shuffles
    ) <= 1.25 * len(texts)


def assert_exact_join_is_complete(spark, texts, predicate):
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(texts), 2)
        if 10 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    schema = "id long, label long, length int, text string"
    df = create_df(
        spark, schema, [(n, n, len(text), text) for n, text in enumerate(texts)]
    )

    result = similarity_edges(df, df, Fraction("0.9"), predicate).collect()

    expected = reference_components(range(len(texts)), edges)
    assert 1 < len(set(expected.values())) < len(texts)
    assert reference_components(range(len(texts)), result) == expected


@pytest.mark.parametrize(
    "passage", [text_of(1, 50), "so on " * 50], ids=["varied", "repetitive"]
)
def test_exact_join_avoids_per_pair_checks_for_lines_with_shared_passage(
    spark, passage
):
    # Synthetic data: random prefixes sized to put the lines near the similarity threshold.
    rng = Random(3)
    sizes = range(len(passage) // 10, len(passage) // 10 + 40)
    texts = [
        "".join(rng.choices("abcdefgh", k=size)) + passage for size in [*sizes] * 3
    ]

    def fail_if_called(*_):
        raise AssertionError("a pair was tested by itself")

    assert_exact_join_is_complete(spark, texts, fail_if_called)


@pytest.mark.parametrize(
    "edit", [(1, "x"), (1, ""), (0, "x")], ids=["swap", "drop", "add"]
)
def test_exact_join_finds_near_duplicates_from_any_intact_segment(spark, edit):
    # Synthetic data: random strings and copies corrupted in nine of their ten segments.
    rng, (n_removed, replacement), texts = Random(4), edit, []
    for intact_segment, offset in product(range(10), (0, 3, 4, 8)):
        chars = rng.choices("abcdefgh", k=90)
        texts.append("".join(chars))
        for pos in reversed(range(offset, 90, 9)):
            if pos // 9 != intact_segment:
                chars[pos : pos + n_removed] = replacement
        texts.append("".join(chars))

    assert_exact_join_is_complete(spark, texts, is_within_edits)


def test_simhash_join_excludes_lines_without_duplicates_or_candidates(
    spark, monkeypatch
):
    original_signature_pools = fuzzy_lines.signature_pools
    row_counts = []

    def signature_pools_spy(lines, *args):
        row_counts.append(lines.count())
        return original_signature_pools(lines, *args)

    monkeypatch.setattr(fuzzy_lines, "signature_pools", signature_pools_spy)
    rng = Random(5)
    lines = ["".join(rng.choices("abcdefgh ", k=80)) for _ in range(50)]

    result = dedup_lines(documents(spark, [(1, "\n".join([*lines, lines[7]]))]))

    assert row_counts == [1]
    assert result.first().removed_lines == [50]


def test_deletes_intermediate_tables_before_rewriting_texts(spark, monkeypatch):
    staged_dfs = record_results(monkeypatch, fuzzy_lines, "stage")

    result = dedup_lines(documents(spark, [(1, "once\nOnce!")]))

    large_dfs = [df for df in staged_dfs if {"signature", "text"} & set(df.columns)]
    files = [Path(urlparse(file).path) for df in large_dfs for file in df.inputFiles()]
    assert files and not any(file.exists() for file in files)
    assert rows(result, "text") == [("once",)]


def test_handles_edge_case_documents(spark):
    long_words = random_words(5, 30_000)
    cases = [
        ((None, "No id comes first"), "No id comes first"),
        (
            (1, "Join now!\n\n---\nown\nJOIN  — now\r\n---\n"),
            "Join now!\n\n---\nown\n---\n",
        ),
        ((2, "no id comes first\ntwice"), "twice"),
        ((2, "one id, another text"), "one id, another text"),
        ((3, None), None),
        ((4, ""), ""),
        ((5, replace_words(long_words)), replace_words(long_words)),
        ((6, replace_words(long_words, 29_000) + "\nrest"), "rest"),
    ]
    duplicate_row = cases[2][0]
    duplicate_lines_doc = (7, "own\n\njoin now")
    docs = documents(
        spark, [*(doc for doc, _ in cases), duplicate_row, duplicate_lines_doc]
    )

    result = drop_repeated_lines(docs).collect()

    assert_same_rows(
        [row[:2] for row in result], [(doc[0], text) for doc, text in cases]
    )
    assert_extra_columns_survive(result)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
