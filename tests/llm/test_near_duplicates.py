"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_survive,
    documents,
    random_words,
    replace_words,
    reference_components,
    text_of,
)
from tests.support import assert_same_rows, rows
from tierwatch.llm.near_duplicates import (
    MultiIndex,
    drop_near_duplicates,
    near_duplicate_groups,
    shingle_sets,
)


def shingles(text, size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(texts, shingle_size):
    sets = [shingles(text, shingle_size) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    components = reference_components(range(len(sets)), edges)
    return [
        (n, len(sets[n]), component, n == component)
        for n, component in components.items()
    ]


def edge_case_texts():
    """Return unusual texts, threshold cases, a transitive chain and a partly connected cluster."""
    rng = Random(1)
    vocab = [f"w{n}" for n in range(400)]
    base = random_words(2, 60)
    texts = [
        None,
        "",
        " \n",
        "",
        "One",
        "one ",
        "Éa b",
        "éa b",
        "a\tB\r\nc",
        "a b c",
        "a " * 50,
    ]
    texts += [" ".join(vocab[:size]) for size in (101, 81, 64)]
    texts += [" ".join(vocab[start : start + 100]) for start in range(200, 280, 10)]
    texts += [
        replace_words(base, *rng.sample(range(60), rng.randint(1, 5)))
        for _ in range(70)
    ]
    texts += [
        text_of(3, 20_000),
        replace_words(random_words(3, 20_000), 19_999),
        text_of(3, 15_000),
    ]
    return texts + [text_of(seed, 40) for seed in (10, 10, 10, 11, 12)]


@pytest.mark.parametrize(
    ("session", "slice_rows"), [("spark", 2048), ("spark_at_scale", 8)]
)
def test_groups_match_brute_force_regardless_of_slice_size(
    request, session, slice_rows
):
    texts = edge_case_texts()
    docs = documents(request.getfixturevalue(session), enumerate(texts))
    actual = near_duplicate_groups(docs, shingle_words=2, slice_rows=slice_rows)
    assert actual.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_same_rows(rows(actual), brute_force_groups(texts, 2))


def test_deduplication_keeps_one_row_per_group(spark):
    words = random_words(1, 200)
    unrelated_text = text_of(2, 30)
    pairs = [
        (5, replace_words(words, 3)),
        (4, replace_words(words)),
        (4, replace_words(words)),
    ]
    pairs += [(6, None), (7, "")]
    pairs += [
        (None, replace_words(words, 9)),
        (None, unrelated_text),
        (5, "another text under the same id"),
    ]

    actual = drop_near_duplicates(documents(spark, pairs)).collect()

    assert_same_rows(
        [row[:2] for row in actual], [pairs[1], (6, None), (7, ""), *pairs[-2:]]
    )
    assert_extra_columns_survive(actual)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(5, 8, 2, 4), MultiIndex(9, 4, 0, 1)]
)
def test_signatures_within_threshold_always_share_a_bucket(index):
    rng = np.random.default_rng(1)
    signatures = rng.integers(2**index.bits, size=(300, index.length), dtype=np.uint8)
    # Worst case: every chunk exceeds its error limit by one, then one error is removed.
    ranks = rng.random((300, index.chunks, index.chunk_length)).argsort(axis=2)
    errors = (ranks <= index.chunk_errors).reshape(300, -1)

    def has_bucket_collision():
        return (index.buckets(signatures) == index.buckets(signatures ^ errors)).any(
            axis=1
        )

    assert not has_bucket_collision().any()
    errors[np.arange(300), (errors * rng.random(errors.shape)).argmax(axis=1)] = False
    assert (
        errors.sum(axis=1) == index.max_distance
    ).all() and has_bucket_collision().all()


def test_signature_distances_of_similar_sets_are_binomial():
    texts = [
        " ".join(f"{n}-{w}" for w in range(size))
        for n in range(1000)
        for size in (50, 40)
    ]
    signatures = MultiIndex().signatures(*shingle_sets(pa.array(texts), 1))
    distances = (signatures[0::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(144 * 0.2, rel=0.03)
    assert distances.std() == pytest.approx(4.8, rel=0.1)


def test_rejects_index_too_strict_for_similarity_threshold(spark):
    with pytest.raises(ValueError, match="would miss"):
        near_duplicate_groups(documents(spark, []), similarity=0.5)
