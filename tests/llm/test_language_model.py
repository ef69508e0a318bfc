"""Compare lattice sums with brute-force segmentation, and document scores with naive counts."""

import re
from collections import Counter
from math import log, log10, prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, text_of
from tests.support import assert_same_rows, rows
from tierwatch.llm.language_model import score_language
from tierwatch.llm.lattice import PieceModel, load_pieces

WEIGHTS = {
    b"a": 9,
    b"b": 5,
    b" ": 4,
    b" a": 7,
    b"ab": 3,
    b"ba": 2,
    b" aba": 6,
    "é".encode(): 1,
}
PIECES = [
    *(bytes([byte]) for byte in range(256)),
    *(piece for piece in WEIGHTS if len(piece) > 1),
]
MODEL = PieceModel.of(WEIGHTS)
WORDS = ["a", "abab", "babaaba", "éa😀", "zzz"]


def segmentations(data):
    if not data:
        return [[]]
    prefix_ids = (
        piece_id for piece_id, piece in enumerate(PIECES) if data.startswith(piece)
    )
    return [
        [n, *rest] for n in prefix_ids for rest in segmentations(data[len(PIECES[n]) :])
    ]


def weighted_segmentations(word):
    probabilities = np.exp(MODEL.log_probabilities)
    return [
        (path, prod(probabilities[path])) for path in segmentations(f" {word}".encode())
    ]


def probability(word):
    return sum(weight for _, weight in weighted_segmentations(word))


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [log(probability(word)) for word in WORDS]
    assert MODEL.log_likelihoods(pa.array(WORDS)) == pytest.approx(expected)


def test_expected_counts_match_brute_force():
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES) + 1)
    for word, count in zip(WORDS, counts, strict=True):
        for path, weight in weighted_segmentations(word):
            np.add.at(expected, path, count * weight / probability(word))
    assert MODEL.expected_counts(pa.array(WORDS), counts) == pytest.approx(expected)


def test_long_word_does_not_underflow():
    expected = (
        MODEL.log_probabilities[ord(" ")] + 20_000 * MODEL.log_probabilities[ord("z")]
    )
    assert MODEL.log_likelihoods(pa.array(["z" * 20_000])) == pytest.approx([expected])


def test_pretrained_vocabulary_is_normalized_and_scores_real_words_higher():
    model = load_pieces()
    real, scrambled = model.log_likelihoods(pa.array(["information", "nfiarmtoino"]))
    assert (
        np.exp(model.log_probabilities).sum() == pytest.approx(1) and real > scrambled
    )


@pytest.mark.parametrize(
    ("session", "broadcast_words"), [("spark", 1000), ("spark_at_scale", 2)]
)
def test_scores_match_reference_implementation(request, session, broadcast_words):
    pairs = [
        (1, "a ABAB\ta\r\nÉ é"),
        (2, "b a"),
        (2, "b a"),
        (3, None),
        (4, ""),
        (5, " \n"),
    ]
    pairs += [(10, "a zzz\xa0a"), (None, "abab bb"), (6, "ba " * 50_000)]
    lowercased = [(text or "").encode().lower().decode() for _, text in pairs]
    tokens = [re.findall(r"[^ \t-\r]+", text) for text in lowercased]
    training = [
        words for (key, _), words in zip(pairs, tokens, strict=True) if key and key < 10
    ]
    counts = Counter(token for words in training for token in [*words, None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    docs = documents(request.getfixturevalue(session), pairs)

    actual = score_language(
        docs, MODEL, F.col("doc_id") < 10, 0, broadcast_words=broadcast_words
    )

    expected = [
        (
            key,
            len(words) + 1,
            sum(word in counts for word in words) + 1,
            counts.total(),
            sum(
                log10((counts[token] + 0.1) / smoothed_total)
                for token in [*words, None]
            ),
            sum(n * log10(probability(word)) for word, n in Counter(words).items())
            + log10(0.001),
        )
        for (key, _), words in zip(pairs, tokens, strict=True)
    ]
    assert_same_rows(rows(actual.drop("perplexity")), expected)


def test_adaptation_improves_held_out_in_domain_likelihood(spark):
    texts = [text_of(seed, 200) for seed in range(20)]
    pieces = load_pieces()
    scored = score_language(
        documents(spark, enumerate(texts)), pieces, F.col("doc_id") > 0
    )
    baseline_score = pieces.log_likelihoods(pa.array(texts[0].split())).sum() / log(10)
    assert scored.filter("doc_id = 0").first().score > 0.7 * baseline_score


def test_empty_input_returns_no_scores(spark):
    assert score_language(documents(spark, []), MODEL).collect() == []
