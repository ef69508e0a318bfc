"""Test k-nearest-neighbour voting against a full sort and check accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_survive,
    documents,
    random_words,
    text_of,
)
from tests.support import create_df, rows
from tierwatch.llm.quality import fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id long, quality int"


def example(seed):
    """Generate synthetic prose for an even seed, otherwise one of three kinds of junk text."""
    words = random_words(seed, 30 + seed % 70)
    junk = (
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        f"{words[0]} " * 60,
    )
    return junk[seed % 3] if seed % 2 else " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    examples = [(n, example(n)) for n in [*range(200), 0]]
    docs = documents(spark, [*examples, (None, "a"), (200, None)])
    labels = [(n, 1 - n % 2) for n in [*range(201), 0, 999]] + [
        (None, 1),
        (1, None),
        (3, 7),
    ]
    return fit_quality_model(
        docs, create_df(spark, LABELS_SCHEMA, labels), max_examples=150
    )


def test_training_sample_is_capped_at_max_examples(model):
    assert len(model.vectors) == len(model.labels) == 150


def test_classifies_held_out_texts_and_scores_edge_cases(spark, model):
    pairs = [(n, example(n)) for n in range(1000, 1100)] + [(1000, example(1000))]
    pairs += [(None, None), (1, ""), (2, text_of(1, 100_000))]
    docs = documents(spark, pairs).withColumn("Score", F.lit("old"))

    actual = score_quality(docs, model).collect()

    scores = {row.doc_id: row.Score for row in actual}
    assert len(actual) == len(pairs) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all((scores[n] >= 0.3) == (n % 2 == 0) for n in [*range(1000, 1100), 2])
    assert scores[None] == scores[1]
    assert_extra_columns_survive(actual)


def test_blockwise_voting_matches_full_sort(model):
    vectors = model.embed(
        pa.array([f"{example(n)} {example(n + 1)}" for n in range(300)])
    )
    expected = []
    for vector in vectors:
        cosines = model.vectors.astype(int) @ vector.astype(int)
        is_neighbour = (cosines >= sorted(cosines)[-model.neighbours]) & (cosines > 0)
        expected.append(
            np.average(model.labels[is_neighbour], weights=cosines[is_neighbour])
        )
    assert model.vote(vectors) == pytest.approx(expected) and len(set(expected)) > 10


def test_untrained_model_returns_neutral_score_and_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, create_df(spark, LABELS_SCHEMA, []))
    assert rows(
        score_quality(documents(spark, [(1, "some text")]), model), "score"
    ) == [(0.5,)]
    assert score_quality(empty_df, model).collect() == []
