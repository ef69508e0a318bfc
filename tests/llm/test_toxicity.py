"""Test CRF marginals against brute-force enumeration, and the span tagger on held-out texts."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    INSULTS,
    assert_extra_columns_survive,
    documents,
    insulting,
    text_of,
)
from tests.support import create_df, rows
from tierwatch.llm.crf import forward_backward
from tierwatch.llm.toxicity import (
    drop_toxic,
    fit_span_model,
    fit_toxicity_model,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def example(seed):
    return (insulting if seed % 5 == 0 else text_of)(seed, 20 + seed % 50)


@pytest.fixture(scope="module")
def model(spark):
    examples = [(n, example(n)) for n in [*range(200), 0]]
    docs = documents(spark, [*examples, (None, "a"), (201, None)])
    labels = [(n, int(n % 5 == 0)) for n in range(202)] + [(None, 1), (1, None)]
    return fit_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels))


@pytest.mark.parametrize("coupling", [-3, 0, 2.5])
@pytest.mark.parametrize(
    "firsts", ["1", "10", "100", "1000000", "110100011", "1000100000"]
)
def test_marginals_match_brute_force(firsts, coupling):
    is_first = np.array(list(firsts)) == "1"
    emissions = np.random.default_rng(len(firsts)).normal(0, 3, len(firsts))
    tags = np.array(list(product((0, 1), repeat=len(firsts))))
    adjacent = tags * np.roll(tags, 1, axis=1) * ~is_first
    weights = np.exp(tags @ emissions + coupling * adjacent.sum(axis=1))

    marginals = forward_backward(emissions, coupling, is_first)

    assert marginals.inside == pytest.approx(weights @ tags / weights.sum())
    assert marginals.continues == pytest.approx(weights @ adjacent / weights.sum())


def test_long_sequence_of_extreme_emissions_is_numerically_stable():
    emissions = np.tile([500.0, 500.0, -500.0], 100_000)
    marginals = forward_backward(emissions, 5, np.arange(len(emissions)) == 0)
    assert np.allclose(marginals.inside, emissions > 0, atol=1e-6)


def test_classifies_held_out_texts_and_locates_toxic_spans(spark, model):
    pairs = [(n, example(n)) for n in [*range(1000, 1100), 1000]] + [
        (1, None),
        (2, ""),
        (3, "?!"),
    ]
    pairs += [
        (4, text_of(1, 100_000)),
        (5, f"😀 {text_of(1, 100_000)} {insulting(1, 9).upper()}"),
    ]

    actual = score_toxicity(
        documents(spark, pairs).withColumn("spans", F.lit(0)), model
    ).collect()

    assert len(actual) == len(pairs)
    for row in actual:
        text = (row.text or "").lower()
        tagged_words = " ".join(
            text[span.start : span.end] for span in row.spans
        ).split()
        assert tagged_words == [word for word in text.split() if word in INSULTS]
        assert 0 <= row.score <= 1 and (row.score >= 0.5) == (row.doc_id % 5 == 0)
    assert_extra_columns_survive(actual)


def test_only_toxic_rows_are_dropped(spark, model):
    clean_rows = [(None, None), (1, example(1001)), (1, example(1001))]
    docs = documents(spark, [*clean_rows, (1, example(1000))])
    assert rows(drop_toxic(docs, model), "doc_id", "text") == clean_rows


def test_tagger_learns_contextual_toxicity_from_annotated_spans(spark):
    # Synthetic labels: "old goat" is toxic, but neither word is toxic on its own.
    examples = []
    for seed, phrase in enumerate(["old goat", "old barn", "young goat"] * 30):
        prefix = text_of(seed, 5) + " "
        is_toxic = phrase == "old goat"
        spans = (
            [{"start": len(prefix), "end": len(prefix + phrase)}] if is_toxic else None
        )
        examples.append((int(is_toxic), f"{prefix}{phrase} {text_of(-seed, 5)}", spans))
    schema = "label int, text string, spans array<struct<start: int, end: int>>"

    model = fit_span_model(create_df(spark, schema, examples))

    actual = model.tag(
        pa.array(["you Old Goat, you", "an old barn", "a young goat"])
    ).to_pylist()
    assert [[(s["start"], s["end"]) for s in row["spans"]] for row in actual] == [
        [(4, 12)],
        [],
        [],
    ]


def test_untrained_model_drops_no_rows_and_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(empty_df, create_df(spark, LABELS_SCHEMA, []))
    assert drop_toxic(documents(spark, [(1, insulting(1, 50_000))]), model).count() == 1
    assert score_toxicity(empty_df, model).collect() == []
