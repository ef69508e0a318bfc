"""Score text quality with a k-nearest-neighbours classifier in a latent semantic space.

Each document is a bag of hashed terms: words, word shapes, distinct and repeated bigram counts, and
length. Terms are weighted by inverse document frequency (IDF) and projected onto the top singular
vectors (Deerwester et al., "Indexing by latent semantic analysis", 1990). The labelled vectors are
broadcast and each block of documents is multiplied against all of them, so the neighbour search is
exact and the corpus is never shuffled.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.arrays import (
    Batches,
    distinct_per_group,
    from_binary,
    mix64,
    slice_batches,
    text_slices,
    to_binary,
)
from tierwatch.llm.documents import (
    sample_labelled_docs,
    sanitize_text,
    with_struct_fields,
)
from tierwatch.llm.words import spaced_words

_WORD_TERMS = 512
_SHAPE_TERMS = 432
_REPETITION_TERMS = 2
_LENGTH_TERMS = 12
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPETITION_TERMS + _LENGTH_TERMS

# Vectors are scaled to this norm and rounded to integers. Their dot products are then exact in
# float32, so scores do not depend on batching or summation order.
QUANTISATION_SCALE = 2**11
_BLOCK_ROWS, _FITTING_ROWS = 128, 1024


def _character_classes() -> np.ndarray:
    """Classify each byte as lowercase/non-ASCII, uppercase, digit, punctuation, !/? or symbol."""
    classes = np.full(256, 5)
    classes[128:] = 0
    groups = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        ".,;:'\"()-",
        "!?",
    )
    for class_id, characters in enumerate(groups):
        classes[list(characters.encode())] = class_id
    return classes


_CLASS_OF_BYTE = _character_classes()


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model holding the latent-space projection and the embedded training examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _quantise_unit_vectors(term_weights(texts) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted fraction of each vector's neighbours that are labelled 1."""
        scores = np.full(len(vectors), self.labels.mean() if len(self.labels) else 0.5)
        cutoff_rank = max(len(self.labels) - self.neighbours, 0)
        for start in range(0, len(vectors) if len(self.labels) else 0, _BLOCK_ROWS):
            similarities = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            cutoffs = np.partition(similarities, cutoff_rank, axis=1)[:, [cutoff_rank]]
            row_idx, example_idx = np.nonzero(similarities >= np.maximum(cutoffs, 1))
            weights = similarities[row_idx, example_idx].astype(float)
            total = np.bincount(row_idx, weights, len(similarities))
            positive = np.bincount(
                row_idx, weights * self.labels[example_idx], len(similarities)
            )
            np.divide(
                positive,
                total,
                out=scores[start : start + _BLOCK_ROWS],
                where=total > 0,
            )
        return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 10_000,
    dimensions: int = 48,
    neighbours: int = 15,
) -> NeighbourModel:
    """Fit the latent space on documents labelled 0 or 1 in `labels`, then embed those documents.

    Labelled documents are capped at `max_examples` by deterministic random sampling. This bounds
    both the data collected to the driver (4 kB per example) and the broadcast size.
    """
    if min(max_examples, dimensions, neighbours) < 1:
        raise ValueError("max_examples, dimensions and neighbours must be positive")
    sample_df = sample_labelled_docs(docs, labels, label, max_examples).select(
        "label", "text"
    )
    examples = sample_df.mapInArrow(_example_terms, "label int, terms binary").toArrow()
    examples = examples.sort_by([("terms", "ascending"), ("label", "ascending")])

    def iter_batches() -> Iterator[np.ndarray]:
        yield np.zeros((0, _NUM_TERMS))
        for start in range(0, len(examples), _FITTING_ROWS):
            yield from_binary(examples["terms"].slice(start, _FITTING_ROWS), np.float32)

    doc_freq = sum(np.count_nonzero(terms, axis=0) for terms in iter_batches())
    idf = 1 + np.log((1 + len(examples)) / (1 + doc_freq))
    gram = sum(
        rows.T @ rows
        for rows in (_l2_normalise(terms * idf) for terms in iter_batches())
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    vectors = np.vstack(
        [_quantise_unit_vectors(terms @ projection) for terms in iter_batches()]
    )
    return NeighbourModel(projection, vectors, examples["label"].to_numpy(), neighbours)


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Add a `score` column in [0, 1], overwriting any existing column with that name.

    The score depends only on the full `text`; null is treated as empty. All examples tied with the
    k-th nearest count as neighbours, and only those with positive cosine similarity vote. If there
    are none, the score falls back to the mean training label, or 0.5 if the model has no examples.
    Empty input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def neighbour_vote(texts: pa.Array) -> pa.Array:
        local_model = NeighbourModel(**broadcast_model.value)
        vectors = [
            local_model.embed(texts[row_slice]) for row_slice in text_slices(texts)
        ]
        return pa.array(local_model.vote(np.concatenate(vectors)))

    return with_struct_fields(
        docs, F.struct(neighbour_vote(sanitize_text()).alias("score"))
    )


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text: square roots of term frequencies, normalised per feature group."""
    words = spaced_words(texts)
    lower_words = spaced_words(pc.ascii_lower(texts))
    counts = words.counts()
    text_idx = words.owners()
    hashes = mix64(lower_words.hashes())

    def compute_frequencies(terms: np.ndarray, num_terms: int) -> np.ndarray:
        term_counts = np.bincount(
            text_idx * num_terms + terms, minlength=len(texts) * num_terms
        )
        return (
            term_counts.reshape(len(texts), num_terms) / np.maximum(counts, 1)[:, None]
        )

    first_class, last_class = (
        _CLASS_OF_BYTE[words.data[pos]] for pos in (words.starts, words.ends - 1)
    )
    shapes = (first_class * 6 + last_class) * 12 + np.minimum(
        (words.ends - words.starts) // 2, 11
    )

    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][counts > 0]] = 0
    distinct_bigrams = np.diff(
        distinct_per_group(mix64(prev_hashes) + hashes, words.bounds)[1]
    )
    repetition = (
        np.column_stack([distinct_bigrams, counts - distinct_bigrams])
        / np.maximum(counts, 1)[:, None]
    )

    log_length = np.minimum(np.log2(1 + counts), _LENGTH_TERMS - 1)
    length_bins = np.maximum(
        1 - np.abs(log_length[:, None] - np.arange(_LENGTH_TERMS)), 0
    )

    word_freq = compute_frequencies(
        (hashes % np.uint64(_WORD_TERMS)).view(np.int64), _WORD_TERMS
    )
    features = [
        word_freq,
        compute_frequencies(shapes, _SHAPE_TERMS),
        repetition,
        length_bins / _LENGTH_TERMS,
    ]
    return np.sqrt(np.hstack(features)).astype(np.float32)


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _quantise_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.rint(QUANTISATION_SCALE * _l2_normalise(vectors)).astype(np.float32)


def _example_terms(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        terms = to_binary(term_weights(batch["text"]))
        yield pa.record_batch({"label": batch["label"], "terms": terms})
