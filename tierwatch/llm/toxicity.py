"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

The tagger is trained on words labelled as inside or outside a span. When only document-level labels
are available, `label_toxic_spans` derives span labels first. A word's emission score sums the
weights of the word form, prefix and suffix features of the word and its two neighbours. A document's
score is a logistic function of its expected toxic word count and its length.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.arrays import (
    Batches,
    distinct_per_group,
    mix64,
    slice_batches,
    text_slices,
)
from tierwatch.llm.crf import Marginals, forward_backward
from tierwatch.llm.documents import (
    sample_labelled_docs,
    sanitize_text,
    with_struct_fields,
)
from tierwatch.llm.words import Words, plain_words
from tierwatch.sources.scratch import discard, stage, stage_with_metrics
from tierwatch.sources.tables import create_local_df

_PREFIX_BYTES = (4, 5, 6, 7, 8, 10)
_SUFFIX_BYTES = 5
_SPANS_TYPE = "array<struct<start: long, end: long, probability: double>>"
_FEATURE_COUNTS_SCHEMA = (
    "feature long, toxic long, clean long, previous long, next long"
)

# Ignore marginals below this. Every word has a tiny one, and their sum would make any long text toxic.
_BACKGROUND_PROBABILITY = 0.02

_TRAINING_STEPS = 50
_TAGGER_PENALTY = 0.02
_SCORE_PENALTY = 0.05


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts. `features` has one row of hashes per distinct word `form`."""

    words: Words
    form: np.ndarray
    features: np.ndarray
    is_first: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Tokens":
        words = plain_words(texts)
        form_ids, form_hashes = pd.factorize(words.hashes())
        word_index_by_form = np.empty(len(form_hashes), np.int64)
        word_index_by_form[form_ids] = np.arange(len(form_ids))
        starts = words.starts[word_index_by_form]
        ends = words.ends[word_index_by_form]
        prefix_ranges = [
            (starts, np.minimum(ends - starts, size)) for size in _PREFIX_BYTES
        ]
        suffix_lens = np.minimum(ends - starts, _SUFFIX_BYTES)
        hashes = [
            form_hashes,
            *(
                words.hash_ranges(*r)
                for r in [*prefix_ranges, (ends - suffix_lens, suffix_lens)]
            ),
        ]
        features = mix64(np.column_stack(hashes) + mix64(np.arange(len(hashes))))
        is_first = np.zeros(len(form_ids) + 1, dtype=bool)
        is_first[words.bounds] = True
        return Tokens(words, form_ids, features.view(np.int64), is_first[:-1])

    def places_in(self, vocabulary: pd.Index) -> np.ndarray:
        """Return each feature's index in `vocabulary`, or `len(vocabulary)` if it is unknown."""
        indices = vocabulary.get_indexer(self.features.ravel()).reshape(
            self.features.shape
        )
        return indices % (len(vocabulary) + 1)

    def from_previous(self, values: np.ndarray) -> np.ndarray:
        return np.where(self.is_first, 0, np.roll(values, 1))

    def from_next(self, values: np.ndarray) -> np.ndarray:
        return np.roll(np.where(self.is_first, 0, values), -1)

    def spans(self, probabilities: np.ndarray) -> pa.Array:
        """Return each text's spans of consecutive words with a probability of at least 0.5."""
        in_span = probabilities >= 0.5
        first_words = np.flatnonzero(in_span & (self.from_previous(in_span) == 0))
        last_words = np.flatnonzero(in_span & (self.from_next(in_span) == 0))
        max_probs = np.maximum.reduceat(probabilities, first_words).round(6)
        fields = [*self.words.offsets(first_words, last_words), max_probs]
        return pa.ListArray.from_arrays(
            np.searchsorted(first_words, self.words.bounds).astype(np.int32),
            pa.StructArray.from_arrays(fields, ["start", "end", "probability"]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic coefficients that convert its marginals to a document score.

    `weights` has one row each for the current, previous and next word. It has one column per
    known feature, followed by a zero column for out-of-vocabulary features.
    """

    features: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float
    coefficients: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def marginals(self, tokens: Tokens, feature_indices: np.ndarray) -> Marginals:
        scores, prev_scores, next_scores = (
            row[feature_indices].sum(axis=1)[tokens.form] for row in self.weights
        )
        emissions = (
            self.bias
            + scores
            + tokens.from_previous(prev_scores)
            + tokens.from_next(next_scores)
        )
        return forward_backward(emissions, self.coupling, tokens.is_first)

    def tag(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens.of(texts)
        probs = self.marginals(tokens, tokens.places_in(self.features)).inside
        thresholded_probs = np.where(probs < _BACKGROUND_PROBABILITY, 0, probs)
        # Round off floating-point noise, which varies with a text's position in its batch.
        expected_counts = (
            np.bincount(tokens.words.owners(), thresholded_probs, len(texts))
            .astype(float)
            .round(6)
        )
        score = _sigmoid(
            _build_document_features(expected_counts, tokens.words.counts())
            @ self.coefficients
        ).round(6)
        return pa.StructArray.from_arrays(
            [score, tokens.words.counts(), expected_counts, tokens.spans(probs)],
            ["score", "n_words", "expected_toxic_words", "spans"],
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
    max_tagger_bytes: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model from the document-level labels (0 or 1) in `labels`.

    If more than `max_examples` documents are labelled, a deterministic random sample of that size is
    used. See `fit_span_model` for `max_tagger_bytes`.
    """
    annotated = label_toxic_spans(
        sample_labelled_docs(docs, labels, label, max_examples)
    )
    return fit_span_model(annotated, max_tagger_bytes)


def label_toxic_spans(
    examples: DataFrame,
    min_precision: float = 0.8,
    min_evidence: float = 10.0,
    max_cues: int = 100_000,
) -> DataFrame:
    """Add weakly supervised `spans` to `(label, text)` rows, marking cue words where the label is 1.

    A cue is a feature whose document-level precision closes at least `min_precision` of the gap
    between the base rate and 1, with a log-likelihood ratio of at least `min_evidence` against chance.
    A feature's toxic document count is capped by its distinct neighbour count, so duplicates of one
    document do not turn all its rare words into cues. Only the top `max_cues` cues are used.
    """
    examples, metrics = stage_with_metrics(
        examples.select("label", "text"), rate=F.avg("label")
    )
    base_rate, cues = metrics["rate"], []
    if base_rate is not None and 0 < base_rate < 1:
        bits_set = F.least(
            *(F.bit_count(F.bit_or(side)) for side in ("previous", "next"))
        )
        # Estimate distinct neighbours by linear counting; null once the 64-bit bitmap is saturated.
        n_contexts = F.round(-64 * F.log(1 - bits_set / 64))
        n_toxic, n_clean = F.col("toxic"), F.col("clean")
        precision = n_toxic / (n_toxic + n_clean)
        clean_term = F.when(
            n_clean > 0, n_clean * F.log((1 - precision) / (1 - base_rate))
        ).otherwise(0)
        llr = n_toxic * F.log(precision / base_rate) + clean_term
        cues = (
            examples.mapInArrow(_count_features, _FEATURE_COUNTS_SCHEMA)
            .groupBy("feature")
            .agg(
                F.least(F.sum("toxic"), n_contexts).alias("toxic"),
                F.sum("clean").alias("clean"),
            )
            .where(
                (precision >= base_rate + min_precision * (1 - base_rate))
                & (llr >= min_evidence)
            )
            .orderBy(llr.desc(), "feature")
            .take(max_cues)
        )
    cue_features = pd.Index([cue.feature for cue in cues], dtype=np.int64)
    add_spans = partial(
        _add_cue_spans, examples.sparkSession.sparkContext.broadcast(cue_features)
    )
    return examples.mapInArrow(
        add_spans, f"label int, text string, spans {_SPANS_TYPE}"
    )


def fit_span_model(
    annotated: DataFrame, max_tagger_bytes: int = 4_000_000
) -> ToxicityModel:
    """Fit a model from rows of `label` (0 or 1), `text` and toxic `spans` (start, end).

    The tagger is fitted on the driver, using a deterministic sample of whole texts totalling at most
    `max_tagger_bytes`, half per label. The document scorer is then fitted on all rows, so the input
    must itself be a bounded sample. Without toxic examples, nothing scores as toxic.
    """
    annotated = stage(
        annotated.select("label", sanitize_text().alias("text"), "spans").withColumn(
            "example", F.xxhash64("label", "text")
        )
    )
    sizes = sorted(
        set(annotated.select("example", "label", F.octet_length("text")).collect())
    )
    sample_keys, bytes_per_label = [], max_tagger_bytes // 2
    for target_label in (0, 1):
        candidates = [
            (key, size)
            for key, label, size in sizes
            if label == target_label and size <= bytes_per_label
        ]
        totals = accumulate(size for _, size in candidates)
        sample_keys += [
            key
            for (key, _), total in zip(candidates, totals, strict=True)
            if total <= bytes_per_label
        ]
    sample_keys = create_local_df(
        annotated.sparkSession,
        [{"example": key} for key in sample_keys],
        "example long",
    )
    sample = annotated.join(F.broadcast(sample_keys), "example").dropDuplicates(
        ["example"]
    )
    tagger = _fit_tagger(sample.toArrow().sort_by("example"))

    tagged = annotated.select("label", toxicity(tagger).alias("tags"))
    doc_stats = tagged.select(
        "label", "tags.expected_toxic_words", "tags.n_words"
    ).toPandas()
    discard(annotated)
    doc_stats = doc_stats.sort_values(list(doc_stats.columns))
    features = _build_document_features(
        doc_stats.expected_toxic_words.to_numpy(), doc_stats.n_words.to_numpy()
    )
    coefficients = _fit_logistic_regression(features, doc_stats.label.to_numpy())
    # Length may lower the score but must never raise it, so refit without it if its weight is positive.
    if coefficients[2] > 0:
        coefficients = _fit_logistic_regression(
            features * [1, 1, 0], doc_stats.label.to_numpy()
        )
    return replace(tagger, coefficients=coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), `n_words`, `expected_toxic_words` and `spans` to every row.

    `spans` lists the `start` and `end` (zero-based code point offsets, end exclusive) and maximum
    `probability` of each run of toxic words. Existing columns with the output names are overwritten.
    Results depend only on the full `text`, which is tagged as one sequence regardless of length.
    Null or empty text has no words or spans and scores like a text with no toxic words. Empty input
    produces empty output.
    """
    return with_struct_fields(docs, toxicity(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below `threshold`, without adding columns."""
    return docs.where(toxicity(model)["score"] < threshold)


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Return the `score_toxicity` outputs for a text column as a single struct column."""

    @F.arrow_udf(
        f"score double, n_words long, expected_toxic_words double, spans {_SPANS_TYPE}"
    )
    def tag_spans(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.tag(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return tag_spans(sanitize_text(text))


def _count_features(batches: Batches) -> Batches:
    """Count toxic and clean texts per feature, with bitmaps of its neighbours in toxic texts."""
    for batch in slice_batches(batches, 2**20):
        tokens = Tokens.of(batch["text"])
        is_toxic = batch["label"].to_numpy() == 1
        flat_codes, features = pd.factorize(tokens.features.ravel())
        codes = flat_codes.astype(np.int32).reshape(tokens.features.shape)[tokens.form]
        distinct_codes, bounds = distinct_per_group(
            codes.ravel(), tokens.words.bounds * codes.shape[1]
        )
        toxic_code_mask = np.repeat(is_toxic, np.diff(bounds))
        columns = {
            "feature": features,
            "toxic": np.bincount(
                distinct_codes[toxic_code_mask], minlength=len(features)
            ),
            "clean": np.bincount(
                distinct_codes[~toxic_code_mask], minlength=len(features)
            ),
        }
        in_toxic_doc = is_toxic[tokens.words.owners()]
        hashes = tokens.features[tokens.form, 0]
        for side, shift in (
            ("previous", tokens.from_previous),
            ("next", tokens.from_next),
        ):
            columns[side] = np.zeros(len(features), np.int64)
            bits = 1 << (shift(hashes)[in_toxic_doc] & 63)
            np.bitwise_or.at(
                columns[side], codes[in_toxic_doc].ravel(), bits.repeat(codes.shape[1])
            )
        yield pa.record_batch(columns)


def _add_cue_spans(cues: Broadcast, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        is_clean = batch["label"].to_numpy() == 0
        tokens = Tokens.of(
            batch["text"].take(pa.array(np.arange(len(batch)), mask=is_clean))
        )
        has_cue = (tokens.places_in(cues.value) < len(cues.value)).any(axis=1)
        yield batch.append_column(
            "spans", tokens.spans(has_cue[tokens.form].astype(float))
        )


def _fit_tagger(sample: pa.Table) -> ToxicityModel:
    """Fit the CRF by maximising the L2-regularised conditional log-likelihood with Rprop.

    The vocabulary is limited to features of words inside spans; the bias accounts for all others.
    """
    tokens = Tokens.of(sample["text"].combine_chunks())
    in_span = _span_overlap_mask(tokens.words, sample["spans"].to_pylist())
    vocabulary = pd.Index(np.unique(tokens.features[tokens.form[in_span]]))
    feature_indices = tokens.places_in(vocabulary)
    n_columns = len(vocabulary) + 1
    n_adjacent_pairs = (in_span * tokens.from_previous(in_span)).sum()

    def build_model(params: np.ndarray) -> ToxicityModel:
        return ToxicityModel(
            vocabulary, params[2:].reshape(3, n_columns), params[0], params[1]
        )

    def sum_by_feature(errors: np.ndarray) -> np.ndarray:
        form_errors = np.bincount(tokens.form, errors, len(feature_indices)).repeat(
            feature_indices.shape[1]
        )
        return np.append(
            np.bincount(feature_indices.ravel(), form_errors, n_columns)[:-1], 0
        )

    params = np.zeros(2 + 3 * n_columns)
    params[0] = np.log((in_span.sum() + 1e-3) / (len(in_span) + 1))
    initial_params = params.copy()
    step_sizes = np.full(len(params), 0.1)
    prev_gradient = np.zeros(len(params))
    for _ in range(_TRAINING_STEPS):
        marginals = build_model(params).marginals(tokens, feature_indices)
        errors = in_span - marginals.inside
        gradient = np.hstack(
            [
                [errors.sum(), n_adjacent_pairs - marginals.continues.sum()],
                *map(
                    sum_by_feature,
                    (errors, tokens.from_next(errors), tokens.from_previous(errors)),
                ),
            ]
        )
        gradient -= _TAGGER_PENALTY * (params - initial_params)
        sign_changed = gradient * prev_gradient < 0
        step_sizes *= np.select(
            [sign_changed, gradient * prev_gradient > 0], [0.5, 1.2], 1.0
        )
        prev_gradient = np.where(sign_changed, 0, gradient)
        params += np.sign(prev_gradient) * np.minimum(step_sizes, 1.0)
    return build_model(params)


def _span_overlap_mask(words: Words, spans: list[list[dict] | None]) -> np.ndarray:
    """Return a boolean mask of the words that overlap a span in their text."""
    word_indices = np.arange(len(words.starts))
    starts, ends = words.offsets(word_indices, word_indices)
    in_span = np.zeros(len(word_indices), dtype=bool)
    for i, text_spans in enumerate(spans):
        word_slice = slice(*words.bounds[i : i + 2])
        for span in text_spans or ():
            in_span[word_slice] |= (starts[word_slice] < span["end"]) & (
                ends[word_slice] > span["start"]
            )
    return in_span


def _build_document_features(
    expected_counts: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(expected_counts)),
            np.log1p(expected_counts),
            np.log1p(n_words / 1000),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit ridge logistic regression by Newton's method, adding an empty text as a clean example."""
    features = np.vstack([features, [1, 0, 0]])
    labels = np.append(labels, 0)
    coefficients = np.zeros(3)
    for _ in range(_TRAINING_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probs) - _SCORE_PENALTY * coefficients
        neg_hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _SCORE_PENALTY * np.eye(3)
        coefficients += np.linalg.solve(neg_hessian, gradient)
    return tuple(coefficients)
