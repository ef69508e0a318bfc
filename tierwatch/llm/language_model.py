"""Document scoring with a unigram language model over subword pieces.

A document's probability is the sum over all its segmentations. Pieces never cross word boundaries,
so the sum factorises by word and the forward algorithm runs once per distinct word in the corpus.
A bounded number of the most frequent words are then looked up in a broadcast table. The remaining
words are joined, and none of them is frequent enough to be a hot key.
"""

from functools import partial
from itertools import accumulate
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.arrays import Batches, slice_batches, text_slices
from tierwatch.llm.documents import sanitize_text
from tierwatch.llm.lattice import PieceModel
from tierwatch.sources.scratch import discard, stage, stage_with_metrics

SMOOTHING = 0.1

# End of text is counted as a word. The empty string cannot collide with a real word.
_END_TOKEN = ""
_SLICE_BYTES = 2**22
_SUM_COLUMNS = ("n_known", "base_score", "score")


def score_language(
    docs: DataFrame,
    prior_model: PieceModel,
    learn_from: Column | None = None,
    adaptation_passes: int = 1,
    prior_strength: float = 10_000.0,
    broadcast_words: int = 2**18,
) -> DataFrame:
    """Compute each text's log10 probability under the subword model and a word-level baseline.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended.
    Rows where `learn_from` is true (all rows by default) are the training set. Each adaptation pass
    adds their expected piece counts to the probabilities of `prior_model`, weighted as
    `prior_strength` pseudo-counts; with 0 passes the prior is used as is. The piece vocabulary is
    fixed.

    Returns one row per input row: `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (word frequencies with add-0.1 smoothing and one unknown word),
    `score` and `perplexity` (per token). A null or empty text has only the end-of-text token.
    Duplicate rows are counted each time, ids may be null, and other columns are ignored. Empty
    input returns an empty result.
    """
    if adaptation_passes < 0 or prior_strength <= 0:
        raise ValueError(
            "adaptation_passes must not be negative, and prior_strength be positive"
        )
    is_training = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        is_training.alias("is_training"),
    )
    counts, totals = stage_with_metrics(
        texts.mapInArrow(_count_words, "word string, seen long, trained long")
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained")),
        tokens=F.zeroifnull(F.sum("trained")),
        words=F.count_if(F.col("trained") > 0),
        ends=F.zeroifnull(F.sum(F.when(F.col("word") == _END_TOKEN, F.col("trained")))),
    )
    model = prior_model
    for _ in range(adaptation_passes):
        model = prior_model.updated(
            _piece_counts(counts, model, totals["ends"]), prior_strength
        )
    smoothed_total = totals["tokens"] + SMOOTHING * (totals["words"] + 1)
    vocabulary = stage(
        counts.mapInArrow(
            partial(_score_words, model, smoothed_total),
            "word string, seen long, n_known double, base_score double, score double",
        )
    )
    discard(counts)

    frequent = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_words(vocabulary, broadcast_words)
    )
    sum_fields = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    schema = f"doc_id long, n_tokens long, {sum_fields}, rare array<string>"
    partial_scores = texts.mapInArrow(
        partial(_sum_frequent_token_scores, frequent), schema
    )
    partial_scores = stage(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_scores = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    n_known, base_score, score = (
        F.col(name) + F.zeroifnull(f"rare_{name}") for name in _SUM_COLUMNS
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.cast("long").alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _piece_counts(
    word_counts: DataFrame, model: PieceModel, n_end_tokens: int
) -> np.ndarray:
    """Compute expected piece counts for the training set, collecting only one value per piece."""
    words = word_counts.filter((F.col("trained") > 0) & (F.col("word") != _END_TOKEN))
    counts = words.mapInArrow(
        partial(_compute_expected_piece_counts, model), "piece long, uses double"
    )
    counts = counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    expected = np.zeros(len(model.log_probabilities))
    expected[counts["piece"].to_numpy()] = counts["uses"].to_numpy()
    expected[-1] = n_end_tokens
    return expected


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the words that meet a frequency cutoff, chosen to return at most `limit` words."""
    histogram = vocabulary.groupBy("seen").count().orderBy(F.desc("seen")).take(limit)
    cumulative = accumulate(row["count"] for row in histogram)
    cutoffs = [
        row.seen
        for row, total in zip(histogram, cumulative, strict=True)
        if total <= limit
    ]
    return vocabulary.filter(
        F.col("seen") >= cutoffs[-1] if cutoffs else F.lit(False)
    ).toArrow()


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's row index and dictionary index, plus the dictionary of distinct words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    end_tokens = pa.repeat(_END_TOKEN, len(texts))
    tokens = pa.concat_arrays([words.filter(is_word), end_tokens]).dictionary_encode()
    rows = np.concatenate(
        [pc.list_parent_indices(word_lists).filter(is_word), np.arange(len(texts))]
    )
    return rows, tokens.indices.to_numpy(), tokens.dictionary


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches, _SLICE_BYTES):
        rows, word_ids, words = _tokenise(batch["text"])
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        train_counts = np.bincount(word_ids[is_training[rows]], minlength=len(words))
        yield pa.record_batch(
            {"word": words, "seen": np.bincount(word_ids), "trained": train_counts}
        )


def _compute_expected_piece_counts(model: PieceModel, batches: Batches) -> Batches:
    counts = np.zeros(len(model.log_probabilities))
    for batch in batches:
        for rows in text_slices(batch["word"]):
            counts += model.expected_counts(
                batch["word"][rows], batch["trained"][rows].to_numpy()
            )
    yield pa.record_batch({"piece": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _score_words(model: PieceModel, smoothed_total: float, batches: Batches) -> Batches:
    for batch in batches:
        words, train_counts = batch["word"], batch["trained"].to_numpy()
        scores = np.hstack(
            [model.log_likelihoods(words[rows]) for rows in text_slices(words)]
        )
        scores[pc.binary_length(words).to_numpy() == 0] = model.log_probabilities[-1]
        base_scores = np.log10((train_counts + SMOOTHING) / smoothed_total)
        metrics = (train_counts > 0).astype(float), base_scores, scores / log(10)
        yield pa.record_batch(
            [words, batch["seen"], *metrics], ["word", "seen", *_SUM_COLUMNS]
        )


def _sum_frequent_token_scores(frequent: Broadcast, batches: Batches) -> Batches:
    """Sum the scores of each text's frequent tokens and list its remaining tokens in `rare`."""
    table = frequent.value
    for batch in slice_batches(batches, _SLICE_BYTES):
        rows, word_ids, words = _tokenise(batch["text"])
        lookup_idx = (
            pc.index_in(words, table["word"].cast(pa.string()))
            .fill_null(-1)
            .to_numpy()[word_ids]
        )
        matched, rare = np.flatnonzero(lookup_idx >= 0), np.flatnonzero(lookup_idx < 0)
        rare = rare[np.argsort(rows[rare], kind="stable")]
        offsets = np.searchsorted(rows[rare], np.arange(len(batch) + 1)).astype(
            np.int32
        )
        sums = {
            name: np.bincount(
                rows[matched], table[name].to_numpy()[lookup_idx[matched]], len(batch)
            )
            + 0.0
            for name in _SUM_COLUMNS
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.bincount(rows),
                **sums,
                "rare": pa.ListArray.from_arrays(offsets, words.take(word_ids[rare])),
            }
        )
