"""Jobs that run the corpus operators on the tables in a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.llm.chat import rotate_perspectives
from tierwatch.llm.decontamination import find_contamination
from tierwatch.llm.documents import is_held_out
from tierwatch.llm.fuzzy_lines import dedup_lines
from tierwatch.llm.language_model import score_language
from tierwatch.llm.lattice import load_pieces
from tierwatch.llm.mixing import mix_sources, temperature_weights
from tierwatch.llm.near_duplicates import near_duplicate_groups
from tierwatch.llm.quality import fit_quality_model, score_quality
from tierwatch.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABEL_FOLDS,
    PAGES,
    training_labels,
)
from tierwatch.llm.templates import extract_main_text
from tierwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from tierwatch.sources.tables import read_table

TEXT_FOLDS = 10


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return rotate_perspectives(read_table(spark, data_dir, CONVERSATIONS))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a 0.8 similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, data_dir, DOCUMENTS), shingle_words=2
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping first occurrences."""
    cleaned = dedup_lines(read_table(spark, data_dir, DOCUMENTS))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is high quality. One label fold is held out."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    model = fit_quality_model(docs, training_labels(spark, data_dir))
    return _with_prediction(
        score_quality(docs.select("doc_id", "text"), model), threshold
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's boilerplate."""
    return extract_main_text(read_table(spark, data_dir, PAGES))


def source_mixture(
    spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None
) -> DataFrame:
    """Build a corpus-sized mixture. Weights default to the square root of each source's size."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return mix_sources(docs, weights or temperature_weights(docs))


def language_model_scores(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Compute the log probability of each document. One document fold is held out."""
    held_out = is_held_out(TEXT_FOLDS)
    docs = read_table(spark, data_dir, DOCUMENTS)
    scored = score_language(docs, load_pieces(model_file), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return find_contamination(docs, read_table(spark, data_dir, BENCHMARK))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document for toxicity and locate the toxic text. One label fold is held out."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    model = fit_toxicity_model(docs, training_labels(spark, data_dir))
    return _with_prediction(
        score_toxicity(docs.select("doc_id", "text"), model), threshold
    )


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *(name for name in scored.columns if name not in ("doc_id", "text", "score")),
    )
