"""Five-stage pipeline that turns raw documents into a training mixture.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage. All but the last preserve their input columns,
including any extra ones. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.llm.decontamination import drop_contaminated
from tierwatch.llm.fuzzy_lines import drop_repeated_lines
from tierwatch.llm.mixing import mix_sources, temperature_weights
from tierwatch.llm.near_duplicates import drop_near_duplicates
from tierwatch.llm.tables import BENCHMARK, DOCUMENTS, training_labels
from tierwatch.llm.toxicity import drop_toxic, fit_toxicity_model
from tierwatch.sources.scratch import discard, stage
from tierwatch.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled data in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    training_docs = read_table(spark, sf_dir, DOCUMENTS)
    return drop_toxic(
        docs, fit_toxicity_model(training_docs, training_labels(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents left with no content.

    Null and empty texts are kept, identical rows are deduplicated, and `n_chars` is recomputed.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, 0.8 similarity).

    Texts without words never match and are kept. Identical rows are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and order the corpus, weighting each source by the square root of its size.

    The sample size is the input row count, including duplicates. Null sources form one group.
    """
    return mix_sources(docs, temperature_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `sf_dir`, staging each output as Parquet in the checkpoint directory."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    previous_outputs = []
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
        discard(*previous_outputs)
        previous_outputs = [docs]
    return docs
