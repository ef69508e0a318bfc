"""Corpus table schemas and the training label reader."""

from pyspark.sql import DataFrame, SparkSession

from tierwatch.llm.documents import is_held_out
from tierwatch.sources.schemas import COUNT, ID, INT, TEXT, define_table
from tierwatch.sources.tables import read_table

DOCUMENTS = define_table(
    "documents", doc_id=ID, text=TEXT, lang=TEXT, source=TEXT, n_chars=COUNT
)
LABELS = define_table("labels", doc_id=ID, quality=INT, toxic=INT)
BENCHMARK = define_table("benchmark", item_id=ID, text=TEXT)
PAGES = define_table("pages", page_id=ID, url=TEXT, html=TEXT)
CONVERSATIONS = define_table("conversations", conv_id=ID, turn=ID, role=TEXT, text=TEXT)

LABEL_FOLDS = 5


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the held-out evaluation fold."""
    return read_table(spark, data_dir, LABELS).filter(~is_held_out(LABEL_FOLDS))
