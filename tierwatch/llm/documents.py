"""Shared helpers for the corpus schema: `doc_id`, `text`, and any additional columns.

Both columns may contain nulls and duplicates. Documents are identified by a composite key of id and
text hash, so rows that differ in either are distinct and rows that match on both are duplicates.
Operators pack the input columns into one struct to avoid name collisions with intermediate columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def _key() -> Column:
    fields = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias(
        "text_hash"
    )
    return F.struct(*fields).cast(KEY_TYPE).alias("key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the document `key` and full sanitized `text` for each row."""
    return docs.select(_key(), sanitize_text().alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Pack all columns into the `row` struct and add the document `key`."""
    return pack_rows(docs, _key())


def pack_rows(rows: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pack all columns into the `row` struct and append `extra_columns`."""
    return rows.select(F.struct("*").alias("row"), *extra_columns)


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and append `results`, replacing columns with the same name."""
    columns = [
        results.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in results.items())
    )


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns with the same name."""
    packed_df = pack_rows(docs, struct_column.alias("result"))
    field_names = packed_df.schema["result"].dataType.names
    return unpack_rows(
        packed_df, **{name: F.col("result")[name] for name in field_names}
    )


def is_held_out(num_folds: int) -> Column:
    """Flag rows in the one fold of `num_folds` held out from training; false for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Deterministically sample up to `max_rows` labelled documents as (doc_id, label, text).

    Labels other than 0 and 1 are ignored. Deduplicates by id, keeping the max label and min text.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sampled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
