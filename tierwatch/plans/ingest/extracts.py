"""Validation of raw extracts: CSV supplier lists and JSON record messages.

Each raw row gets a `status` of 'loaded' or a rejection reason. Loaded rows contain typed values,
while rejected rows keep their raw text for the quarantine tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.sources.csv_lines import parse_csv_line
from tierwatch.sources.json_objects import parse_json_objects
from tierwatch.sources.schemas import (
    RECORD_DEFAULTS,
    RECORD_FLAGS,
    RECORD_FIELDS,
    SUPPLIERS,
    define_table,
)
from tierwatch.sources.scratch import stage

LOADED = "loaded"
LINE_QUARANTINE = "rejected_supplier_lines"
MESSAGE_QUARANTINE = "rejected_record_messages"

_HEADER_LINE = ",".join(SUPPLIERS.columns)
_PAYLOAD_SCHEMA = define_table("payload", **RECORD_FIELDS)


def _is_loaded() -> Column:
    return F.col("status") == LOADED


def _keep_values_or_raw_text(
    df: DataFrame, value_columns: list[str], raw_column: str
) -> DataFrame:
    loaded_values = {name: F.when(_is_loaded(), F.col(name)) for name in value_columns}
    return df.withColumns(
        {**loaded_values, raw_column: F.when(~_is_loaded(), F.col(raw_column))}
    )


def validate_supplier_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines and assign each a validation status, skipping blank lines and headers.

    The status is 'malformed' if the line does not have exactly four CSV fields, 'missing_value' if
    a field is empty, and 'duplicate_key' if an earlier line with the same supplier id was loaded.
    Values are not trimmed.
    """
    parsed = stage(
        lines.filter(~F.col("raw_line").isin("", _HEADER_LINE))
        .withColumn("fields", parse_csv_line(F.col("raw_line"), SUPPLIERS.schema))
        .select(*lines.columns, F.col("fields").isNull().alias("malformed"), "fields.*")
    )
    # Join back on `line_id` rather than `supplier_id` to avoid skew from heavily duplicated ids.
    first_lines = (
        parsed.dropna(subset=SUPPLIERS.columns)
        .groupBy("supplier_id")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id", F.lit(True).alias("first"))
    )
    status = (
        F.when(F.col("malformed"), "malformed")
        .when(F.exists(F.array(*SUPPLIERS.columns), F.isnull), "missing_value")
        .when(F.col("first").isNull(), "duplicate_key")
        .otherwise(LOADED)
    )
    checked_lines = parsed.join(first_lines, "line_id", "left").withColumn(
        "status", status
    )
    return _keep_values_or_raw_text(
        checked_lines.drop("malformed", "first"), SUPPLIERS.columns, "raw_line"
    )


def validate_record_messages(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages and assign each a validation status.

    The status is 'malformed' if the payload is not a single JSON object, 'bad_value' on a type
    mismatch or overflow, and 'missing_material' if `material` is null. Implausible measures and
    unknown suppliers are loaded and reported by the data quality jobs. The caller is responsible
    for deduplicating redelivered messages.
    """
    parsed = parse_json_objects(
        messages, "payload", _PAYLOAD_SCHEMA.schema, RECORD_DEFAULTS, RECORD_FLAGS
    )
    status = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("bad_value"), "bad_value")
        .when(F.col("material").isNull(), "missing_material")
        .otherwise(LOADED)
    )
    checked_messages = parsed.withColumn("status", status).drop(
        "malformed", "bad_value"
    )
    return _keep_values_or_raw_text(
        checked_messages, _PAYLOAD_SCHEMA.columns, "payload"
    )


def get_loaded_suppliers(checked_lines: DataFrame) -> DataFrame:
    return checked_lines.filter(_is_loaded()).select(SUPPLIERS.columns)


def get_rejected_lines(checked_lines: DataFrame) -> DataFrame:
    return checked_lines.filter(~_is_loaded()).select(
        "line_id", "file_name", "raw_line", "status"
    )


def loaded_records(checked_messages: DataFrame) -> DataFrame:
    """Return the loaded messages as supply records, with a null `id` to be assigned later."""
    loaded = checked_messages.filter(_is_loaded())
    null_id = F.lit(None).cast("long").alias("id")
    return loaded.select(null_id, *RECORD_FIELDS, "message_id", "sent_at")


def rejected_messages(checked_messages: DataFrame) -> DataFrame:
    rejected = checked_messages.filter(~_is_loaded())
    return rejected.select("message_id", "sent_at", "payload", "status")
