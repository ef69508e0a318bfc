"""Jobs that load suppliers and supply records into warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwatch.functions.rows import as_doubles
from tierwatch.model import SNAPSHOT_DATE
from tierwatch.plans.ingest import extracts, numbering, refresh
from tierwatch.plans.inputs import read_records, read_suppliers, write_scores
from tierwatch.plans.scoring.scores import SCORE_RESULT_COLUMNS, score
from tierwatch.sources.schemas import (
    RECORD_DEFAULTS,
    RECORD_FLAGS,
    RECORD_MESSAGES,
    RECORD_FIELDS,
    RECORDS,
    SUPPLIER_FILES,
    SUPPLIERS,
)
from tierwatch.sources.scratch import stage
from tierwatch.sources.tables import conform_to_schema, read_raw_table, read_table
from tierwatch.sources.warehouse import open_warehouse

NUMBERED_RECORDS = "numbered_records"


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        extracts.validate_supplier_lines(read_table(spark, data_dir, SUPPLIER_FILES))
    )


def _read_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    # Deduplicate redelivered messages after parsing to shuffle typed values, not raw payloads.
    messages = read_table(spark, data_dir, RECORD_MESSAGES)
    return stage(extracts.validate_record_messages(messages).distinct())


def replace_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully refresh the supplier and record tables, and truncate the score table.

    Returns a load summary with row and null counts for each column of the written tables.
    """
    warehouse = open_warehouse(spark, output_dir, data_dir)
    suppliers = read_suppliers(spark, data_dir)
    records = read_records(spark, data_dir)
    return refresh.build_load_summary(
        refresh.write_input_tables(warehouse, suppliers, records)
    )


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform a record export with mismatched types or extra or missing columns to the schema.

    A missing `sole_source` or `disruption_incidents` column defaults to 0; explicit nulls are kept.
    """
    raw_records = read_raw_table(spark, data_dir, RECORDS)
    return conform_to_schema(raw_records, RECORDS, RECORD_DEFAULTS, RECORD_FLAGS)


def load_suppliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV supplier lists into the supplier table, enforcing its key and required columns.

    Overwrites `supplier_master` and the quarantine table `rejected_supplier_lines`. Returns each
    line's status, with its values if it was loaded.
    """
    validated = _read_validated_lines(spark, data_dir)
    open_warehouse(spark, output_dir, data_dir).replace_all(
        {
            SUPPLIERS.name: extracts.get_loaded_suppliers(validated),
            extracts.LINE_QUARANTINE: extracts.get_rejected_lines(validated),
        }
    )
    return validated.select("line_id", "status", *SUPPLIERS.columns)


def load_supply_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw JSON messages into the record table, applying its declared types and defaults.

    Overwrites `supply_chain_records` and the quarantine table `rejected_record_messages`. Returns
    each distinct message's status, with its values if it was loaded.
    """
    validated = _read_validated_messages(spark, data_dir)
    open_warehouse(spark, output_dir, data_dir).replace_all(
        {
            RECORDS.name: extracts.loaded_records(validated),
            extracts.MESSAGE_QUARANTINE: extracts.rejected_messages(validated),
        }
    )
    return validated.select("message_id", "status", *RECORD_FIELDS)


def score_raw_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Ingest raw supplier files and record messages, then compute and write the scores.

    Overwrites both quarantine tables, both input tables and `risk_scores`. Only successfully loaded
    rows are scored.
    """
    warehouse = open_warehouse(spark, output_dir, data_dir)
    lines = _read_validated_lines(spark, data_dir)
    messages = _read_validated_messages(spark, data_dir)
    warehouse.replace_all(
        {
            extracts.LINE_QUARANTINE: extracts.get_rejected_lines(lines),
            extracts.MESSAGE_QUARANTINE: extracts.rejected_messages(messages),
        }
    )
    suppliers = extracts.get_loaded_suppliers(lines)
    records = extracts.loaded_records(messages)
    tables = refresh.write_input_tables(warehouse, suppliers, records)
    scored = score(tables[SUPPLIERS.name], tables[RECORDS.name], run_date)
    write_scores(warehouse, scored)
    result = scored.select(*SUPPLIERS.columns, *SCORE_RESULT_COLUMNS, "scored_on")
    return result.withColumns(as_doubles("total_spend"))


def assign_record_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign surrogate ids to newly loaded records, starting above the highest existing id.

    Appends to `numbered_records`. Messages already in the table keep their ids, so the job is
    idempotent and safe to restart or run incrementally.
    """
    warehouse = open_warehouse(spark, output_dir, data_dir)
    incoming = extracts.loaded_records(_read_validated_messages(spark, data_dir))
    existing = warehouse.read(NUMBERED_RECORDS, incoming.schema)
    first_id = numbering.next_free_id(read_records(spark, data_dir), existing)
    new_records = numbering.number_new_records(incoming, existing, first_id)
    warehouse.append_batch(NUMBERED_RECORDS, new_records, batch_id=first_id)
    stored = warehouse.read(NUMBERED_RECORDS, incoming.schema)
    return stored.select("message_id", "id", "supplier_id", "material")
