"""Explicit schemas for all tables. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
ID = COUNT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
PERCENT = DecimalType(5, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A table's storage name and schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def extended(self, **columns: DataType) -> "Table":
        """Return a copy of this table definition with the given columns appended."""
        existing_columns = {field.name: field.dataType for field in self.schema}
        return define_table(self.name, **existing_columns, **columns)


def define_table(name: str, /, **columns: DataType) -> Table:
    """Create a table definition with the given columns, in order."""
    return Table(name, StructType([StructField(*column) for column in columns.items()]))


SUPPLIER_FIELDS = {
    "supplier_id": TEXT,
    "supplier_name": TEXT,
    "country": TEXT,
    "region": TEXT,
}
RECORD_MEASURES = {
    "annual_spend_usd": MONEY,
    "lead_time_days": INT,
    "on_time_delivery_pct": PERCENT,
    "quality_reject_pct": PERCENT,
    "sole_source": INT,
    "geopolitical_risk_score": INT,
    "regulatory_compliance": TEXT,
    "last_audit_days_ago": INT,
    "disruption_incidents": INT,
}
RECORD_FIELDS = {
    "supplier_id": TEXT,
    "material": TEXT,
    **RECORD_MEASURES,
    "record_date": DATE,
}
CHANGE_METADATA_FIELDS = {"change_id": ID, "change_kind": TEXT, "changed_at": TIMESTAMP}

# Default values for columns missing from the source. Explicit nulls are preserved.
RECORD_DEFAULTS = {"sole_source": 0, "disruption_incidents": 0}
RECORD_FLAGS = ("sole_source",)

SUPPLIERS = define_table("supplier_master", **SUPPLIER_FIELDS)
RECORDS = define_table("supply_chain_records", id=ID, **RECORD_FIELDS)
RISK_SCORES = define_table(
    "risk_scores",
    **SUPPLIER_FIELDS,
    composite_score=DOUBLE,
    risk_tier=TEXT,
    scored_on=DATE,
)

SUPPLIER_FILES = define_table(
    "supplier_files", line_id=ID, file_name=TEXT, raw_line=TEXT
)
RECORD_MESSAGES = define_table(
    "record_messages", message_id=ID, sent_at=TIMESTAMP, payload=TEXT
)
SUPPLIER_CHANGES = define_table(
    "supplier_changes", **CHANGE_METADATA_FIELDS, **SUPPLIER_FIELDS
)
RECORD_CHANGES = define_table(
    "record_changes", **CHANGE_METADATA_FIELDS, id=ID, **RECORD_FIELDS
)

PURCHASE_LINES = define_table(
    "purchase_lines",
    line_id=ID,
    supplier_id=TEXT,
    material=TEXT,
    ordered_on=DATE,
    promised_on=DATE,
    received_at=TIMESTAMP,
    quantity=INT,
    rejected_quantity=INT,
    amount_usd=MONEY,
)
AUDITS = define_table(
    "supplier_audits",
    audit_id=ID,
    supplier_id=TEXT,
    audited_on=DATE,
    authority=TEXT,
    outcome=TEXT,
)
INCIDENTS = define_table(
    "disruption_events",
    incident_id=ID,
    supplier_id=TEXT,
    material=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    cause=TEXT,
    remarks=TEXT,
)
MATERIAL_INPUTS = define_table("material_inputs", product=TEXT, input_material=TEXT)
COUNTRY_RATINGS = define_table(
    "country_ratings",
    rating_id=ID,
    country=TEXT,
    valid_from=DATE,
    risk_level=INT,
    reason=TEXT,
)

INPUT_TABLES = (
    SUPPLIERS,
    RECORDS,
    SUPPLIER_FILES,
    RECORD_MESSAGES,
    SUPPLIER_CHANGES,
    RECORD_CHANGES,
    PURCHASE_LINES,
    AUDITS,
    INCIDENTS,
    MATERIAL_INPUTS,
    COUNTRY_RATINGS,
)
