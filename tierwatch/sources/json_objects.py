"""Strict, typed parsing of JSON objects stored in a string column.

Parsing directly to the declared types would coerce numbers to strings, and could not distinguish a
missing key from an explicit null or an invalid value. Instead, each declared key is read as a
variant, which preserves its original type, and is then validated and cast. Everything runs in the
JVM, and a typical payload is parsed only once.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_objects(
    df: DataFrame,
    column: str,
    schema: StructType,
    defaults: Mapping[str, Any],
    flag_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse the JSON in `column` into the schema's columns and add two validation columns.

    `malformed` is true unless the payload is exactly one JSON object. `bad_value` is true if a
    declared key's value has the wrong type or overflows its type. Missing keys take their default,
    and the integer columns in `flag_columns` also accept true and false.
    """
    payload = F.col(column)
    variants = F.col("_variants")
    values, cast_failures = {}, []
    for field in schema:
        variant = variants[field.name]
        typed = _cast_variant(
            variant, field, payload, is_flag=field.name in flag_columns
        )
        values[field.name] = F.when(
            variant.isNull(), defaults.get(field.name)
        ).otherwise(typed)
        cast_failures.append(
            F.isnull(field.name) & variant.isNotNull() & ~F.is_variant_null(variant)
        )
    # Valid JSON also fails to parse if a declared key's value cannot be stored as a variant, such
    # as an object with duplicate keys. Re-parsing with no keys distinguishes this from bad syntax.
    has_syntax_error = _unwrap_envelope(_envelope(payload, []), payload).isNull()
    validation_columns = {
        "malformed": F.when(variants.isNull(), has_syntax_error).otherwise(False),
        "bad_value": reduce(or_, cast_failures, variants.isNull()),
    }
    return (
        df.withColumn("_envelope", _envelope(payload, schema.fieldNames()))
        .withColumn("_variants", _unwrap_envelope(F.col("_envelope"), payload))
        .withColumns(values)
        .withColumns(validation_columns)
        .drop("_envelope", "_variants")
    )


def _envelope(payload: Column, keys: Sequence[str]) -> Column:
    """Parse the payload as an array element between two sentinel objects containing its hash.

    Without this wrapper, the parser would stop after the first value and ignore trailing content.
    """
    sentinel = F.concat(F.lit('{"_seal":"'), F.xxhash64(payload), F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, payload, sentinel), F.lit("]}")
    )
    fields = ", ".join(["_seal: string", *(f"`{key}`: variant" for key in keys)])
    schema_ddl = f"items array<struct<{fields}>>, _corrupt_record string"
    return F.from_json(wrapped, schema_ddl, _STRICT_JSON_OPTIONS)


def _unwrap_envelope(envelope: Column, payload: Column) -> Column:
    """Return the payload's variants, or null unless it is the only object between the sentinels."""
    header, body, trailer = (F.get(envelope["items"], index) for index in range(3))
    digest = F.xxhash64(payload).cast("string")
    sentinels_match = (header["_seal"] == digest) & (trailer["_seal"] == digest)
    return F.when(envelope["_corrupt_record"].isNull() & sentinels_match, body)


def _cast_variant(
    variant: Column, field: StructField, payload: Column, is_flag: bool
) -> Column:
    """Cast a variant to the field's type, returning null on a type mismatch or overflow."""
    dtype = F.schema_of_variant(variant)
    value = variant.try_cast(field.dataType)
    match field.dataType:
        case StringType():
            return F.when(dtype == "STRING", value)
        case IntegralType():
            return F.when(
                dtype.isin("BIGINT", "BOOLEAN") if is_flag else dtype == "BIGINT", value
            )
        case DateType():
            return F.when(
                variant.try_cast("string").rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), value
            )
        case DecimalType():
            # Very long numbers and scientific notation lose precision as doubles, so re-parse them.
            reparsed = F.from_json(payload, StructType([field]), _STRICT_JSON_OPTIONS)[
                field.name
            ]
            in_range = F.abs(variant.try_cast("double")).between(1e-38, 1e38)
            exact = F.when(dtype.startswith("DECIMAL") | (dtype == "BIGINT"), value)
            return exact.when(
                dtype == "DOUBLE", F.when(in_range, reparsed).otherwise(value)
            )
        case other:
            raise TypeError(f"no JSON rule for {other.simpleString()}")
