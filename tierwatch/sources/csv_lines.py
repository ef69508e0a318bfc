"""Strict parsing of CSV lines stored in a string column.

`from_csv` repairs stray quotes, trims padding and treats backslashes as escapes. Ingestion must
reject malformed lines and preserve valid ones unchanged, so a regex enforces the exact grammar.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A field is either quoted with inner quotes doubled, or contains no commas or quotes. Possessive
# quantifiers prevent backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_csv_line(line: Column, schema: StructType) -> Column:
    """Parse a CSV line into a struct, or null if it is malformed or has the wrong field count.

    Empty fields, quoted or not, and values that cannot be cast to their type become null.
    """
    is_valid = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    values = [
        _unquote(fields[index]).try_cast(column.dataType).alias(column.name)
        for index, column in enumerate(schema)
    ]
    return F.when(is_valid, F.struct(*values))


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"\z', "")
    return F.nullif(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(""))
