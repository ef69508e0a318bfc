"""Number formatting for display and name normalisation for matching."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def format_whole_dollars(amount: Column) -> Column:
    """Format an amount like '$1,234,568' or '$-1,200', rounding half to even."""
    return F.concat(F.lit("$"), F.format_number(F.bround(amount, 0), 0))


def format_one_decimal(value: Column) -> Column:
    """Format a score or percentage to one decimal place, rounding exact ties to even."""
    return F.format_number(value, 1)


def match_name(name: Column) -> Column:
    """Normalise a name to lowercase NFKC letters and digits for matching, preserving accents.

    Spark has no Unicode normalisation, so a pandas UDF handles it, for non-ASCII names only.
    """

    def normalize(text: str) -> str:
        normalized = unicodedata.normalize("NFKC", text).lower()
        return "".join(
            char for char in normalized if char.isalpha() or char.isdecimal()
        )

    @F.pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(normalize, na_action="ignore")

    is_ascii = F.octet_length(name) == F.length(name)
    normalized_ascii = F.regexp_replace(F.lower(name), "[^a-z0-9]+", "")
    return F.when(is_ascii, normalized_ascii).otherwise(
        normalize_udf(F.when(~is_ascii, name))
    )
