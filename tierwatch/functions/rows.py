"""Helpers for aliasing columns and unpivoting wide rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for `select(*named(...))` and `agg(*named(...))`."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build an expression that explodes each input row into the given output rows."""
    return F.inline(F.array(*(F.struct(*named(**row)) for row in rows)))


def as_doubles(*columns: str) -> dict[str, Column]:
    """Build a `withColumns` mapping that casts to double. Apply it after all exact arithmetic."""
    return {name: F.col(name).cast("double") for name in columns}
