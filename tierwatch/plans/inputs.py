"""Shared job helpers for reading model inputs and for reading and writing scores."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwatch.model import SNAPSHOT_DATE
from tierwatch.plans.scoring.scores import (
    score,
    select_score_columns,
    with_stored_scores,
)
from tierwatch.sources.schemas import RECORDS, RISK_SCORES, SUPPLIERS
from tierwatch.sources.scratch import scratch_scope
from tierwatch.sources.tables import read_table
from tierwatch.sources.warehouse import Warehouse

_shared_scores: ContextVar[dict[tuple, DataFrame]] = ContextVar("shared_scores")


def read_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUPPLIERS)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECORDS)


def read_scored(
    spark: SparkSession,
    data_dir: str,
    run_date: date = SNAPSHOT_DATE,
    scores_dir: str | None = None,
) -> DataFrame:
    """Score the suppliers in `data_dir` with the standard model.

    If `scores_dir` is set, read each supplier's score, tier and date from the `risk_scores` table
    in that directory instead. Suppliers with no matching row are excluded.
    """
    cache = _shared_scores.get({})
    key = (data_dir, run_date, scores_dir)
    if key not in cache:
        inputs = read_suppliers(spark, data_dir), read_records(spark, data_dir)
        if scores_dir:
            cache[key] = with_stored_scores(
                *inputs, read_table(spark, scores_dir, RISK_SCORES)
            )
        else:
            cache[key] = score(*inputs, run_date)
    return cache[key]


def read_scores(
    spark: SparkSession,
    data_dir: str,
    run_date: date = SNAPSHOT_DATE,
    scores_dir: str | None = None,
) -> DataFrame:
    """Read the score table from `scores_dir` if set, avoiding a record scan; else compute it."""
    if scores_dir:
        return read_table(spark, scores_dir, RISK_SCORES)
    return read_scored(spark, data_dir, run_date)


@contextmanager
def shared_scores(spark: SparkSession) -> Iterator[None]:
    """Open a scratch scope in which jobs reuse the cached scores for each data directory."""
    token = _shared_scores.set({})
    try:
        with scratch_scope(spark):
            yield
    finally:
        _shared_scores.reset(token)


def write_scores(warehouse: Warehouse, scored: DataFrame) -> DataFrame:
    """Overwrite `risk_scores` and return the written table."""
    return warehouse.replace(RISK_SCORES.name, select_score_columns(scored))
