"""Approximate set cover: select a small, non-redundant family of sets that covers every element."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.operators.joins import skew_join
from tierwatch.sources.scratch import discard, stage, stage_counted

_MAX_COVER_SIZE_RATIO = Fraction(11, 10)


def approximate_set_cover(memberships: DataFrame) -> DataFrame:
    """Return the `set_id`s of a minimal cover of distinct, non-null `(set_id, element)` rows.

    The result is at most 10% larger than the standard greedy cover, which breaks ties by id. That
    baseline can need one pass per set (on a chain, for example), so a candidate greedy cover is
    computed first, with ties resolved in parallel. Baseline passes then run only until the sets
    they selected, plus a lower bound on those still needed, prove the candidate small enough.
    Usually no baseline pass is needed.
    """
    required, required_count, remaining = _extract_required_sets(memberships)
    if remaining.isEmpty():
        return required
    selections = [
        sets for sets, _, _ in _run_greedy_passes(_with_local_tiebreaks(remaining))
    ]
    extra, extra_count = stage_counted(
        _prune_redundant_sets(remaining, reduce(DataFrame.union, selections))
    )

    def meets_size_bound(selected_count: int, residual: DataFrame) -> bool:
        def is_within_ratio(lower_bound: int) -> bool:
            return required_count + extra_count <= ceil(
                _MAX_COVER_SIZE_RATIO * lower_bound
            )

        return is_within_ratio(selected_count) or is_within_ratio(
            selected_count + _cover_size_lower_bound(residual)
        )

    if meets_size_bound(required_count, remaining):
        return required.union(extra)
    baseline, baseline_count = [], 0
    for sets, count, uncovered in _run_greedy_passes(
        memberships.withColumn("tie", F.lit(0))
    ):
        baseline = [*baseline, sets]
        baseline_count = baseline_count + count
        _, pending_required_count, residual = _extract_required_sets(uncovered)
        if meets_size_bound(baseline_count + pending_required_count, residual):
            return required.union(extra)
    return _prune_redundant_sets(memberships, reduce(DataFrame.union, baseline))


def _extract_required_sets(memberships: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """Return the sets that uniquely cover an element, their count, and the rows left uncovered."""
    frequencies = memberships.groupBy("element").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("set_id")
    )
    required, count = stage_counted(
        frequencies.where(F.col("holders") == 1).select("set_id").distinct()
    )
    return required, count, stage(_filter_uncovered(memberships, required))


def _filter_by_sets(memberships: DataFrame, sets: DataFrame) -> DataFrame:
    return skew_join(memberships, sets, "set_id", "left_semi")


def _filter_uncovered(memberships: DataFrame, sets: DataFrame) -> DataFrame:
    covered = _filter_by_sets(memberships, sets).select("element").distinct()
    return skew_join(memberships, covered, "element", "left_anti")


def _run_greedy_passes(
    memberships: DataFrame,
) -> Iterator[tuple[DataFrame, int, DataFrame]]:
    """Run greedy set cover, ranking sets by most uncovered elements, then lowest `tie` and id.

    Each pass selects only sets that the sequential algorithm would also select, and yields those
    sets, their count, and the rows still uncovered.
    """
    uncovered, uncovered_count = memberships, None
    while uncovered_count != 0:
        sets, count = stage_counted(_unrivalled_sets(uncovered))
        previous = uncovered
        uncovered, uncovered_count = stage_counted(_filter_uncovered(previous, sets))
        if previous is not memberships:
            discard(previous)
        yield sets, count, uncovered


def _unrivalled_sets(memberships: DataFrame) -> DataFrame:
    """Return the sets that rank first for all their elements, so no other set can cut their gain."""
    gains = memberships.groupBy("set_id").agg(F.count("*").alias("gain"))
    priority = F.struct((-F.col("gain")).alias("rank"), "tie", "set_id", "gain")
    best_sets = (
        skew_join(memberships, gains, "set_id").groupBy("element").agg(F.min(priority))
    )
    best_counts = (
        best_sets.toDF("element", "offer").groupBy("offer.set_id", "offer.gain").count()
    )
    return best_counts.where(F.col("count") == F.col("gain")).select("set_id")


def _with_local_tiebreaks(memberships: DataFrame) -> DataFrame:
    """Add a `tie` column that favours the standard greedy choice among sets with nearby ids.

    Rows are sorted by id and each Arrow batch is solved independently. The local solutions only
    break ties, so the cover is greedy regardless of the batch boundaries. A hash breaks the
    remaining ties, which keeps the number of passes logarithmic.
    """

    def compute_local_gains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = defaultdict(set)
            for set_id, element in batch.itertuples(index=False):
                sets[set_id].add(element)
            queue = sorted((-len(elements), key) for key, elements in sets.items())
            covered, gains = set(), {}
            while queue:
                queued_rank, key = heapq.heappop(queue)
                gain = len(sets[key] - covered)
                if gain == -queued_rank:
                    covered |= sets[key]
                    gains[key] = gain
                elif gain:
                    heapq.heappush(queue, (-gain, key))
            yield pd.DataFrame(gains.items(), columns=["set_id", "gain"])

    rows = memberships.select("set_id", "element")
    ordered = rows.repartitionByRange(*rows.columns).sortWithinPartitions("set_id")
    local_gains = ordered.mapInPandas(
        compute_local_gains, rows.select("set_id").schema.add("gain", "long")
    )
    local_gains = stage(
        local_gains.groupBy("set_id").agg(F.sum("gain").alias("advice"))
    )
    tiebreak = F.struct(
        (-F.zeroifnull("advice")).alias("rank"), F.xxhash64("set_id").alias("hash")
    )
    return skew_join(rows, local_gains, "set_id", "left").select(
        *rows.columns, tiebreak.alias("tie")
    )


def _prune_redundant_sets(memberships: DataFrame, cover: DataFrame) -> DataFrame:
    """Remove sets from a cover until each remaining set uniquely covers some element.

    Each pass assigns every element to one set, preferring non-redundant sets, and drops all sets
    with no assigned element.
    """
    while True:
        cover_rows = stage(_filter_by_sets(memberships, cover))
        frequencies = cover_rows.groupBy("element").agg(F.count("*").alias("holders"))
        cover_sets = skew_join(cover_rows, frequencies, "element").groupBy("set_id")
        cover_sets = stage(cover_sets.agg((F.min("holders") > 1).alias("spare")))
        if cover_sets.where("spare").isEmpty():
            return cover_sets.select("set_id")
        best_set = F.min(
            F.struct("spare", F.xxhash64("set_id").alias("tie"), "set_id")
        ).set_id
        assignments = (
            skew_join(cover_rows, cover_sets, "set_id")
            .groupBy("element")
            .agg(best_set.alias("set_id"))
        )
        cover = assignments.select("set_id").distinct()


def _cover_size_lower_bound(memberships: DataFrame) -> int:
    """Return a lower bound on cover size. Each element costs at least 1 / size of its largest set."""
    sizes = memberships.groupBy("set_id").agg(F.count("*").alias("size"))
    max_sizes = (
        skew_join(memberships, sizes, "set_id").groupBy("element").agg(F.max("size"))
    )
    fractional_bound = (
        max_sizes.toDF("element", "size").agg(F.sum(1 / F.col("size"))).first()[0] or 0
    )
    return max(
        ceil(fractional_bound * (1 - 1e-9)), _count_independent_elements(memberships)
    )


def _count_independent_elements(memberships: DataFrame) -> int:
    """Count a subset of elements in which no two share a set. Any cover needs one set for each."""
    frequencies = memberships.groupBy("element").agg(F.count("*").alias("holders"))
    rarest = F.min(F.struct("holders", F.xxhash64("element").alias("tie"), "element"))
    rarest_per_set = (
        skew_join(memberships, frequencies, "element")
        .groupBy("set_id")
        .agg(rarest.alias("pick"))
    )
    rarest_counts = rarest_per_set.groupBy("pick.element", "pick.holders").count()
    return rarest_counts.where(F.col("count") == F.col("holders")).count()
