"""Exact set-similarity self-join that avoids a pair explosion on frequent elements.

Candidates come from prefix filtering. With elements sorted by ascending frequency, two sets with
enough overlap must share an element in their prefixes. Only the prefixes are joined, and they
rarely contain frequent elements (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). For small sets of mostly frequent elements, where they do, the join key is a
combination of several elements. A per-set bitmap prunes most false positives during the join
(Sandes et al., "Bitmap filter", 2017). The remaining candidates are verified row by row, so no task
has to hold an entire set.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.rows import named
from tierwatch.operators.joins import skew_join, tiled_join
from tierwatch.operators.ordered import (
    group_sum,
    group_xor,
    rows_before,
    with_running_aggregates,
)
from tierwatch.sources.scratch import stage

# Small sets are joined on combination signatures, so every potential match must emit them too.
_SMALL_SET_SIZE = 16
_MAX_SET_SIZE_FOR_COMBINATIONS = 32
_MAX_COMBINATION_LENGTH = 3

# Each element flips one mask bit, so Hamming distance is a lower bound on differing elements.
_MASK_COLUMNS = ("mask_1", "mask_2")
_SET_COLUMNS = ("set_id", "size", *_MASK_COLUMNS)

# Prevents floating-point error from rounding an integer bound up to the next integer.
_TOLERANCE_FACTOR = 1 - 1e-12


@dataclass(frozen=True)
class _SimilarityThreshold:
    similarity: float
    shared: int

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap required for two sets of the given sizes."""
        jaccard_bound = (size + other_size) * (
            self.similarity / (1 + self.similarity) * _TOLERANCE_FACTOR
        )
        return F.greatest(F.ceil(jaccard_bound), F.lit(self.shared))


def find_similar_sets(
    memberships: DataFrame,
    min_similarity: float,
    min_shared: int,
    frequency_cutoff: int = 1024,
) -> DataFrame:
    """Return all pairs of sets that meet the minimum overlap and Jaccard similarity.

    `memberships` must contain distinct, non-null `(set_id, element)` rows. The result has `set_a`
    (the smaller id), `set_b`, `shared` and `similarity`. Elements in at least `frequency_cutoff`
    sets are treated as frequent, which only affects performance.
    """
    if not 0 < min_similarity <= 1 or min_shared < 1:
        raise ValueError(
            "min_similarity must lie in (0, 1] and min_shared must be at least 1"
        )
    threshold = _SimilarityThreshold(min_similarity, min_shared)
    ranked = stage(
        _rank_elements_by_rarity(memberships).filter(F.col("size") >= min_shared)
    )
    candidates = stage(_generate_candidate_pairs(ranked, threshold, frequency_cutoff))

    elements = ranked.select("set_id", "element")
    probes = tiled_join(candidates, elements.toDF("small_id", "element"), "small_id")
    matches = skew_join(probes, elements, ["set_id", "element"], "left_semi")
    pairs = matches.groupBy("small_id", "small_size", "set_id", "size").count()
    overlap = F.col("count")
    return pairs.select(
        *named(
            set_a=F.least("small_id", "set_id"),
            set_b=F.greatest("small_id", "set_id"),
            shared=overlap,
            similarity=overlap / (F.col("size") + F.col("small_size") - overlap),
        )
    ).filter((F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity))


def _rank_elements_by_rarity(memberships: DataFrame) -> DataFrame:
    """Rank each set's elements by ascending frequency, adding `size`, bitmasks and `remaining`.

    `remaining` counts the current element and those after it. Elements unique to one set count
    towards its size and are then dropped.
    """
    frequencies = memberships.groupBy("element").agg(F.count("*").alias("frequency"))
    mask_index = F.pmod(F.hash("element"), F.lit(len(_MASK_COLUMNS)))
    bit = F.expr("shiftleft(1L, int(xxhash64(element) & 63))")
    ranked = with_running_aggregates(
        stage(skew_join(memberships, frequencies, "element")),
        ["set_id"],
        ["frequency", "element"],
        position=rows_before(),
        size=group_sum(F.lit(1)),
        **{
            mask: group_xor(F.when(mask_index == i, bit).otherwise(0))
            for i, mask in enumerate(_MASK_COLUMNS)
        },
    )
    remaining = (F.col("size") - F.col("position")).alias("remaining")
    shared_elements = ranked.filter(F.col("frequency") > 1)
    return shared_elements.select(*_SET_COLUMNS, "element", "frequency", remaining)


def _generate_candidate_pairs(
    ranked: DataFrame, threshold: _SimilarityThreshold, frequency_cutoff: int
) -> DataFrame:
    """Pair each set with sets of equal or smaller size that pass the prefix and bitmap filters.

    `reach` is the upper bound on the overlap if the signature contains the first shared elements.
    """
    size, reach = F.col("size"), F.col("reach")
    is_frequent = F.col("frequency") >= frequency_cutoff
    is_small_set = size <= min(
        _SMALL_SET_SIZE, int(_MAX_SET_SIZE_FOR_COMBINATIONS * threshold.similarity)
    )
    element_signature_columns = named(
        signature=F.xxhash64("element"), reach=F.col("remaining")
    )
    combinable = ranked.filter(is_frequent & (size <= _MAX_SET_SIZE_FOR_COMBINATIONS))
    combinations = stage(
        _generate_combination_signatures(
            combinable, min(threshold.shared, _MAX_COMBINATION_LENGTH)
        )
    )
    larger_prefixes = (
        ranked.select(*_SET_COLUMNS, *element_signature_columns)
        .union(combinations)
        .filter(reach >= threshold.overlap(size, size * threshold.similarity))
    )
    smaller_prefixes = (
        ranked.filter(~(is_frequent & is_small_set))
        .select(*_SET_COLUMNS, *element_signature_columns)
        .union(combinations.filter(is_small_set))
        .filter(reach >= threshold.overlap(size, size))
        .toDF(
            "small_id",
            *(f"small_{name}" for name in _SET_COLUMNS[1:]),
            "signature",
            "small_reach",
        )
    )
    small_size = F.col("small_size")
    is_ordered = (small_size < size) | (
        (small_size == size) & (F.col("small_id") < F.col("set_id"))
    )
    hamming_distance = sum(
        F.bit_count(F.col(mask).bitwiseXOR(F.col(f"small_{mask}")))
        for mask in _MASK_COLUMNS
    )
    max_overlap = F.least(
        reach, "small_reach", (size + small_size - hamming_distance) / 2
    )
    return (
        tiled_join(larger_prefixes, smaller_prefixes, "signature")
        .filter(is_ordered & (max_overlap >= threshold.overlap(size, small_size)))
        .select("small_id", "small_size", "set_id", "size")
        .distinct()
    )


def _generate_combination_signatures(ranked: DataFrame, length: int) -> DataFrame:
    """Generate a signature for each combination of `length` elements. The sets must be small."""
    entries = F.sort_array(F.collect_list(F.struct("remaining", "element")), asc=False)
    signatures = ranked.groupBy(*_SET_COLUMNS).agg(entries.alias("entries"))
    signatures = signatures.withColumns(
        {"signature": F.lit(0), "remaining": F.col("size") + 1}
    )
    for _ in range(length):
        signatures = (
            signatures.withColumn("next", F.explode("entries"))
            .filter(F.col("next.remaining") < F.col("remaining"))
            .withColumn("signature", F.xxhash64("signature", "next.element"))
            .withColumn("remaining", F.col("next.remaining"))
        )
    reach = F.col("remaining") + (length - 1)
    return signatures.select(*_SET_COLUMNS, "signature", reach.alias("reach"))
