"""Detect communities of elements that co-occur in the same sets, using label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.operators.grouping import aggregate_by_key
from tierwatch.operators.joins import SaltedFacts, skew_join
from tierwatch.operators.skew import HotKeys, find_hot_keys
from tierwatch.sources.scratch import stage, stage_with_metrics

# Vote weights are integers so that their sums, and the winning labels, do not depend on row order.
_MAX_VOTE_WEIGHT = 2**10
_TIEBREAK_RANGE = 2**32
_HUB_DEGREE_FACTOR = 2


def with_communities(memberships: DataFrame, iterations: int = 2) -> DataFrame:
    """Add each element's `community` ID to distinct `(set_id, element)` rows.

    Every set starts with a unique label, and each element takes the top-voted label among its sets.
    Labels then propagate from elements to sets and back for `iterations` more rounds.
    Iterations shuffle hashes instead of raw keys; a collision would only mix two communities.
    """
    hash_cols = {"_set": F.xxhash64("set_id"), "_element": F.xxhash64("element")}
    hashed = memberships.withColumns(hash_cols)
    edges = hashed.select(*hash_cols)
    set_degrees, set_metrics = stage_with_metrics(
        edges.groupBy("_set").count(), mean=F.avg("count")
    )
    edges_by_set = SaltedFacts(edges, "_set", set_degrees)
    hot_sets = find_hot_keys(edges, ["_set"], set_degrees)
    hot_elements = find_hot_keys(edges, ["_element"])

    def propagate_to_elements(set_labels: DataFrame) -> DataFrame:
        return _elect(
            edges_by_set.join(_with_vote_weights(set_labels, set_metrics["mean"])),
            "_element",
            hot_elements,
        )

    initial_labels = propagate_to_elements(
        set_degrees.withColumn("community", F.col("_set"))
    )
    labels, element_metrics = stage_with_metrics(initial_labels, mean=F.avg("count"))
    edges_by_element = SaltedFacts(edges, "_element", labels)
    for _ in range(iterations):
        votes = edges_by_element.join(
            _with_vote_weights(labels, element_metrics["mean"])
        )
        labels = propagate_to_elements(_elect(votes, "_set", hot_sets))
    return skew_join(hashed, stage(labels.drop("count")), "_element").drop(*hash_cols)


def _with_vote_weights(labels: DataFrame, mean_degree: float | None) -> DataFrame:
    """Replace each node's degree (`count`) with its `vote` weight.

    A node of degree 1 only repeats its neighbour's label, so it gets the minimum weight. The weight
    grows with degree up to twice the mean, then decays quickly so that hubs (an element in every set,
    or a set with every element) do not merge unrelated communities.
    """
    hub_threshold = _HUB_DEGREE_FACTOR * (mean_degree or 1)
    degree = F.col("count")
    weight = F.least(
        F.sqrt((degree - 1) / hub_threshold), (hub_threshold / degree) ** 2
    )
    return labels.withColumn("vote", F.floor(weight * _MAX_VOTE_WEIGHT) + 1).drop(
        "count"
    )


def _elect(votes: DataFrame, key: str, hot_keys: HotKeys | None) -> DataFrame:
    """Return each key's top `community` by total vote weight, and the `count` of votes for the key."""
    votes = votes.select(key, "community", "vote", F.lit(1).alias("count"))
    sums = F.sum("vote").alias("vote"), F.sum("count").alias("count")
    score_with_tiebreak = (
        F.col("vote") + F.pmod("community", F.lit(_TIEBREAK_RANGE)) / _TIEBREAK_RANGE
    )
    top_community = F.max_by("community", score_with_tiebreak).alias("community")

    def aggregate_votes(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key, "community")
            .agg(*sums)
            .groupBy(key)
            .agg(top_community, sums[1])
        )

    return aggregate_by_key(votes, key, aggregate_votes, hot_keys)
