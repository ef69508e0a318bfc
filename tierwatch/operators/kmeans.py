"""Lloyd's k-means, initialised from a given cluster assignment.

MLlib's DataFrame API only supports random initial centroids. Starting from a known assignment makes
the result reproducible and guarantees a within-cluster variance no greater than the initial one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierwatch.functions.rows import named

Centres = Mapping[int, Sequence[float]]


def refine_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_cluster: Column,
    cluster_count: int,
    tolerance: float = 0.03,
    max_passes: int = 1000,
) -> DataFrame:
    """Add each point's zero-based `cluster` and its `distance` from the cluster's centroid.

    `initial_cluster` gives the starting cluster ids. Iteration stops once the fraction of points
    closer to another centroid is at most `tolerance`; a `RuntimeError` is raised if it does not
    converge within `max_passes`. Identical points share a cluster, and no cluster is empty if there
    are enough distinct points. Each pass scans `points` once, so stage them first.
    """
    summaries = _summarise_clusters(
        points, feature_cols, initial_cluster, initial_cluster
    )
    if not summaries:
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    centroids = {summary.cluster: summary.mean for summary in summaries}
    assignment, means, fully_seeded = None, None, False
    for _ in range(max_passes):
        nearest = _nearest_cluster(feature_cols, centroids)
        summaries = _summarise_clusters(
            points, feature_cols, nearest, assignment if fully_seeded else nearest
        )
        reassigned, total = (
            sum(summary[name] for summary in summaries) for name in ("arrivals", "size")
        )
        if fully_seeded and reassigned <= tolerance * total:
            break
        assignment, means = nearest, {
            summary.cluster: summary.mean for summary in summaries
        }
        empty_clusters = set(range(cluster_count)) - set(means)
        splittable_clusters = [
            summary.cluster for summary in summaries if summary.varied
        ]
        fully_seeded = not (empty_clusters and splittable_clusters)
        centroids = dict(means)
        if not fully_seeded:
            seed_candidates = points.filter(assignment.isin(splittable_clusters))
            centroids[min(empty_clusters)] = _find_farthest_point(
                seed_candidates, feature_cols, means
            )
    else:
        raise RuntimeError(f"the clusters did not settle in {max_passes} passes")
    assigned = points.withColumn("cluster", assignment)
    squared_distance = F.coalesce(
        *(
            F.when(F.col("cluster") == cluster, _squared_distance(feature_cols, mean))
            for cluster, mean in means.items()
        )
    )
    return assigned.withColumn("distance", F.sqrt(squared_distance))


def _summarise_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    cluster: Column,
    previous_cluster: Column,
) -> list[Row]:
    """Collect each cluster's mean, size, newly assigned count, and whether its points differ."""
    point_hash = F.xxhash64(*feature_cols)
    assigned = points.withColumns({"cluster": cluster, "_earlier": previous_cluster})
    aggregates = named(
        mean=F.array(*(F.avg(name) for name in feature_cols)),
        size=F.count("*"),
        arrivals=F.count_if(F.col("cluster") != F.col("_earlier")),
        varied=F.min(point_hash) != F.max(point_hash),
    )
    return assigned.groupBy("cluster").agg(*aggregates).collect()


def _squared_distance(feature_cols: Sequence[str], centroid: Sequence[float]) -> Column:
    offsets = (
        f"(`{name}` - {value!r}D)"
        for name, value in zip(feature_cols, centroid, strict=True)
    )
    return F.expr(" + ".join(f"{offset} * {offset}" for offset in offsets))


def _nearest_cluster(feature_cols: Sequence[str], centroids: Centres) -> Column:
    clusters = sorted(centroids)
    distances = F.array(
        *(_squared_distance(feature_cols, centroids[c]) for c in clusters)
    )
    position = F.array_position(distances, F.array_min(distances)).cast("int")
    return F.element_at(F.lit(clusters), position)


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: Centres
) -> list[float]:
    """Return the point that is farthest from its nearest centroid."""
    min_distance = F.array_min(
        F.array(*(_squared_distance(feature_cols, c) for c in centroids.values()))
    )
    candidate = F.struct(
        min_distance.alias("gap"), F.array(*feature_cols).alias("point")
    )
    return points.agg(F.max(candidate).point).first()[0]
