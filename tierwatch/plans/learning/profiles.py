"""Supplier clustering and outlier detection based on risk factors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.model import FACTORS
from tierwatch.operators.kmeans import refine_clusters
from tierwatch.operators.moments import compute_moments, whitening_matrix
from tierwatch.operators.ordered import group_sum, rows_before, with_running_aggregates
from tierwatch.plans.scoring.scores import CONTRIBUTION_COLUMNS
from tierwatch.sources.scratch import stage

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
OUTLIER_SQUARED_DISTANCE = 22.458

_MEAN_FACTORS = [factor.name for factor in FACTORS if not factor.summed]


def segment_suppliers(scored: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster scored suppliers on their seven factor contributions using k-means.

    Clusters are initialised from equal-sized score buckets, so the total within-cluster variance
    never exceeds that of the buckets.
    """
    points = scored.dropna(subset="composite_score")
    ranked = with_running_aggregates(
        points.select("supplier_id", "composite_score", *CONTRIBUTION_COLUMNS),
        [],
        ["composite_score", "supplier_id"],
        position=rows_before(),
        population=group_sum(F.lit(1)),
    )
    position = F.col("position")
    row_count = F.col("population")
    bucket_size = F.floor(row_count / num_segments)
    remainder = row_count % num_segments
    bucket = F.greatest(
        position / (bucket_size + 1), F.try_divide(position - remainder, bucket_size)
    )
    bucketed = stage(
        ranked.select(
            "supplier_id", *CONTRIBUTION_COLUMNS, bucket.cast("int").alias("band")
        )
    )
    clustered = refine_clusters(
        bucketed, CONTRIBUTION_COLUMNS, F.col("band"), num_segments
    )
    return clustered.select(
        "supplier_id", F.col("cluster").alias("segment"), "distance"
    )


def detect_supplier_outliers(scored: DataFrame) -> DataFrame:
    """Flag outlier suppliers by squared Mahalanobis distance over the six averaged factors.

    The distance is large for a rare combination of factors even if each value is typical. Suppliers
    with a missing factor are excluded. All distances are null if the covariance matrix is singular.
    """
    complete_rows = scored.dropna(subset=_MEAN_FACTORS)
    moments = compute_moments(complete_rows, _MEAN_FACTORS)
    whitening = whitening_matrix(moments.covariance)
    squared_distance = F.lit(None).cast("double")
    if whitening is not None and moments.count > len(_MEAN_FACTORS):
        factor_means = zip(_MEAN_FACTORS, moments.mean.tolist(), strict=True)
        deviations = [F.col(name) - mean for name, mean in factor_means]
        squared_distance = sum(
            sum(
                deviation * weight
                for deviation, weight in zip(deviations, axis, strict=True)
            )
            ** 2
            for axis in whitening.tolist()
        )
    return complete_rows.select(
        "supplier_id", "composite_score", squared_distance.alias("squared_distance")
    ).withColumn("unusual", F.col("squared_distance") > OUTLIER_SQUARED_DISTANCE)
