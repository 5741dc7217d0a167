"""Cluster companies into four groups by risk and return using k-means.

Clusters are initialised from the four quadrants around the feature medians. This is deterministic,
and since no iteration increases the cost, the result is at least as good as the median split.
K-means in ``pyspark.ml`` does not accept initial centroids, so each iteration is implemented here
as one small aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    stddev_pop,
    stddev_samp,
    struct,
)

from pricelake.operators.closes import log_returns
from pricelake.session import cached, checkpoint_reliably

NUM_CLUSTERS = 4

_FEATURES = {"x": "mean_return", "y": "volatility"}
_MEDIAN_ACCURACY = 100_000
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_EPSILON = 1e-14

Centroid = tuple[float, float]


def cluster_companies(
    closes: DataFrame, min_returns: int = 60, tolerance: float = 0.005
) -> DataFrame:
    """Return each company's ``mean_return``, ``volatility`` and ``cluster_no``.

    Iteration stops when the fraction of companies that change cluster is at most ``tolerance``.
    """
    features = checkpoint_reliably(
        log_returns(closes)
        .groupBy("company")
        .agg(
            avg("log_return").alias("mean_return"),
            stddev_samp("log_return").alias("volatility"),
            count("*").alias("return_count"),
        )
        .filter(col("return_count") >= min_returns)
    )
    with cached(_standardise_features(features)) as points:
        cluster = col("quadrant")
        centroids, _ = _update_centroids(points, cluster, cluster)
        while centroids:
            nearest = _nearest_centroid(_reseed_empty_clusters(points, centroids))[
                "cluster_no"
            ]
            centroids, reassignment_rate = _update_centroids(points, nearest, cluster)
            if reassignment_rate <= tolerance:
                break
            cluster = nearest
    return points.select("company", *_FEATURES.values(), cluster.alias("cluster_no"))


def _standardise_features(features: DataFrame) -> DataFrame:
    """Add the z-scores ``x`` and ``y``, and each row's ``quadrant`` relative to the medians."""
    agg_exprs = (
        struct(
            avg(name), stddev_pop(name), percentile_approx(name, 0.5, _MEDIAN_ACCURACY)
        )
        for name in _FEATURES.values()
    )
    statistics = features.agg(*agg_exprs).first()
    columns = {"quadrant": lit(0)}
    for (axis, name), (mean, stddev, median) in zip(_FEATURES.items(), statistics):
        has_variance = stddev is not None and stddev > _EPSILON
        columns[axis] = (col(name) - mean) / stddev if has_variance else lit(0.0)
        columns["quadrant"] = columns["quadrant"] * 2 + (col(name) > median).cast("int")
    return features.withColumns(columns)


def _update_centroids(
    points: DataFrame, cluster: Column, prev_cluster: Column
) -> tuple[dict[int, Centroid], float]:
    """Return the new centroids and the fraction of points reassigned from ``prev_cluster``."""
    cluster_stats = points.groupBy(cluster.alias("cluster_no")).agg(
        avg("x").alias("x"),
        avg("y").alias("y"),
        count("*").alias("members"),
        count_if(cluster != prev_cluster).alias("moved"),
    )
    rows = cluster_stats.collect()
    reassignment_rate = sum(row.moved for row in rows) / max(
        1, sum(row.members for row in rows)
    )
    return {row.cluster_no: (row.x, row.y) for row in rows}, reassignment_rate


def _reseed_empty_clusters(
    points: DataFrame, centroids: dict[int, Centroid]
) -> dict[int, Centroid]:
    """Reseed each empty cluster at the point farthest from its nearest centroid."""
    for cluster_no in sorted(set(range(NUM_CLUSTERS)) - set(centroids)):
        farthest = F.max(struct(_nearest_centroid(centroids)["distance"], "x", "y"))
        ((distance, x, y),) = points.agg(farthest).first()
        if distance > _EPSILON:
            centroids = centroids | {cluster_no: (x, y)}
    return centroids


def _nearest_centroid(centroids: dict[int, Centroid]) -> Column:
    """Return the squared ``distance`` to the nearest centroid, and its ``cluster_no``."""
    candidates = (
        f"struct(pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2) AS distance, {cluster_no} AS cluster_no)"
        for cluster_no, (x, y) in centroids.items()
    )
    return expr(f"array_min(array({', '.join(candidates)}))")
