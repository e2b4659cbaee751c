"""Client segmentation for the marketing mart, using k-means on log credit and log income.

A single k-means run can converge to a poor local optimum, and restarts on the full data are expensive. Candidates
are therefore oversampled from all points, as in Bahmani et al., "Scalable K-Means++". The restarts run on this
coreset, their results are evaluated on all points, and only the lowest-cost result is refined.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanloom.schemas import CLIENT_ID
from loanloom.sources.workspace import materialize

_CANDIDATES_PER_PASS = 40
_NUM_RESTARTS = 20
_MAX_ITERATIONS = 300
# Once no centroid moves by more than this, the distance to a client's assigned centroid exceeds the distance
# to the nearest one by at most twice this value.
_CONVERGENCE_TOLERANCE = 0.005


def _array_literal(values: np.ndarray) -> Column:
    return F.from_json(
        F.lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )


def _squared_distances(centroids: Column) -> Column:
    return F.transform(
        centroids,
        lambda centroid: (F.col("x") - centroid[0]) ** 2
        + (F.col("y") - centroid[1]) ** 2,
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = F.transform(
        _squared_distances(_array_literal(centroids)),
        lambda sq_dist, index: F.struct(sq_dist, index.alias("centre")),
    )
    return F.array_min(distances)["centre"]


def _build_coreset(points: DataFrame, n_clusters: int) -> np.ndarray:
    """Sample candidate centroids and return the mean position and count of the points nearest to each.

    Each pass samples candidates in proportion to their squared distance from the earlier candidates, so an
    outlier can dominate one pass but not the next.
    """
    candidates = np.empty((0, 2))
    min_sq_dist = F.lit(1.0)
    for pass_index in range(n_clusters + 1):
        exp_variate = -F.log(F.abs(F.xxhash64(CLIENT_ID, F.lit(pass_index)) / 2.0**63))
        sampled = (
            points.filter(min_sq_dist > 0)
            .orderBy(exp_variate / min_sq_dist)
            .select("x", "y")
            .take(_CANDIDATES_PER_PASS)
        )
        candidates = np.unique(np.vstack([candidates, *sampled]), axis=0)
        min_sq_dist = F.array_min(_squared_distances(_array_literal(candidates)))
    coreset_df = points.groupBy(_nearest_centroid(candidates)).agg(
        F.avg("x"), F.avg("y"), F.count("*")
    )
    return np.array([row[1:] for row in sorted(coreset_df.collect())])


def _init_centroids(points: DataFrame, n_clusters: int) -> np.ndarray:
    """Run weighted k-means++ restarts on the coreset and return the centroids with the lowest cost on all points."""
    coreset = _build_coreset(points, n_clusters)
    coords, weights = coreset[:, :2], coreset[:, 2]
    n_clusters = min(n_clusters, len(np.unique(coords, axis=0)))
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (coords[:, :1] - centroids[:, 0]) ** 2 + (
            coords[:, 1:] - centroids[:, 1]
        ) ** 2

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        for _ in range(n_clusters):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(coords, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            membership = (
                np.eye(n_clusters)[squared_distances(centroids).argmin(axis=1)].T
                * weights
            )
            sizes = membership.sum(axis=1, keepdims=True)
            centroids, previous = (
                np.divide(
                    membership @ coords, sizes, out=centroids.copy(), where=sizes > 0
                ),
                centroids,
            )
            if np.abs(centroids - previous).max() < _CONVERGENCE_TOLERANCE / 10:
                break
        return centroids

    runs = np.array([run_kmeans() for _ in range(_NUM_RESTARTS)])
    min_sq_dists = F.transform(
        _array_literal(runs),
        lambda centroids: F.array_min(_squared_distances(centroids)),
    )
    costs = (
        points.select(F.posexplode(min_sq_dists))
        .groupBy("pos")
        .agg(F.sum("col").alias("cost"))
    )
    return runs[costs.orderBy("cost", "pos").first().pos]


def _compute_cluster_stats(points: DataFrame, centroids: np.ndarray) -> list[Row]:
    """Compute each cluster's mean, sum of squared errors and extreme points on both axes in a single pass."""
    return (
        points.groupBy(_nearest_centroid(centroids).alias("centre"))
        .agg(
            F.array(F.avg("x"), F.avg("y")).alias("mean"),
            (F.count("*") * (F.var_pop("x") + F.var_pop("y"))).alias("spread"),
            F.array(F.min("x"), F.min_by("y", "x")).alias("leftmost"),
            F.array(F.max("x"), F.max_by("y", "x")).alias("rightmost"),
            F.array(F.min_by("x", "y"), F.min("y")).alias("lowest"),
            F.array(F.max_by("x", "y"), F.max("y")).alias("highest"),
        )
        .collect()
    )


def _get_extreme_points(cluster: Row) -> list[list[float]]:
    """Return two distinct, widely separated points of the cluster, or an empty list if all its points are equal."""
    pairs = [[cluster.leftmost, cluster.rightmost], [cluster.lowest, cluster.highest]]
    extremes = max(pairs, key=lambda pair: np.linalg.norm(np.subtract(*pair)))
    return extremes if extremes[0] != extremes[1] else []


def _run_lloyd(
    points: DataFrame, centroids: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, list[Row]]:
    """Run Lloyd's algorithm on all points.

    While there are too few clusters, split the one with the largest sum of squared errors.
    """
    for _ in range(_MAX_ITERATIONS):
        clusters = _compute_cluster_stats(points, centroids)
        splittable = [cluster for cluster in clusters if _get_extreme_points(cluster)]
        if len(clusters) < n_clusters and splittable:
            to_split = max(splittable, key=lambda cluster: cluster.spread)
            centroids = np.array(
                [c.mean for c in clusters if c is not to_split]
                + _get_extreme_points(to_split)
            )
        elif all(
            np.linalg.norm(centroids[c.centre] - c.mean) <= _CONVERGENCE_TOLERANCE
            for c in clusters
        ):
            return centroids, clusters
        else:
            centroids = np.array(sorted(cluster.mean for cluster in clusters))
    raise RuntimeError(f"the segments did not settle in {_MAX_ITERATIONS} passes")


def segment_prospects(prospects: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each client's segment and its centroid. Segments are numbered from 1 by ascending credit, then income.

    There are ``n_segments`` segments, or one per distinct (credit, income) pair if there are fewer pairs.
    """
    points = prospects.select(
        CLIENT_ID, F.log("amt_credit").alias("x"), F.log("amt_income_total").alias("y")
    )
    points = materialize(points, "points")
    output_cols = [CLIENT_ID, "segment", "centre_log_credit", "centre_log_income"]
    if points.isEmpty():
        return points.select(CLIENT_ID, F.lit(1), "x", "y").toDF(*output_cols)

    centroids, clusters = _run_lloyd(
        points, _init_centroids(points, n_segments), n_segments
    )
    clusters.sort(key=lambda cluster: cluster.mean)
    segment_map = F.map_from_arrays(
        F.lit([cluster.centre for cluster in clusters]),
        F.array(
            *[
                F.struct(*map(F.lit, [segment_id, *c.mean]))
                for segment_id, c in enumerate(clusters, start=1)
            ]
        ),
    )
    return (
        points.select(
            CLIENT_ID, segment_map[_nearest_centroid(centroids)].alias("found")
        )
        .select(CLIENT_ID, "found.*")
        .toDF(*output_cols)
    )
