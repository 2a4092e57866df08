"""Cluster machines by operating point so that each can be compared with its peers."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    from_json,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from taktline.functions.numeric import stable_stddev
from taktline.operators.readings import select_running_values
from taktline.plans.medians import compute_exact_medians
from taktline.plans.scratch import checkpoint_result
from taktline.schema import SENSORS

# A single initialization often merges two machine types. Run several in parallel for a few iterations, then run the
# best one to convergence.
_NUM_INITS = 20
_TRIAL_ITERATIONS = 4


def operating_points(readings: DataFrame) -> DataFrame:
    """Return each machine's exact sensor medians while running, dropping machines that lack any of the five."""
    return compute_exact_medians(
        select_running_values(readings), ["machine_id"], SENSORS
    ).dropna()


def machine_clusters(readings: DataFrame, k: int = 6) -> DataFrame:
    """Return :func:`operating_points` with a ``cluster`` column from k-means on the standardised medians.

    Centroids are updated over all machines until convergence, so no machine is closer to another cluster's
    centroid than to its own. There are fewer than ``k`` clusters only if there are fewer distinct points.
    """
    machines = checkpoint_result(operating_points(readings))
    stats = machines.agg(
        *(array(avg(sensor), stable_stddev(sensor)) for sensor in SENSORS)
    ).first()
    standardised = [
        (col(s) - mean) / sigma if sigma else lit(0.0)
        for s, (mean, sigma) in zip(SENSORS, stats)
    ]
    points = machines.withColumn("point", array(*standardised))
    num_clusters = machines.select(*SENSORS).distinct().limit(k).count()
    if not num_clusters:
        return machines.withColumn("cluster", lit(0))
    centroid_sets = _init_centroids(points, num_clusters)
    for _ in range(_TRIAL_ITERATIONS):
        centroid_sets, costs = _update_centroids(points, centroid_sets)
    best = centroid_sets[np.isclose(costs, costs.min(), rtol=1e-9).argmax()]
    centroids = best[np.lexsort(best.round(9).T[::-1])]
    while not np.allclose(
        updated := _update_centroids(points, centroids[None])[0][0],
        centroids,
        rtol=0,
        atol=1e-9,
    ):
        centroids = updated
    return _assign_clusters(points, centroids[None]).select(
        *machines.columns, "nearest.cluster"
    )


def _assign_clusters(points: DataFrame, centroid_sets: np.ndarray) -> DataFrame:
    """Find the ``nearest`` centroid's squared distance and index for each point and initialization (``start``)."""

    def distance_struct(centroid: Column, index: Column) -> Column:
        distance = sum(
            (col("point")[axis] - centroid[axis]) ** 2 for axis in range(len(SENSORS))
        )
        return struct(distance.alias("distance"), index.alias("cluster"))

    centroids_col = from_json(
        lit(json.dumps(centroid_sets.tolist())), "array<array<array<double>>>"
    )
    exploded = points.select("*", posexplode(centroids_col).alias("start", "centres"))
    return exploded.withColumn(
        "nearest", array_min(transform("centres", distance_struct))
    )


def _init_centroids(points: DataFrame, k: int) -> np.ndarray:
    """Sample k-means++ centroids from all points for each initialization.

    Each point gets a hash-derived exponential sampling key whose rate is its squared distance to the nearest centroid
    so far. Taking the smallest key gives the correct sampling probabilities and is independent of partitioning.
    """
    centroid_sets = np.zeros((_NUM_INITS, 0, len(SENSORS)))
    for index in range(k):
        uniform = (
            shiftrightunsigned(xxhash64(*SENSORS, "start", lit(index)), 11) + 1
        ) / float(2**53)
        sample_key = try_divide(-log(uniform), coalesce("nearest.distance", lit(1.0)))
        sampled = dict(
            _assign_clusters(points, centroid_sets)
            .groupBy("start")
            .agg(min_by("point", sample_key))
            .collect()
        )
        centroid_sets = np.append(
            centroid_sets,
            [[sampled[init_idx]] for init_idx in range(_NUM_INITS)],
            axis=1,
        )
    return centroid_sets


def _update_centroids(
    points: DataFrame, centroid_sets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one k-means iteration, returning the new centroids and each initialization's cost before the update.

    Cost is the sum of squared distances. An empty cluster is reseeded at the point farthest from its own centroid.
    """
    cluster_stats = (
        _assign_clusters(points, centroid_sets)
        .groupBy("start", "nearest.cluster")
        .agg(
            array(*(avg(col("point")[axis]) for axis in range(len(SENSORS)))).alias(
                "mean"
            ),
            F.sum("nearest.distance").alias("cost"),
            F.max(struct("nearest.distance", "point")).alias("farthest"),
        )
        .collect()
    )
    updated = np.empty_like(centroid_sets)
    costs = np.zeros(len(centroid_sets))
    for row in sorted(cluster_stats, key=lambda row: row.farthest):
        updated[row.start] = row.farthest.point
    for row in cluster_stats:
        updated[row.start, row.cluster] = row.mean
        costs[row.start] += row.cost
    return updated, costs
