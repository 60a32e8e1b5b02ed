"""K-means clustering of seasonal profiles: vectors of twelve monthly shares that sum to one.

A single k-means run often converges to a poor local optimum, and restarts over all rows are expensive. As in k-means||
(Bahmani et al., 2012), a few passes sample candidate centres far from those already sampled. The profiles are
aggregated by nearest candidate, the restarts run on these aggregates, and Lloyd iterations over all rows refine the
best result. Sampling is hash-based, so the clusters are deterministic and independent of partitioning.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = range(12)
RESTARTS = 12

# Stop iterating when at most this fraction of the profiles would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.005

CANDIDATE_PASSES = 4
CANDIDATES_PER_CLUSTER = 3

# Squared distances up to this value are treated as floating-point error.
_SQUARED_DISTANCE_EPSILON = 1e-24

Centres = list[list[float]]


def cluster_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add `cluster_no`, and the `distance` of each row's `profile` from the mean of its cluster.

    `profiles` is scanned several times and should be materialised.
    """
    centres, means = [], _seed_centres(profiles, n_clusters)
    while means != centres:
        nearest = _nearest_centre(means)
        n_reassigned = F.count_if(~nearest.eqNullSafe(_nearest_centre(centres))).alias(
            "moving"
        )
        clusters = (
            profiles.groupBy(nearest.alias("cluster_no"))
            .agg(*_size_and_mean(), n_reassigned)
            .collect()
        )
        new_means = {cluster.cluster_no: cluster.mean for cluster in clusters}
        empty_ids = [
            cluster_id
            for cluster_id in range(len(means))
            if cluster_id not in new_means
        ]
        reseeded = dict(
            zip(
                empty_ids,
                _sample_candidate_centres(
                    profiles, list(new_means.values()), len(empty_ids)
                ),
                strict=False,
            )
        )
        converged = sum(
            cluster.moving for cluster in clusters
        ) <= CONVERGENCE_TOLERANCE * sum(cluster.size for cluster in clusters)
        if converged and not reseeded:
            break
        centres, means = means, [
            (new_means | reseeded).get(cluster_id, mean)
            for cluster_id, mean in enumerate(means)
        ]

    distance = F.sqrt(F.get(_squared_distances(means), "cluster_no"))
    return profiles.withColumn("cluster_no", _nearest_centre(centres)).withColumn(
        "distance", distance
    )


def _size_and_mean() -> list[Column]:
    means_sql = ", ".join(f"avg(profile[{month}])" for month in MONTHS)
    return [F.count("*").alias("size"), F.expr(f"array({means_sql})").alias("mean")]


def _squared_distances(centres: Centres) -> Column:
    centres_sql = f"from_json('{json.dumps(centres)}', 'ARRAY<ARRAY<DOUBLE>>')"
    squares_sql = "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    return F.expr(
        f"transform({centres_sql}, centre -> aggregate({squares_sql}, 0D, (total, square) -> total + square))"
    )


def _nearest_centre(centres: Centres) -> Column:
    indexed = F.transform(
        _squared_distances(centres),
        lambda distance, index: F.struct(distance, index.alias("number")),
    )
    return F.array_min(indexed)["number"]


def _sample_candidate_centres(
    profiles: DataFrame, centres: Centres, n_samples: int
) -> Centres:
    """Sample up to `n_samples` distinct profiles, weighted by squared distance to the nearest centre."""
    if not n_samples:
        return []
    weight = F.array_min(_squared_distances(centres)) if centres else F.lit(1.0)
    uniform = (
        F.pmod(F.xxhash64(*profiles.columns, F.lit(len(centres))), F.lit(2**52)) + 1
    ) / 2**52
    weighted = profiles.select("profile", weight.alias("gap"), uniform.alias("uniform"))
    with_sort_key = weighted.withColumn("lot", F.try_divide(-F.log("uniform"), "gap"))
    sample = with_sort_key.orderBy(F.asc_nulls_last("lot")).take(n_samples)
    return [
        list(profile)
        for profile in dict.fromkeys(
            tuple(row.profile) for row in sample if row.gap > _SQUARED_DISTANCE_EPSILON
        )
    ]


def _seed_centres(profiles: DataFrame, n_clusters: int) -> Centres:
    """Return initial centres from the best of several k-means runs on profiles aggregated by nearest candidate."""
    candidates: Centres = []
    for _ in range(max(CANDIDATE_PASSES, n_clusters)):
        candidates += _sample_candidate_centres(
            profiles, candidates, CANDIDATES_PER_CLUSTER * n_clusters
        )
    stats = sorted(
        profiles.groupBy(_nearest_centre(candidates).alias("candidate"))
        .agg(*_size_and_mean())
        .collect()
    )
    if not stats:
        return []
    points = np.array([row.mean for row in stats])
    weights = np.array([row.size for row in stats], dtype=float)
    runs = [
        _weighted_k_means(points, weights, n_clusters, np.random.default_rng(seed))
        for seed in range(RESTARTS)
    ]
    _, best_centres = min(runs, key=lambda run: run[0])
    return sorted(best_centres.tolist())


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialisation and return the final cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = points[:0], weights
    while len(centres) < n_clusters and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)

    cost = np.inf
    while True:
        distances = squared_distances(centres)
        cost, previous_cost = weights @ distances.min(axis=1), cost
        if cost >= previous_cost * (1 - 1e-6):
            return cost, centres
        labels = distances.argmin(axis=1)
        centres = np.array(
            [
                np.average(points, 0, weights * (labels == label))
                for label in np.unique(labels)
            ]
        )
