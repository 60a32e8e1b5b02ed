"""Find dense clusters of vectors, so that their internal links can be counted without pairwise comparisons.

The vectors within half the threshold angle of a centre form a *core*: by the triangle inequality, every pair of them
is linked. The choice of centres does not affect correctness. Good ones come from the oversized buckets of the Hamming
tables, since a cluster large enough to be expensive produces such buckets, however small its share of all vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.arrays import list_lengths, to_list_array, lengths_to_offsets
from weighbridge.llm.batches import batch_column
from weighbridge.operators.graph import connected_components
from weighbridge.operators.joins import salted_join
from weighbridge.sources.scratch import Stage

BUCKET_COLUMNS = ["dimensions", "table", "key"]


def find_cores(
    entries: DataFrame,
    vectors: DataFrame,
    threshold: float,
    bucket_limit: int,
    stage: Stage,
) -> DataFrame:
    """Return each `node` that belongs to a core, with its `core` id.

    `entries` holds each node's buckets and `vectors` its embedding. A pivot is sampled from every bucket with more
    than `bucket_limit` nodes. Nodes connected through pivots within the core radius form a cluster, and each node is
    tested against the centroid of the largest cluster it links to.
    """
    sampled_pivot = F.when(
        F.count("*") > bucket_limit, F.min_by("node", F.xxhash64("node"))
    ).alias("pivot")
    pivots = stage(
        entries.groupBy(*BUCKET_COLUMNS)
        .agg(sampled_pivot)
        .filter(F.isnotnull("pivot")),
        "pivots",
    )
    if pivots.isEmpty():
        return pivots.selectExpr("pivot AS node", "pivot AS core")
    pairs = stage(
        entries.join(pivots, BUCKET_COLUMNS).select("node", "pivot").distinct(), "pairs"
    )
    candidates = vectors.join(pairs.select("node").distinct(), "node")
    unit_vector = batch_column(
        candidates, _normalise_vectors, "array<double>", "embedding"
    )
    unit_vectors = stage(candidates.select("node", unit_vector.alias("unit")), "units")

    def with_cosines(df: DataFrame, other_vectors: DataFrame, key: str) -> DataFrame:
        joined = salted_join(
            df.join(unit_vectors, "node"),
            other_vectors.toDF(key, "other"),
            [key],
            "node",
            counted=df,
        )
        cosine = batch_column(joined, _dot_products, "double", "unit", "other")
        return joined.select(*df.columns, cosine.alias("cosine"))

    # Use slightly less than half the angle, so rounding errors can't put a pair in a core below the threshold.
    within_radius = F.col("cosine") >= math.sqrt((1 + threshold) / 2) + 1e-9
    links = stage(
        with_cosines(pairs, unit_vectors, "pivot").filter(F.col("cosine") >= threshold),
        "near",
    )
    clusters = connected_components(
        links.filter(within_radius).selectExpr("node AS left", "pivot AS right")
    )
    clusters = stage(clusters.selectExpr("node", "component AS core"), "families")
    centroids = stage(
        _compute_centroids(clusters.join(unit_vectors, "node")), "centres"
    )

    pivot_clusters = (
        clusters.toDF("pivot", "core")
        .join(pivots, "pivot", "semi")
        .join(centroids.drop("centre"), "core")
    )
    largest = F.max_by("core", F.struct("size", "core")).alias("core")
    assignments = stage(
        salted_join(links, pivot_clusters, ["pivot"], "node")
        .groupBy("node")
        .agg(largest),
        "chosen",
    )
    return stage(
        with_cosines(assignments, centroids.drop("size"), "core")
        .filter(within_radius)
        .drop("cosine"),
        "cores",
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Return each cluster's `size` and unit-length centroid."""
    components = members.select(
        "core", F.posexplode("unit").alias("place", "value")
    ).groupBy("core", "place")
    sums = components.agg(
        F.sum("value").alias("value"), F.count("*").alias("size")
    ).groupBy("core")
    sum_vector = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    totals = sums.agg(F.max("size").alias("size"), sum_vector.alias("centre"))
    return totals.withColumn(
        "centre", batch_column(totals, _normalise_vectors, "array<double>", "centre")
    )


def _normalise_vectors(vectors: pa.ListArray) -> pa.ListArray:
    """L2-normalise vectors of any dimension without overflow. Zero vectors are unchanged."""
    lengths = list_lengths(vectors)
    values = vectors.flatten().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    tiny = np.finfo(float).smallest_subnormal
    values = values / np.repeat(
        np.maximum.reduceat(np.abs(values), starts).clip(min=tiny), lengths
    )
    return to_list_array(
        values
        / np.repeat(np.sqrt(np.add.reduceat(values**2, starts)).clip(min=1), lengths),
        lengths,
    )


def _dot_products(first: pa.ListArray, second: pa.ListArray) -> pa.Array:
    products = first.flatten().to_numpy() * second.flatten().to_numpy()
    return pa.array(
        np.add.reduceat(products, lengths_to_offsets(list_lengths(first))[:-1])
    )
