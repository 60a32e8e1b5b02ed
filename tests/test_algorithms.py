"""Compare the distributed algorithms with brute-force results on inputs that exercise their slow paths."""

from __future__ import annotations

from itertools import accumulate, groupby, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from weighbridge.operators import clipping
from weighbridge.operators.balancing import balance_amounts
from weighbridge.operators.clipping import compute_clipping_limits
from weighbridge.operators.clustering import cluster_profiles
from weighbridge.operators.graph import connected_components
from weighbridge.operators.ranking import with_running_totals


@pytest.fixture(scope="module")
def spread(spark):
    """Return a session with AQE partition coalescing disabled, so small inputs span many tasks like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 11)
    return session


@pytest.fixture
def random():
    return np.random.default_rng(5)


def test_running_totals_accumulate_across_partitions(spread, random):
    groups = [None] * 150 + ["big"] * 700 + [f"small {i % 40:02}" for i in range(150)]
    table = pa.table(
        {
            "team": groups,
            "place": random.permutation(1000),
            "score": random.integers(-9, 9, 1000),
        }
    )
    result = with_running_totals(
        spread.createDataFrame(table),
        ["team"],
        ["place"],
        rank=F.lit(1),
        sum=F.col("score"),
    )

    expected = []
    for _, group in groupby(rows_of(table), key=lambda row: row[0]):
        rows = list(group)
        totals = enumerate(accumulate(score for _, _, score in rows), start=1)
        expected += [(*row, *total) for row, total in zip(rows, totals, strict=True)]
    assert rows_of(result) == expected


@pytest.mark.parametrize("edges_per_task", [400, 10**6])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spread, random, edges_per_task
):
    chain = [f"chain {i:05}" for i in range(3000)]
    cycle = [f"cycle {i}" for i in random.permutation(500)]
    spokes = [f"spoke {i}" for i in range(2000)]
    edges = [
        *pairwise(chain),
        *pairwise(cycle + cycle[:1]),
        *[(spoke, "") for spoke in spokes],
    ]
    edges += [
        ("é", "東"),
        ("東", "é"),
        ("alone", "alone"),
        ("a\0b", "a\0c"),
        ("a\0d", "a\0e"),
    ]

    result_df = connected_components(
        spread.createDataFrame(edges, ["left", "right"]), edges_per_task
    )
    components = [
        chain,
        cycle,
        ["", *spokes],
        ["é", "東"],
        ["a\0b", "a\0c"],
        ["a\0d", "a\0e"],
    ]
    assert dict(rows_of(result_df, "node", "component")) == {
        node: min(nodes) for nodes in components for node in nodes
    }


def reference_sigma_clip(values):
    inliers, iterations = values, 0
    while (is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return [
        len(values),
        len(inliers),
        iterations,
        *(inliers.mean() + np.array([0, -3, 3]) * inliers.std()),
    ]


@pytest.mark.parametrize(
    ("bins_per_unit", "core_share"), [(2, 0.95), (2**15, 0.95), (16, 1.3)]
)
def test_clipping_is_exact_regardless_of_bin_width_and_core_share(
    spread, random, bins_per_unit, core_share
):
    samples = {
        "heavy tails": random.standard_t(4, 1500),
        "far out": np.append(random.normal(5000, 1, 200), 1e12),
    }
    edge_cases = {
        "equal": [0.1] * 30,
        "on the limit": [0.1] * 9 + [0.7],
        "single": [-3.0],
    }
    rows = [
        (name, float(value))
        for name, values in (samples | edge_cases).items()
        for value in values
    ]
    limits_df = compute_clipping_limits(
        spread.createDataFrame(rows, "name string, value double"),
        "name",
        bins_per_unit,
        core_share,
    )
    actual = {name: stats for name, *stats in rows_of(limits_df)}

    for name, values in samples.items():
        assert actual[name] == pytest.approx(reference_sigma_clip(values), rel=1e-9)
    for name, values in edge_cases.items():
        assert actual[name][:3] == [len(values), len(values), 0]


def test_clipping_rescans_dense_input_only_once(spark, random):
    values = random.standard_t(3, 300_000) / 10
    points_df = spark.createDataFrame(pa.table({"value": values})).withColumn(
        "name", F.lit("dense")
    )
    with patch.object(clipping, "stage", wraps=clipping.stage) as stage_spy:
        [(_, *actual)] = rows_of(
            compute_clipping_limits(points_df, "name", bins_per_unit=2**11)
        )
    assert actual == pytest.approx(reference_sigma_clip(values), rel=1e-9)
    [tails_df] = [df for (df, label), _ in stage_spy.call_args_list if label == "tails"]
    assert tails_df.count() < len(values) / 10


def test_balancing_converges_on_nearly_disjoint_rows(spark, random):
    amounts = np.full((2, 12), 1e-4)
    amounts[0, :6], amounts[1, 6:] = random.uniform(50, 150, (2, 6))
    weights = np.repeat(amounts.sum(axis=1), 6) * np.repeat([1.001, 1], 6)
    df = spark.createDataFrame(
        [("a", row) for row in amounts.tolist()], "team string, amounts array<double>"
    )
    weights_df = spark.createDataFrame(
        [("a", weights.tolist())], "team string, weights array<double>"
    )

    before, after = np.array(
        rows_of(balance_amounts(df, weights_df, "team"), "amounts", "balanced")
    ).transpose(1, 0, 2)
    np.testing.assert_allclose(after.sum(axis=1), before.sum(axis=1), rtol=1e-10)
    np.testing.assert_allclose(
        after.sum(axis=0) / after.sum(), weights / weights.sum(), rtol=1e-10
    )


def test_clustering_recovers_imbalanced_seasonal_clusters(spread, random):
    labels = np.repeat([0, 1, 2, 3], [3000, 300, 60, 20])
    amounts = (
        1
        + 0.5 * np.cos((np.arange(12) - 3 * labels[:, None]) * np.pi / 6)
        + random.normal(0, 0.03, (3380, 12))
    )
    table = pa.table(
        {
            "planted": labels,
            "profile": (amounts / amounts.sum(axis=1, keepdims=True)).tolist(),
        }
    )
    pairs = set(
        rows_of(
            cluster_profiles(spread.createDataFrame(table), 4), "planted", "cluster_no"
        )
    )
    assert sorted(cluster_no for _, cluster_no in pairs) == [0, 1, 2, 3]


@pytest.mark.parametrize("sizes", [[50, 50, 50, 50], [2000, 3, 2, 1]])
def test_clustering_separates_profiles_with_same_peak_season(spread, random, sizes):
    labels = np.repeat([0, 1, 2, 3], sizes)
    amounts = np.tile(np.repeat([100.0, 170.0, 100.0], 4), (len(labels), 1))
    amounts[np.arange(len(labels)), 4 + labels] = 300
    amounts *= random.normal(1, 0.01, amounts.shape)
    profiles = amounts / amounts.sum(axis=1, keepdims=True)
    actual = cluster_profiles(
        spread.createDataFrame(pa.table({"profile": profiles.tolist()})), 4
    ).toArrow()

    reference_cost = sum(
        profiles[labels == label].var(axis=0).sum() * size
        for label, size in enumerate(sizes)
    )
    assert set(actual["cluster_no"].to_pylist()) == {0, 1, 2, 3}
    assert (actual["distance"].to_numpy() ** 2).sum() <= 2 * reference_cost
