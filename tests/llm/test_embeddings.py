"""Tests for embedding clustering with learned hash codes, checked against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    reference_connected_components,
    stored,
    with_conflicting_columns,
)
from tests.support import rows_of
from weighbridge.llm import embeddings as clustering
from weighbridge.llm.embeddings import embedding_clusters
from weighbridge.llm.quantisation import SIGNATURE_KEYS, fit_index, l2_normalise
from weighbridge.llm.queries import similar_embeddings


@pytest.fixture
def normal():
    return np.random.default_rng(3).standard_normal


def run_clustering(spark, vectors, **options):
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()})
    return rows_of(embedding_clusters(spark.createDataFrame(table), **options))


def build_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def make_similar_vectors(vectors, cosine, normal):
    orthogonal = normal(vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * np.sum(vectors * orthogonal, axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, normal):
    centre = normal(64)
    chain = [l2_normalise(normal((1, 64)))]
    for _ in range(40):
        chain.append(make_similar_vectors(chain[-1], 0.97, normal))
    dense = centre + normal((500, 64)) * np.linspace(0.02, 0.12, 500)[:, None]
    border = centre + normal((40, 64)) * 0.2
    vectors = np.vstack(
        [
            normal((800, 64)),
            dense,
            border,
            [dense[0]] * 200,
            [border[0]] * 3,
            5 * dense[:9],
            *chain,
        ]
    )

    adjacency = build_adjacency_matrix(vectors)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]
    assert run_clustering(spark, vectors, bucket_size=16, recall=1) == expected


@pytest.mark.parametrize(("dimensions", "offset"), [(64, 0), (64, 1), (200, 0), (8, 0)])
def test_recall_at_similarity_threshold(spark, normal, dimensions, offset):
    vectors = l2_normalise(normal((700, dimensions)) + offset)
    vectors = np.vstack(
        [
            vectors,
            make_similar_vectors(vectors, 0.9501, normal),
            make_similar_vectors(vectors, 0.9499, normal),
        ]
    )
    actual = np.array(
        [
            n_links
            for _, n_links, *_ in run_clustering(
                spark, vectors, bucket_size=32, sample_size=500
            )
        ]
    )
    expected = build_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()


def test_counts_links_in_undersampled_clusters_without_pairwise_comparison(
    spark, normal, monkeypatch
):
    original_tiles = clustering._tiles
    tiles_per_entry = []

    def spy_tiles(entries_df, *args):
        tiles_per_entry.append(
            (tiles_df := original_tiles(entries_df, *args)).count() / entries_df.count()
        )
        assert entries_df.filter(f"size(keys) > {SIGNATURE_KEYS}").isEmpty()
        return tiles_df

    monkeypatch.setattr(clustering, "_tiles", spy_tiles)
    vectors = np.repeat(normal((60, 64)), 150, axis=0) + 0.02 * normal((9000, 64))
    actual = run_clustering(spark, vectors, bucket_size=2, sample_size=200)
    assert [row[1:3] for row in actual] == [
        (149, vec_id - vec_id % 150) for vec_id in range(9000)
    ]
    # Without cluster cores, each entry would be compared with all 19 blocks of its cluster.
    assert tiles_per_entry[0] < 2


def test_cosine_threshold_is_inclusive(spark):
    vectors = np.array([[1.0, 0, 0, 0], [1, 1, 1, 1], [1, 1, -1, -1.0001]])
    assert [
        row[:3] for row in run_clustering(spark, vectors, threshold=0.5, recall=1)
    ] == [(0, 1, 0), (1, 1, 0), (2, 0, 2)]


def test_learned_hash_bits_are_balanced_on_skewed_data(normal):
    vectors = l2_normalise(normal((2000, 32)) * np.geomspace(1, 0.05, 32) + 0.5)
    keys = fit_index(vectors, 0.95, n_buckets=256, recall=0.99).keys(vectors)
    bit_frequencies = ((keys[:, :, None] >> np.arange(8)) & 1).mean(axis=0)
    assert 0.4 < bit_frequencies.min() < bit_frequencies.max() < 0.6


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    valid = [
        [3e300, 4e300],
        [3e-300, 4e-300],
        [-3.0, -4.0],
        [3.0, 4.0, 0.0],
        [3.0, 4.1, 0.0],
        [1.0],
    ]
    rows = [
        *enumerate(valid),
        (0, [-1.0, 0.0]),
        (None, valid[0]),
        *enumerate(invalid, start=10),
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    )
    actual = rows_of(
        embedding_clusters(
            with_conflicting_columns(embeddings_df, "digest", "node", "kept")
        )
    )
    assert [row[:3] for row in actual[:6]] == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 2),
        (3, 1, 3),
        (4, 1, 3),
        (5, 0, 5),
    ]
    assert actual[6:] == [
        (vec_id, 0, vec_id, True) for vec_id, _ in enumerate(invalid, start=10)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert embedding_clusters(
        spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    ).isEmpty()


def test_sample_matches_brute_force(spark, sample):
    vectors = stored(sample, "embeddings", "vec_id", "embedding")
    expected = dict(
        zip(
            vectors,
            build_adjacency_matrix(np.array([*vectors.values()])).sum(axis=1),
            strict=True,
        )
    )
    assert (
        dict(rows_of(similar_embeddings(spark, sample), "vec_id", "n_links"))
        == expected
    )
