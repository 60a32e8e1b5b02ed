"""Cluster near-duplicate embeddings: retrieve candidates by learnt binary codes, then rerank with the full vectors.

The Hamming tables store only short codes. A vector is joined back only for buckets in which it has a candidate, and a
pair is reranked only in the first table where its keys collide, so every edge is counted once. Pairs are never
materialised as rows: a task emits each vector's edge count and one edge that connects it to its component.

Three optimisations limit the cost of skew. Identical vectors are deduplicated into one weighted entry. Oversized
buckets are split into blocks that are compared pairwise. Vectors within half the threshold angle of a dense region's
centre form a core: all its pairs meet the threshold, so their edges are counted without comparing them.

Vectors that are null, empty or zero, or that contain a null or non-finite value, have no edges, and vectors of
different dimensions never match. Rows are deduplicated with `deduplicate_by_id`, and empty input produces no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.arrays import (
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from weighbridge.llm.batches import Batches, map_batches
from weighbridge.llm.cores import BUCKET_COLUMNS, find_cores
from weighbridge.llm.corpus import deduplicate_by_id
from weighbridge.llm.quantisation import (
    SIGNATURE_KEYS,
    HammingIndex,
    fit_index,
    l2_normalise,
)
from weighbridge.operators.graph import connected_components, find_min_reachable_nodes
from weighbridge.operators.joins import salted_join
from weighbridge.sources.scratch import Stage, stage, workspace

# Block size for splitting oversized buckets, as a multiple of the target bucket size.
_BLOCK_FACTOR = 4

_TILE_COLUMNS = (*BUCKET_COLUMNS, "first_block", "second_block")


def embedding_clusters(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    bucket_size: int = 128,
    sample_size: int = 4_000,
) -> DataFrame:
    """Cluster embeddings by cosine similarity, returning `n_links`, `component_id` and a `kept` flag per vector.

    `n_links` counts the neighbours with a similarity of at least `threshold`. `component_id` is the minimum id in the
    connected component, and that vector is kept. Every edge is verified in double precision; `recall` is the
    approximate fraction found among pairs exactly at the threshold. Codes are learnt from at most `sample_size`
    vectors, and all vectors are indexed in buckets of about `bucket_size`.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold lies between 0 and 1")
    typed = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    hashed = deduplicate_by_id(typed, "vec_id", "embedding").withColumn(
        "digest", _hash_vector(F.col("embedding"))
    )
    with workspace(embeddings.sparkSession) as keep:
        vectors = keep(
            hashed.filter(F.isnotnull("digest"))
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("node"),
                F.count("*").alias("weight"),
                F.first("embedding").alias("embedding"),
            ),
            "vectors",
        )
        edges = keep(
            _find_similarity_edges(
                vectors, threshold, recall, bucket_size, sample_size, keep
            ),
            "links",
        )
        components = connected_components(
            edges.select(F.col("node").alias("left"), F.col("leader").alias("right"))
        )
        clusters_by_digest = keep(
            vectors.join(
                edges.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(components, "node", "left")
            .select(
                "digest",
                (F.col("weight") - 1 + F.coalesce("n_links", F.lit(0))).alias(
                    "n_links"
                ),
                F.coalesce("component", "node").alias("component_id"),
            ),
            "clusters",
        )
        digests = keep(hashed.drop("embedding"), "digests")
        valid = salted_join(digests, clusters_by_digest, ["digest"], "vec_id")
        invalid = digests.filter(F.isnull("digest")).select(
            "vec_id", F.lit(0), "vec_id"
        )
        clusters = valid.select("vec_id", "n_links", "component_id").union(invalid)
        return stage(
            clusters.withColumn("kept", F.col("vec_id") == F.col("component_id")),
            "clusters",
        )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if the vector is invalid."""
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    return F.when(
        is_valid, F.array(F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
    )


def _find_similarity_edges(
    vectors: DataFrame,
    threshold: float,
    recall: float,
    bucket_size: int,
    sample_size: int,
    keep: Stage,
) -> DataFrame:
    """Return (`node`, `leader`) edges that preserve connectivity, with partial `n_links` counts to sum per node."""
    n_vectors = vectors.count()
    sample = _sample_unit_vectors(vectors, n_vectors, sample_size)
    index = fit_index(sample, threshold, n_vectors / bucket_size, recall)
    schema = "node bigint, weight bigint, dimensions int, keys array<int>"
    codes = keep(
        map_batches(
            vectors.drop("digest"), partial(_compute_bucket_keys, index), schema
        ),
        "codes",
    )
    cores = find_cores(
        _explode_bucket_keys(codes),
        vectors,
        threshold,
        _BLOCK_FACTOR * bucket_size,
        keep,
    )

    tiles = _tiles(
        _explode_bucket_keys(codes.join(cores, "node", "left")),
        _BLOCK_FACTOR * bucket_size,
        keep,
    )
    retrieved = tiles.groupBy(*_TILE_COLUMNS).applyInArrow(
        lambda tile: _retrieve_candidates(tile, index.radius), tiles.schema
    )
    reranked = (
        retrieved.join(vectors.select("node", "embedding"), "node")
        .groupBy(*_TILE_COLUMNS)
        .applyInArrow(
            lambda tile: _rerank_candidates(tile, index, threshold),
            "node bigint, leader bigint, n_links bigint",
        )
    )

    core_members = cores.join(codes.select("node", "weight"), "node")
    core_totals = core_members.groupBy("core").agg(
        F.min("node").alias("leader"), F.sum("weight").alias("total")
    )
    core_edges = salted_join(core_members, core_totals, ["core"], "node", counted=cores)
    return reranked.union(
        core_edges.select("node", "leader", F.col("total") - F.col("weight"))
    )


def _sample_unit_vectors(vectors: DataFrame, n_vectors: int, size: int) -> np.ndarray:
    """Sample unit vectors, resized to the most common dimension. If empty, return a placeholder to fit an index on."""
    sampled = vectors.filter(
        F.pmod(F.xxhash64("node"), F.lit(max(n_vectors, 1))) < size
    ).select("node", "embedding")
    embeddings = (
        sampled.orderBy("node").limit(size).toArrow()["embedding"].combine_chunks()
    )
    if not len(embeddings):
        return np.ones((1, 1))
    [(dimensions, _)] = Counter(list_lengths(embeddings).tolist()).most_common(1)
    return _unit_vectors(embeddings, dimensions)


def _unit_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Resize and L2-normalise vectors. Zero-padding shorter ones and wrapping longer ones roughly preserves angles."""
    lengths = list_lengths(vectors)
    values = vectors.flatten().to_numpy()
    if (lengths != dimensions).any():
        row_ids = lengths_to_segment_ids(lengths)
        flat_indices = (
            row_ids * dimensions
            + (np.arange(len(values)) - lengths_to_offsets(lengths)[row_ids])
            % dimensions
        )
        values = np.bincount(
            flat_indices,
            values / np.ceil(lengths / dimensions)[row_ids],
            len(vectors) * dimensions,
        )
    return l2_normalise(values.reshape(len(vectors), dimensions))


def _compute_bucket_keys(index: HammingIndex, batches: Batches) -> Batches:
    for batch in batches:
        keys = index.keys(_unit_vectors(batch["embedding"], len(index.mean)))
        yield pa.record_batch(
            {
                "node": batch["node"],
                "weight": batch["weight"],
                "dimensions": list_lengths(batch["embedding"]),
                "keys": to_list_array(
                    keys.ravel(), np.full(len(batch), index.n_tables)
                ),
            }
        )


def _explode_bucket_keys(codes: DataFrame) -> DataFrame:
    """Emit a row per vector and `table` with its bucket `key`, truncating `keys` to the first `SIGNATURE_KEYS`."""
    entries = codes.select("*", F.posexplode("keys").alias("table", "key"))
    return entries.withColumn("keys", F.slice("keys", 1, SIGNATURE_KEYS))


def _tiles(entries: DataFrame, block_size: int, keep: Stage) -> DataFrame:
    """Assign each table entry to a `block` and replicate it to every tile (pair of blocks) that includes that block.

    In an oversized bucket, the largest core occupies the last blocks, which need not be compared with each other.
    """
    largest_core = F.max(F.when(F.isnotnull("core"), F.struct("count", "core")))
    core_size = F.coalesce("inner.count", F.lit(0))
    oversized_buckets = keep(
        entries.groupBy(*BUCKET_COLUMNS, "core")
        .count()
        .groupBy(*BUCKET_COLUMNS)
        .agg(F.sum("count").alias("total"), largest_core.alias("inner"))
        .filter(F.col("total") > block_size)
        .select(
            *BUCKET_COLUMNS,
            F.col("inner.core").alias("inner_core"),
            F.ceil(core_size / block_size).alias("n_inner"),
            F.ceil((F.col("total") - core_size) / block_size).alias("n_outer"),
        ),
        "crowded",
    )
    in_core = (F.col("core") == F.col("inner_core")).eqNullSafe(True)
    node_hash = F.xxhash64("node")
    block = F.when(in_core, F.col("n_outer") + F.pmod(node_hash, "n_inner")).otherwise(
        F.pmod(node_hash, "n_outer")
    )
    n_tiles = F.col("n_outer") + F.when(in_core, 0).otherwise(F.col("n_inner"))
    return (
        entries.join(oversized_buckets, BUCKET_COLUMNS, "left")
        .fillna({"n_outer": 1, "n_inner": 0})
        .withColumn("block", block)
        .withColumn(
            "partner", F.explode(F.when(n_tiles > 0, F.sequence(F.lit(0), n_tiles - 1)))
        )
        .select(
            *entries.columns,
            "block",
            F.least("block", "partner").alias("first_block"),
            F.greatest("block", "partner").alias("second_block"),
        )
    )


def _candidates(
    tile: pa.Table, keys: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of both blocks and a mask of the pairs to rerank in this table, based only on `keys`."""
    table, first_block, second_block = (
        tile[name][0].as_py() for name in ("table", "first_block", "second_block")
    )
    blocks = tile["block"].to_numpy()
    cores = tile["core"].fill_null(0).to_numpy()
    left = np.flatnonzero(blocks == first_block)
    right = np.flatnonzero(blocks == second_block)
    has_no_core = tile["core"].is_null().to_numpy()
    is_eligible = (
        (cores[left, None] != cores[right])
        | has_no_core[left, None]
        | has_no_core[right]
    )
    if first_block == second_block:
        is_eligible &= left[:, None] < right

    distances = np.zeros(is_eligible.shape, np.uint16)
    for table_index, table_keys in enumerate(keys.T):
        differing_bits = np.bitwise_count(table_keys[left, None] ^ table_keys[right])
        if table_index < SIGNATURE_KEYS:
            distances += differing_bits
        if table_index < table:
            is_eligible &= differing_bits > 0
    return left, right, is_eligible & (distances <= radius)


def _retrieve_candidates(tile: pa.Table, radius: int) -> pa.Table:
    signature_keys = (
        tile["keys"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    left, right, is_candidate = _candidates(tile, signature_keys, radius)
    return tile.take(
        np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
    )


def _rerank_candidates(
    tile: pa.Table, index: HammingIndex, threshold: float
) -> pa.Table:
    """Verify candidates by exact cosine similarity, recomputing the dropped bucket keys from the full vectors."""
    embeddings = tile["embedding"].combine_chunks()
    left, right, is_candidate = _candidates(
        tile, index.keys(_unit_vectors(embeddings, len(index.mean))), index.radius
    )
    vectors = _unit_vectors(embeddings, tile["dimensions"][0].as_py())
    rows, columns = np.nonzero(
        is_candidate & (vectors[left] @ vectors[right].T >= threshold)
    )
    left, right = left[rows], right[columns]
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    n_links = np.bincount(
        np.append(left, right), weights[np.append(right, left)], len(tile)
    ).astype(np.int64)
    leaders = nodes[find_min_reachable_nodes(left, right, len(tile))]
    return pa.table({"node": nodes, "leader": leaders, "n_links": n_links}).filter(
        n_links > 0
    )
