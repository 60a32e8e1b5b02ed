"""Learn binary codes for unit vectors by iterative quantisation and split them into keys for several hash tables.

Iterative quantisation (Gong and Lazebnik, 2011) rotates the centred principal components until they lie close to the
vertices of a hypercube, which balances the bits. One rotation yields at most one bit per dimension, so long codes
concatenate several, each learnt from a different random initialisation. As in multi-index hashing (Norouzi, Punjani
and Fleet, 2012), each substring of the code is the key for one table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum number of keys used for the Hamming distance, so that entry size doesn't grow with the number of tables.
SIGNATURE_KEYS = 16

_MAX_COMPONENTS = 64
_ROTATION_STEPS = 15
_MAX_KEY_BITS = 31
_MAX_TABLES = 256
_CALIBRATION_PAIRS = 4_000


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index hash. Candidate pairs share a key in some table and have signatures within `radius` bits."""

    mean: np.ndarray
    projection: np.ndarray
    n_tables: int
    radius: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's hash key for each table."""
        key_bits = self.projection.shape[1] // self.n_tables
        bits = ((vectors - self.mean) @ self.projection > 0).reshape(
            len(vectors), self.n_tables, key_bits
        )
        return bits @ (1 << np.arange(key_bits, dtype=np.int32))


def fit_index(
    sample: np.ndarray, threshold: float, n_buckets: float, recall: float
) -> HammingIndex:
    """Learn codes from a sample of unit vectors, with about `n_buckets` keys per table.

    Tables are added until they reach the target `recall` on calibration pairs with cosine similarity exactly
    `threshold`; more similar pairs are easier to find. If that requires too many tables, the keys are shortened
    instead, down to a single bucket.
    """
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    left, right = (
        vectors - mean
        for vectors in _generate_calibration_pairs(sample, threshold, rng)
    )
    projections = _learn_projections(sample - mean, rng)
    projection = np.empty((len(mean), 0))
    bit_mismatches = np.empty((len(left), 0), bool)

    for key_bits in range(
        min(math.ceil(math.log2(max(n_buckets, 2))), _MAX_KEY_BITS), 0, -1
    ):
        is_candidate = np.zeros(len(left), bool)
        for n_tables in range(1, min(_MAX_TABLES, 4 << key_bits) + 1):
            n_bits = n_tables * key_bits
            while projection.shape[1] < n_bits:
                next_projection = next(projections)
                projection = np.hstack([projection, next_projection])
                bit_mismatches = np.hstack(
                    [
                        bit_mismatches,
                        (left @ next_projection > 0) != (right @ next_projection > 0),
                    ]
                )
            is_candidate |= ~bit_mismatches[:, n_bits - key_bits : n_bits].any(axis=1)
            if is_candidate.mean() >= recall:
                radius = (
                    int(
                        bit_mismatches[:, : min(n_tables, SIGNATURE_KEYS) * key_bits]
                        .sum(axis=1)
                        .max()
                    )
                    + 1
                )
                return HammingIndex(mean, projection[:, :n_bits], n_tables, radius)
    return HammingIndex(mean, projection[:, :0], n_tables=1, radius=0)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length without overflow. All-zero rows are left unchanged."""
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).smallest_subnormal
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _learn_projections(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_COMPONENTS:]
    components = (centred @ axes).astype(np.float32)
    while True:
        rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2)).Q.astype(
            np.float32
        )
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(components.T @ np.sign(components @ rotation))
            rotation = u @ vt
        yield axes @ rotation


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with rotated copies at the given cosine similarity.

    Half are rotated towards other sample vectors and half in random directions.
    """
    anchors, directions = (
        sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)] for _ in range(2)
    )
    directions += rng.normal(size=directions.shape) * np.resize(
        [1e-6, 1e3], (_CALIBRATION_PAIRS, 1)
    )
    orthogonal = l2_normalise(
        directions - anchors * np.sum(anchors * directions, axis=1, keepdims=True)
    )
    return anchors, l2_normalise(
        cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
    )
