"""Build each document's set of word shingles, ordered by ascending document frequency.

Document frequencies are exact and corpus-wide. Shuffling one row per shingle would cost many times the size of the
text, so documents are hash-partitioned by id into packs. Each pack pre-aggregates its distinct shingles and sends one
request row to each shard of the hash range. The shard sums the counts and responds to each pack with the totals.
However frequent a shingle is, its shard receives at most one entry per pack.

With one shard per pack, the row count would be quadratic in the number of packs. Above `MAX_FAN_OUT` packs, requests
are therefore aggregated over several hops: a relay merges the requests from a group of packs to one coarse shard, then
queries the finer shards within it in the same way as a pack.

Shingles are represented by their 64-bit hashes. Within a shard they are distinguished by a 32-bit fingerprint, so
collisions can only overestimate a frequency. This affects the ordering, but never which sets are found to be similar.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from weighbridge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    iter_segments,
)
from weighbridge.llm.words import Words, split_bytes, text_bytes
from weighbridge.session import get_shuffle_partitions

PACK_BYTES = 4 << 20
MAX_FAN_OUT = 1024
SKETCH_WORDS = 8

_MAX_COUNT = 2**32 - 1
_REQUEST_SCHEMA = "pack int, shard int, fingerprints binary, counts binary"
_RESPONSE_SCHEMA = "pack int, shard int, totals binary"
_PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, n_shared bigint, set_key binary, group_key binary, "
    "shared array<bigint>, prefix array<bigint>, sketch array<bigint>"
)


def build_shingle_profiles(
    documents: DataFrame, n_words: int, threshold: Fraction, pack_bytes: int
) -> DataFrame:
    """Return one profile per document, including the `size` of its shingle set.

    These columns are also populated, unless the document has too many unique shingles to reach `threshold` with any
    other document:

    - `shared`: the `n_shared` shingles that also occur in other documents, rarest first;
    - `prefix`: the shared shingles in the set's prefix, which must overlap the prefix of every similar set;
    - `set_key` and `group_key`: 128-bit digests of the set, and of its size and full prefix, respectively;
    - `sketch`: the parity of the number of shared shingles in each of 512 hash buckets.
    """
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    n_packs = n_partitions * max(math.ceil(total_bytes / pack_bytes / n_partitions), 1)
    pack_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_packs)).cast("int").alias("pack")

    def assign_packs() -> DataFrame:
        """Add pack ids, with fresh aliases to avoid ambiguous columns. Spark still shuffles the texts only once."""
        return documents.select(
            pack_id,
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col("text").alias("text"),
        )

    n_hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= n_packs)
    fan_out = math.ceil(n_packs ** (1 / n_hops))

    def build_pack_requests(rows: pa.Table) -> pa.Table:
        pack = _ShinglePack(rows, n_words)
        return _build_requests(
            rows["pack"][0], pack.distinct, pack.counts, fan_out, n_hops
        )

    responses = _aggregate_shingle_counts(
        _group_round_robin(assign_packs(), "pack").applyInArrow(
            build_pack_requests, _REQUEST_SCHEMA
        ),
        fan_out,
        fan_out,
        n_hops,
    )
    cogrouped = _group_round_robin(assign_packs(), "pack").cogroup(
        _group_round_robin(responses, "pack")
    )
    return cogrouped.applyInArrow(
        lambda rows, totals: _build_pack_profiles(rows, totals, n_words, threshold),
        _PROFILE_SCHEMA,
    )


class _ShinglePack:
    """The distinct (document, shingle) pairs, sorted by shingle. A text shorter than `n_words` forms one shingle."""

    def __init__(self, documents: pa.Table, n_words: int) -> None:
        words = Words(pc.ascii_lower(documents["text"]))
        positions = ranges(
            words.bounds[:-1],
            np.clip(words.counts - n_words + 1, np.minimum(words.counts, 1), None),
        )
        hashes = words.gram_hashes(n_words)[positions]
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        doc_indices = words.owners()[positions[order]]
        is_new_shingle = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
        is_new_pair = is_new_shingle | (np.diff(doc_indices, prepend=-1) != 0)
        self.shingles = hashes[is_new_pair]
        self.owners = doc_indices[is_new_pair]
        self.distinct = hashes[is_new_shingle]
        self.counts = np.diff(
            np.flatnonzero(is_new_shingle[is_new_pair]), append=len(self.shingles)
        )


def _group_round_robin(df: DataFrame, number: str) -> GroupedData:
    """Group by a sequential id column, assigning groups to partitions round-robin.

    With so few groups per task, hash partitioning would cause skew, giving some tasks twice their share.
    """
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), number).groupBy(
        number
    )


def _aggregate_shingle_counts(
    requests: DataFrame, fan_out: int, n_shards: int, n_hops: int
) -> DataFrame:
    """Return the total counts for requests sent to `n_shards` shards, aggregating over the remaining `n_hops` hops."""
    if n_hops == 1:
        return _group_round_robin(requests, "shard").applyInArrow(
            lambda rows: _sum_request_counts(rows), _RESPONSE_SCHEMA
        )

    def group_by_relay() -> GroupedData:
        aliased_columns = [F.col(name).alias(name) for name in requests.columns]
        return requests.select(
            F.expr(f"int(pack DIV {fan_out})").alias("relay"), *aliased_columns
        ).groupBy("relay", "shard")

    def deduplicate_shingles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            _decode_binary(rows["fingerprints"], np.uint64), return_inverse=True
        )

    def build_relay_requests(rows: pa.Table) -> pa.Table:
        shingles, codes = deduplicate_shingles(rows)
        counts = np.bincount(codes, _decode_binary(rows["counts"]))
        return _build_requests(
            rows["relay"][0], shingles, counts, n_shards * fan_out, n_hops - 1
        )

    def build_relay_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            rows,
            _decode_binary(responses.sort_by("shard")["totals"])[
                deduplicate_shingles(rows)[1]
            ],
        )

    responses = _aggregate_shingle_counts(
        group_by_relay().applyInArrow(build_relay_requests, _REQUEST_SCHEMA),
        fan_out,
        n_shards * fan_out,
        n_hops - 1,
    )
    responses_by_relay = responses.withColumn(
        "coarse_shard", F.expr(f"int(shard DIV {fan_out})")
    ).groupBy("pack", "coarse_shard")
    return (
        group_by_relay()
        .cogroup(responses_by_relay)
        .applyInArrow(build_relay_responses, _RESPONSE_SCHEMA)
    )


def _build_requests(
    sender_id: pa.Scalar,
    shingles: np.ndarray,
    counts: np.ndarray,
    n_shards: int,
    n_hops: int,
) -> pa.Table:
    """Build one request row per shard from sorted shingles. Relays need full hashes; the last hop needs only 32 bits."""
    shards, lengths = np.unique(
        (shingles >> 32) * np.uint64(n_shards) >> 32, return_counts=True
    )
    return pa.table(
        {
            "pack": pa.repeat(sender_id, len(shards)),
            "shard": shards.astype(np.int32),
            "fingerprints": _encode_binary(
                shingles, lengths, np.uint32 if n_hops == 1 else np.uint64
            ),
            "counts": _encode_binary(np.minimum(counts, _MAX_COUNT), lengths),
        }
    )


def _sum_request_counts(requests: pa.Table) -> pa.Table:
    codes = (
        pa.array(_decode_binary(requests["fingerprints"]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return _build_responses(
        requests,
        np.minimum(np.bincount(codes, _decode_binary(requests["counts"])), _MAX_COUNT)[
            codes
        ],
    )


def _build_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    lengths = pc.binary_length(requests["counts"]).to_numpy() // 4
    return pa.table(
        {
            "pack": requests["pack"],
            "shard": requests["shard"],
            "totals": _encode_binary(totals, lengths),
        }
    )


def _encode_binary(
    values: np.ndarray, lengths: np.ndarray, kind: type = np.uint32
) -> pa.BinaryArray:
    """Serialize consecutive slices of `values` as binary, which Spark shuffles without per-element overhead."""
    return split_bytes(
        values.astype(kind), np.dtype(kind).itemsize * lengths_to_offsets(lengths)
    ).cast(pa.binary())


def _decode_binary(encoded: pa.ChunkedArray, kind: type = np.uint32) -> np.ndarray:
    return text_bytes(encoded)[0].view(kind)


def _build_pack_profiles(
    documents: pa.Table, responses: pa.Table, n_words: int, threshold: Fraction
) -> pa.Table:
    pack = _ShinglePack(documents, n_words)
    frequencies = np.repeat(
        _decode_binary(responses.sort_by("shard")["totals"]), pack.counts
    )
    sizes = np.bincount(pack.owners, minlength=len(documents))
    n_unshared = np.bincount(pack.owners[frequencies == 1], minlength=len(documents))
    prefix_sizes = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    is_candidate = n_unshared < np.minimum(prefix_sizes, sizes)

    pair_indices = np.flatnonzero(is_candidate[pack.owners])
    pair_indices = pair_indices[
        np.argsort(
            pack.owners[pair_indices] << 32 | frequencies[pair_indices], kind="stable"
        )
    ]
    shingles = pack.shingles[pair_indices]
    offsets = lengths_to_offsets(sizes * is_candidate)[:-1]
    n_shared = (sizes - n_unshared) * is_candidate
    n_prefix = (prefix_sizes - n_unshared) * is_candidate
    shared = shingles[ranges(offsets + n_unshared, n_shared)]
    sketches = np.zeros((len(documents), SKETCH_WORDS), np.uint64)
    np.bitwise_xor.at(
        sketches,
        (lengths_to_segment_ids(n_shared), (shared >> 6) % SKETCH_WORDS),
        np.uint64(1) << shared % 64,
    )

    shingle_sets = list(iter_segments(shingles, sizes * is_candidate))
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "size": sizes,
            "n_shared": n_shared,
            "set_key": _hash_set_prefixes(shingle_sets, sizes),
            "group_key": _hash_set_prefixes(shingle_sets, prefix_sizes),
            "shared": to_list_array(shared.view(np.int64), n_shared),
            "prefix": to_list_array(
                shingles[ranges(offsets + n_unshared, n_prefix)].view(np.int64),
                n_prefix,
            ),
            "sketch": to_list_array(
                sketches[is_candidate].ravel().view(np.int64),
                SKETCH_WORDS * is_candidate,
            ),
        }
    )


def _hash_set_prefixes(
    shingle_sets: list[np.ndarray], prefix_lengths: np.ndarray
) -> pa.BinaryArray:
    """Return a digest of each set's size and prefix, or null for an empty set."""
    digests = [
        (
            xxhash.xxh3_128_digest(shingles[:length].tobytes(), seed=len(shingles))
            if len(shingles)
            else None
        )
        for shingles, length in zip(shingle_sets, prefix_lengths, strict=True)
    ]
    return pa.array(digests, pa.binary())
