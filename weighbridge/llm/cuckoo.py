"""A set of 128-bit keys as a table of cuckoo filters, one row per shard (Fan, Andersen, Kaminsky, Mitzenmacher, 2014).

Each key is stored as a short fingerprint in one of two buckets of its shard. Unlike a Bloom filter, a cuckoo filter
supports deletion. Lookups have no false negatives and a low false positive rate.

Keys are the two BIGINT columns in `KEY_COLUMNS`. Updates run in Python, one shard at a time; lookups use only built-in
Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.operators.joins import salted_join

KEY_COLUMNS = ["hash_a", "hash_b"]
FILTERS_SCHEMA = "shard bigint, slots array<int>, overflowed boolean"

BUCKET_SLOTS = 4
MAX_BROADCAST_BYTES = 64 << 20

# Insertions start to fail at a load factor of about 95%.
_MAX_LOAD_FACTOR = 0.8
_MAX_EVICTIONS = 500
_EMPTY_SLOT = 0
# An odd multiplier that mixes a fingerprint's bits without overflowing a BIGINT.
_HASH_MULTIPLIER = 0x5BD1E995


@dataclass(frozen=True)
class FilterLayout:
    """Filter sizing. Each shard has `n_buckets` buckets, a power of two; capacity grows by adding shards."""

    n_shards: int = 1
    n_buckets: int = 4096
    fingerprint_bits: int = 31

    def __post_init__(self) -> None:
        if (
            self.n_shards < 1
            or self.n_buckets.bit_count() != 1
            or not 1 <= self.fingerprint_bits <= 31
        ):
            raise ValueError(
                "filters need a shard, a power of two of buckets and fingerprints of 1 to 31 bits"
            )

    @property
    def n_slots(self) -> int:
        """The total number of slots across all shards."""
        return self.n_shards * self.n_buckets * BUCKET_SLOTS

    def with_room_for(self, n_keys: int) -> FilterLayout:
        """Return this layout with the shard count doubled until `n_keys` fit within the maximum load factor."""
        layout = self
        while n_keys > _MAX_LOAD_FACTOR * layout.n_slots:
            layout = replace(layout, n_shards=2 * layout.n_shards)
        return layout

    def locate(self, keys: DataFrame) -> DataFrame:
        """Add each key's `shard`, primary `bucket` and `fingerprint`, derived from different bits of the key."""
        return keys.withColumns(
            {
                "shard": F.pmod(
                    F.shiftrightunsigned("hash_a", 32), F.lit(self.n_shards)
                ),
                "bucket": F.pmod("hash_a", F.lit(self.n_buckets)),
                "fingerprint": F.pmod("hash_b", F.lit(2**self.fingerprint_bits - 1))
                + 1,
            }
        )


class CuckooFilter:
    """The filter for one shard. After a failed insertion it is marked `overflowed` and matches every key."""

    def __init__(self, slots: list[int], overflowed: bool = False) -> None:
        self.slots, self.overflowed = slots, overflowed
        self._n_buckets = len(slots) // BUCKET_SLOTS
        self._random = Random(0)

    def insert(self, bucket: int, fingerprint: int) -> None:
        """Insert a fingerprint. If both of its buckets are full, evict other entries to their alternate buckets."""
        for _ in range(_MAX_EVICTIONS):
            if self.overflowed or self._exchange(
                bucket, fingerprint, _EMPTY_SLOT, fingerprint
            ):
                return
            slot = bucket * BUCKET_SLOTS + self._random.randrange(BUCKET_SLOTS)
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        self.overflowed = True

    def delete(self, bucket: int, fingerprint: int) -> None:
        """Delete only one copy of a previously inserted fingerprint, so that colliding keys still match."""
        self._exchange(bucket, fingerprint, fingerprint, _EMPTY_SLOT)

    def _exchange(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        for offset in (
            bucket * BUCKET_SLOTS,
            self._other(bucket, fingerprint) * BUCKET_SLOTS,
        ):
            if old in (entries := self.slots[offset : offset + BUCKET_SLOTS]):
                self.slots[offset + entries.index(old)] = new
                return True
        return False

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * _HASH_MULTIPLIER >> 16) % self._n_buckets


def update_filters(
    filters: DataFrame, changes: DataFrame, layout: FilterLayout
) -> DataFrame:
    """Return the filters after inserting keys marked `is_added` and deleting the rest, which must be present."""

    def update_shard(stored: pa.Table, keys: pa.Table) -> pa.Table:
        if not len(keys):
            return stored
        [state] = stored.to_pylist() or [
            {
                "slots": [_EMPTY_SLOT] * BUCKET_SLOTS * layout.n_buckets,
                "overflowed": False,
            }
        ]
        shard = CuckooFilter(state["slots"], state["overflowed"])
        operations = zip(
            *[keys[name].to_pylist() for name in ("is_added", "bucket", "fingerprint")],
            strict=True,
        )
        # Apply deletions first to free up slots. Sorting also keeps the result deterministic across task retries.
        for is_added, bucket, fingerprint in sorted(operations):
            (shard.insert if is_added else shard.delete)(bucket, fingerprint)
        slots = pa.array([shard.slots], pa.list_(pa.int32()))
        return pa.table(
            {
                "shard": keys["shard"][:1],
                "slots": slots,
                "overflowed": [shard.overflowed],
            }
        )

    sharded_changes = layout.locate(changes).select(
        "shard", "bucket", "fingerprint", "is_added"
    )
    return (
        filters.groupBy("shard")
        .cogroup(sharded_changes.groupBy("shard"))
        .applyInArrow(update_shard, FILTERS_SCHEMA)
    )


def probe_filters(
    df: DataFrame,
    filters: DataFrame,
    layout: FilterLayout,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows whose key may be in the filters. `df` must also have a `doc_id` column.

    Filters totalling at most `max_broadcast_bytes` are broadcast. Larger ones use a salted join on the shard, which
    spreads the rows of a hot key across several replicas of its shard.
    """
    if 4 * layout.n_slots <= max_broadcast_bytes:
        with_slots = layout.locate(df).join(F.broadcast(filters), "shard")
    else:
        with_slots = salted_join(
            layout.locate(df), filters, ["shard"], spread_by="doc_id"
        )

    def probe(bucket: Column) -> Column:
        offset = (bucket * BUCKET_SLOTS).cast("int")
        return F.col("fingerprint").isin(
            *[F.get("slots", offset + slot) for slot in range(BUCKET_SLOTS)]
        )

    alt_bucket = F.col("bucket").bitwiseXOR(
        F.shiftright(F.col("fingerprint") * _HASH_MULTIPLIER, 16) % layout.n_buckets
    )
    return with_slots.filter(
        F.col("overflowed") | probe(F.col("bucket")) | probe(alt_bucket)
    ).select(*df.columns)
