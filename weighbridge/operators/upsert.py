"""Upsert batches into a table with one row per delivery, rewriting only the affected partitions.

The table is range partitioned by id into *slices*, each identified by its lower bound. Ids are issued in order, so a
slice stops changing once its corrections have arrived. An oversized slice is split at quantiles of its ids, so the
number of slices scales with the row count, however sparse the ids are. Each commit records an upper bound on every
slice's row count, so only slices that may need splitting are recounted.

A row with a unique id needs no deduplication and can be copied without a shuffle. For a small batch, the batch's ids
are broadcast to identify those stored rows. For a large batch, only the ids are shuffled to find duplicates, and a
Bloom filter of the duplicate ids is broadcast.

The first pass over a batch also computes its id range. Later passes filter on that range, so Parquet skips the row
groups outside it: source row groups that aren't in the batch, and stored ones that can't contain a matching id.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.session import enable_concurrent_writers
from weighbridge.sources.schemas import SCHEMAS
from weighbridge.sources.scratch import stage
from weighbridge.sources.store import Store

CURRENT_TABLE = "current_deliveries"

# Deduplication keeps the version of a delivery that sorts highest by these columns, with nulls lowest.
PRECEDENCE = (
    "received_at",
    "tons",
    "report_year",
    "report_month",
    "material",
    "entity",
    "origin",
)

ROWS_PER_SLICE = 20_000_000
# Broadcast the ids of batches up to this many rows, so that unmatched stored rows avoid a shuffle.
MAX_BROADCAST_IDS = 5_000_000
# Maximum Bloom filter size in 64-bit words. With 5 million ids, the false positive rate is about 1%.
FILTER_WORDS = 2**20

_LEAST_ID, _GREATEST_ID = -(2**63), 2**63 - 1
# Each task writes one file per slice; beyond this many, an extra shuffle is cheaper than the small files.
_FILES_PER_TASK = 4
# Allowed error in a split point, as a fraction of the rows in a resulting slice.
_QUANTILE_ERROR = 0.1


def merge_deliveries(
    store: Store, batch_df: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> None:
    """Upsert a batch of deliveries and commit.

    The maximum version by `PRECEDENCE` is kept, so the merge is idempotent and independent of batching and order.
    """
    versions = batch_df.withColumn("first_received_at", F.col("received_at"))
    merge_by_id(store, CURRENT_TABLE, versions, _get_latest_versions, rows_per_slice)
    store.commit()


def current_deliveries(store: Store) -> DataFrame:
    """Return the latest version of each delivery, with `first_received_at`: when the id was first seen."""
    return store.read(CURRENT_TABLE).drop("id_slice")


def merge_by_id(
    store: Store,
    table: str,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    rows_per_slice: int,
) -> list[int]:
    """Merge the batch into the affected slices without committing, and return the rewritten `id_slice` values.

    `merge_fn` reduces stored rows and batch rows, which share a schema, to one row per `delivery_id`. It must
    leave rows with a unique id unchanged, since those rows may bypass it.
    """
    slice_starts = store.notes.get(f"{table}_slices", [_LEAST_ID])
    recorded_sizes = dict(store.remarks(table).get("most_rows", []))
    batch_sizes, in_range = _get_sizes_and_id_range(_with_slice(batch_df, slice_starts))
    batch_df = batch_df.filter(in_range)
    if table in store:
        stored = store.read(table).filter(F.col("id_slice").isin(list(batch_sizes)))
        existing_df, sizes = stored.drop("id_slice"), _estimate_stored_sizes(
            stored, recorded_sizes, batch_sizes, rows_per_slice
        )
    else:
        existing_df, sizes = batch_df.limit(0), {}

    sizes = {start: count + sizes.get(start, 0) for start, count in batch_sizes.items()}
    split_sizes = _compute_split_points(
        _with_slice(batch_df.unionByName(existing_df), slice_starts),
        slice_starts,
        sizes,
        rows_per_slice,
    )
    slice_starts = sorted({*slice_starts, *split_sizes})
    rewritten_slices = sorted({*batch_sizes, *split_sizes})

    has_many_slices = len(rewritten_slices) > _FILES_PER_TASK
    if sum(batch_sizes.values()) <= MAX_BROADCAST_IDS:
        batch_ids_df = F.broadcast(batch_df.select("delivery_id"))
        merged_df = merge_fn(
            batch_df.unionByName(
                existing_df.filter(in_range).join(batch_ids_df, "delivery_id", "semi")
            )
        )
        passthrough_df = existing_df.join(batch_ids_df, "delivery_id", "anti")
    else:
        versions = batch_df.unionByName(existing_df.filter(in_range))
        bloom_filter_df, may_be_duplicate = _build_duplicate_id_bloom_filter(versions)
        merged_df = merge_fn(versions.join(bloom_filter_df, may_be_duplicate, "semi"))
        # A stored row outside the id range can be a Bloom filter false positive, and must still be copied.
        inserts_df, passthrough_df = (
            df.join(bloom_filter_df, may_be_duplicate & in_range, "anti")
            for df in (batch_df, existing_df)
        )
        if (
            has_many_slices
            and _avg_slices_per_task(_with_slice(batch_df, slice_starts))
            > _FILES_PER_TASK
        ):
            merged_df = merged_df.unionByName(inserts_df)
        else:
            passthrough_df = passthrough_df.unionByName(inserts_df)

    merged_df = _with_slice(merged_df, slice_starts)
    if has_many_slices:
        merged_df = merged_df.hint("rebalance", "id_slice")
    output_df = enable_concurrent_writers(
        merged_df.unionByName(_with_slice(passthrough_df, slice_starts)),
        _FILES_PER_TASK,
    )
    store.replace_partitions(
        table, output_df, ["id_slice"], [[start] for start in rewritten_slices]
    )
    store.notes[f"{table}_slices"] = slice_starts
    store.remark(
        table,
        most_rows=[
            [start, size]
            for start, size in (recorded_sizes | sizes | split_sizes).items()
        ],
    )
    return rewritten_slices


def _build_duplicate_id_bloom_filter(versions: DataFrame) -> tuple[DataFrame, Column]:
    """Build a Bloom filter of duplicate ids, and return a DataFrame of its words and the join condition to probe it.

    Every row with a duplicate id matches. False positives are shuffled unnecessarily but don't affect the result.
    """
    word_index = F.pmod(F.xxhash64("delivery_id"), F.lit(FILTER_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64(delivery_id, {seed}) & 63))"
            for seed in range(4)
        )
    )
    duplicate_ids_df = versions.groupBy("delivery_id").count().filter("count > 1")
    words_df = duplicate_ids_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    return F.broadcast(stage(words_df, "repeated-ids")), (
        word_index == F.col("word")
    ) & (mask.bitwiseAND(F.col("bits")) == mask)


def _avg_slices_per_task(rows: DataFrame) -> float:
    slice_counts_df = rows.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("id_slice").alias("n_slices")
    )
    return slice_counts_df.agg(F.avg("n_slices")).first()[0]


def _with_slice(rows: DataFrame, slice_starts: Sequence[int]) -> DataFrame:
    """Add `id_slice`, the greatest of the sorted `slice_starts` that does not exceed the id, using binary search."""
    starts_array = F.from_json(F.lit(json.dumps(slice_starts)), "array<bigint>")
    index = F.col("id_slice")
    rows = rows.withColumn("id_slice", F.lit(0))
    for bit in reversed(range((len(slice_starts) - 1).bit_length())):
        candidate_index = index + 2**bit
        should_advance = F.get(starts_array, candidate_index) <= F.col("delivery_id")
        rows = rows.withColumn(
            "id_slice", F.when(should_advance, candidate_index).otherwise(index)
        )
    return rows.withColumn("id_slice", F.get(starts_array, index))


def _get_sizes_and_id_range(batch_df: DataFrame) -> tuple[dict[int, int], Column]:
    """Return the batch's row count per slice and an id range predicate covering all its rows, in a single scan."""
    delivery_id = F.col("delivery_id")
    slice_stats = (
        batch_df.groupBy("id_slice")
        .agg(F.count("*"), F.min(delivery_id), F.max(delivery_id))
        .collect()
    )
    id_bounds = [
        bound
        for _, _, *slice_bounds in slice_stats
        for bound in slice_bounds
        if bound is not None
    ]
    in_range = (
        delivery_id.between(min(id_bounds, default=None), max(id_bounds, default=None))
        | delivery_id.isNull()
    )
    return {start: count for start, count, *_ in slice_stats}, in_range


def _estimate_stored_sizes(
    stored: DataFrame,
    recorded_sizes: dict[int, int],
    batch_sizes: dict[int, int],
    rows_per_slice: int,
) -> dict[int, int]:
    """Return an upper bound on the stored row count of each affected slice.

    Use the recorded size if adding the batch keeps it below the split threshold; otherwise count the rows.
    """
    threshold = 2 * rows_per_slice
    sizes = {
        start: recorded_sizes[start]
        for start, count in batch_sizes.items()
        if recorded_sizes.get(start, threshold) + count < threshold
    }
    if slices_to_count := [start for start in batch_sizes if start not in sizes]:
        sizes |= _slice_sizes(stored.filter(F.col("id_slice").isin(slices_to_count)))
    return sizes


def _slice_sizes(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy("id_slice").count().collect())


def _compute_split_points(
    rows: DataFrame,
    slice_starts: Sequence[int],
    sizes: dict[int, int],
    rows_per_slice: int,
) -> dict[int, int]:
    """Compute split points for the slices that would reach twice `rows_per_slice`.

    Return a mapping from each resulting slice's start id to an upper bound on its row count.
    """
    oversized_slices = [
        start for start, size in sizes.items() if size >= 2 * rows_per_slice
    ]
    if not oversized_slices:
        return {}
    total_rows = sum(map(sizes.get, oversized_slices))
    n_slices = total_rows // rows_per_slice
    # Spark computes quantiles as doubles, so very large ids can lose precision. Any id is a valid split point, as long
    # as it falls in a slice that is being rewritten.
    oversized_df = rows.filter(F.col("id_slice").isin(oversized_slices))
    quantiles = oversized_df.approxQuantile(
        "delivery_id",
        [i / n_slices for i in range(1, n_slices)],
        _QUANTILE_ERROR / n_slices,
    )
    split_points = [min(int(quantile), _GREATEST_ID) for quantile in quantiles]
    split_points = [
        point
        for point in split_points
        if slice_starts[bisect_right(slice_starts, point) - 1] in oversized_slices
    ]
    return dict.fromkeys(
        [*oversized_slices, *split_points],
        int(total_rows / n_slices * (1 + 2 * _QUANTILE_ERROR)) + 1,
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("delivery_id")
        .agg(
            F.max(F.struct(*PRECEDENCE)).alias("winner"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select("*", "winner.*")
        .select(*SCHEMAS["deliveries"], "first_received_at")
    )
