"""Build a prefix trie of conversations and count the tokens saved by computing each shared prefix only once.

Conversations are range-sorted by their turn digests and split into bounded-size shards regardless of prefix boundaries,
so a very common prefix or conversation does not cause skew. Each shard is encoded as balanced parentheses, from which
its subtree statistics are computed. Only nodes on the path of a shard's first or last conversation, its *spines*, can
also appear in other shards, so only those are merged.

A long conversation is split into *bands* of turns. Each is stored as one row, a *segment*, keyed by a prefix digest
(`stem`) of the preceding bands. There is therefore no limit on turn count or text length, and only the digests and
token counts of texts are shuffled.

Turns are ordered by `turn`, nulls first. Ties are broken by a digest of role and text, so identical conversations get
the same order. A null role or text is treated as empty, a duplicate row counts as another turn, and rows with a null
`conv_id` are dropped. With no conversations there are no nodes, not even a root. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.llm.batches import Batches, map_batches
from weighbridge.llm.trie_shards import SHARD_NODES_SCHEMA, encode_shards
from weighbridge.operators.ranking import with_running_totals
from weighbridge.sources.scratch import Stage, stage, workspace

BAND_TURNS = 1024

NODE_KEYS = ["conv_id", "depth"]
_NODE_STAT_COLUMNS = [
    "parent_conv_id",
    "n_tokens",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]
_SEGMENT_KEYS = ["conv_id", "band"]
_HASH_SALTS = ("hash_a", "hash_b")
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct prefix of turns, whose members are the conversations starting with it.

    `nodes` has one row per node, keyed by its minimum member `conv_id` and its `depth`; the root has depth 0. Each has
    `parent_conv_id`, `n_tokens` in its last turn, `n_convs`, `n_children`, and two subtree totals: `n_leaves` and
    `saved_tokens`, where each node saves its tokens for all but one of its members. `endings` lists the members that
    end at a node as `conv_ids`, in ascending order, split across multiple rows to keep each row small.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
    band_turns: int = BAND_TURNS,
) -> PrefixTrie:
    """Build the trie of the conversations in `turns`, which has columns `conv_id`, `turn`, `role` and `text`.

    `conversations` supplies additional `conv_id` values; those without turns end at the root. `n_tokens` is a turn's
    token count, which defaults to the number of words in its text, delimited by ASCII whitespace.
    """
    if band_turns < 1:
        raise ValueError("a band holds at least one turn")
    n_tokens = (
        F.regexp_count("text", F.lit(r"[^ \t-\r]+")) if n_tokens is None else n_tokens
    )
    with workspace(turns.sparkSession) as stage_temp:
        segments = stage_temp(
            _split_into_bands(
                stage_temp(_hash_turns(turns, n_tokens), "turns"),
                conversations,
                band_turns,
            ),
            "pieces",
        )
        prefixes = stage_temp(_compute_band_prefixes(segments, band_turns), "stems")
        if prefixes.isEmpty():
            nodes, endings = _build_and_merge_shards(
                _join_band_prefixes(segments, prefixes.limit(0)), band_turns, stage_temp
            )
        else:
            nodes, endings = _build_multi_band_nodes(
                stage_temp(_join_band_prefixes(segments, prefixes), "pieces"),
                band_turns,
                stage_temp,
            )
        return PrefixTrie(
            stage(nodes.select(*NODE_KEYS, *_NODE_STAT_COLUMNS), "trie"),
            stage(endings, "endings"),
        )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a digest of the ascending, comma-separated ids that end at each node.

    SHA-256 can't be merged from partial results, so each node's ids are streamed through it one small row at a time.
    """
    ids = F.col("conv_ids")
    chunks = trie.endings.select(
        *NODE_KEYS,
        ids[0].alias("least"),
        F.array_join(ids.cast("array<string>"), ",").alias("ids"),
    )
    sorted_chunks = (
        chunks.repartition(*NODE_KEYS)
        .sortWithinPartitions(*NODE_KEYS, "least")
        .drop("least")
    )
    digests = map_batches(
        sorted_chunks,
        _digest_endings,
        "conv_id bigint, depth bigint, ends_sha256 string",
    )
    return trie.nodes.join(digests, NODE_KEYS, "left").fillna(
        sha256().hexdigest(), "ends_sha256"
    )


def _hash_turns(turns: DataFrame, n_tokens: Column) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    return turns.filter(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("bigint"),
        "turn",
        _hashes_to_binary(
            *[F.xxhash64(F.lit(salt), role, text) for salt in _HASH_SALTS]
        ).alias("digest"),
        F.coalesce(n_tokens, F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def _hashes_to_binary(*hashes: Column) -> Column:
    return F.unhex(F.concat(*[F.lpad(F.hex(value), 16, "0") for value in hashes]))


def _split_into_bands(
    hashed_turns: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Return one row per conversation and `band`, with its turn digests in `path` and token counts in `tokens`."""
    numbered = with_running_totals(
        hashed_turns, ["conv_id"], ["turn", "digest"], position=F.lit(1)
    )
    banded_turns = numbered.selectExpr(
        "conv_id",
        f"(position - 1) DIV {band_turns} AS band",
        "struct(position, digest, n_tokens) AS step",
    )
    if conversations is not None:
        placeholders = conversations.filter(F.isnotnull("conv_id")).selectExpr(
            "CAST(conv_id AS BIGINT)", "0L AS band"
        )
        banded_turns = banded_turns.unionByName(placeholders, allowMissingColumns=True)
    segments = banded_turns.groupBy(*_SEGMENT_KEYS).agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    path = F.unhex(F.array_join(F.transform("steps.digest", F.hex), ""))
    return segments.select(
        *_SEGMENT_KEYS, path.alias("path"), F.col("steps.n_tokens").alias("tokens")
    )


def _compute_band_prefixes(segments: DataFrame, band_turns: int) -> DataFrame:
    """Hash all preceding turns for each band that follows a full band. The window holds one small row per band."""
    hashes = [
        F.xxhash64(F.lit(salt), "band", "path").alias(salt) for salt in _HASH_SALTS
    ]
    full_bands = segments.filter(F.size("tokens") == band_turns).select(
        *_SEGMENT_KEYS, *hashes
    )
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_digest = _hashes_to_binary(
        *[F.bit_xor(name).over(running_window) for name in _HASH_SALTS]
    )
    return full_bands.withColumn("stem", prefix_digest).select(
        "conv_id", (F.col("band") + 1).alias("band"), "stem"
    )


def _join_band_prefixes(segments: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each segment to its prefix digest. A conversation ending in a full band gets a trailing empty segment."""
    return segments.join(prefixes, _SEGMENT_KEYS, "full").select(
        *_SEGMENT_KEYS,
        F.coalesce("stem", _hashes_to_binary(F.lit(0), F.lit(0))).alias("stem"),
        F.coalesce("path", F.lit(b"")).alias("path"),
        F.coalesce("tokens", F.array()).alias("tokens"),
        *[
            F.lit(0).cast("bigint").alias(name)
            for name in ("leaves_below", "saved_below")
        ],
    )


def _build_multi_band_nodes(
    segments: DataFrame, band_turns: int, stage_temp: Stage
) -> tuple[DataFrame, DataFrame]:
    """Build nodes and endings like `_build_and_merge_shards` when some conversations span multiple bands.

    The first pass aggregates the subtree under each band prefix within its band. The member with the minimum `conv_id`
    propagates those totals to its earlier segments, where the second pass adds them to all ancestors. Two passes are
    enough at any trie depth.
    """
    later_band_nodes, _ = _build_and_merge_shards(
        segments.filter("band > 0"), band_turns, stage_temp
    )
    band_roots = stage_temp(later_band_nodes.filter("level = 0"), "stem-nodes")
    bottom_up_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("depth"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    band_starts = segments.filter("band > 0").select(
        "conv_id", "band", (F.col("band") * band_turns).alias("depth")
    )
    descendant_totals = band_starts.join(band_roots, NODE_KEYS, "left").select(
        "conv_id",
        (F.col("band") - 1).alias("band"),
        # A band's root is already counted as a leaf in the previous band.
        F.sum(F.col("n_leaves") - 1).over(bottom_up_window).alias("leaves_below"),
        F.sum("saved_tokens").over(bottom_up_window).alias("saved_below"),
    )
    with_totals = (
        segments.drop("leaves_below", "saved_below")
        .join(descendant_totals, _SEGMENT_KEYS, "left")
        .fillna(0)
    )
    nodes, endings = _build_and_merge_shards(
        stage_temp(with_totals, "pieces"), band_turns, stage_temp
    )

    child_counts = band_roots.select(
        *NODE_KEYS, F.col("n_children").alias("children_below")
    )
    joined = nodes.filter("level > 0 OR depth = 0").join(
        child_counts, NODE_KEYS, "left"
    )
    return (
        joined.withColumn("n_children", F.coalesce("children_below", "n_children")),
        endings,
    )


def _build_and_merge_shards(
    segments: DataFrame, band_turns: int, stage_temp: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct nodes under all band prefixes, with `level` relative to the prefix, and the endings."""
    sort_keys = ["stem", "path", "conv_id"]
    sorted_segments = segments.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with_partition_id = sorted_segments.withColumn("partition", F.spark_partition_id())
    shard_nodes = stage_temp(
        map_batches(
            with_partition_id, partial(encode_shards, band_turns), SHARD_NODES_SCHEMA
        ),
        "shards",
    )
    spines = stage_temp(
        _merge_spine_nodes(shard_nodes.filter(F.isnotnull("spine"))), "spines"
    )

    nodes = (
        shard_nodes.filter(F.isnull("spine"))
        .withColumn("is_continued", F.lit(False))
        .unionByName(spines)
    )
    endings = nodes.filter(F.size("ending") > 0).select(
        *NODE_KEYS, F.col("ending").alias("conv_ids")
    )
    # Include the shard in the join key so that the root's children aren't all shuffled to one task.
    parents = spines.select(
        "shard",
        F.col("spine").alias("parent_spine"),
        F.col("conv_id").alias("merged_parent"),
    )
    with_parents = nodes.filter(~F.col("is_continued")).join(
        parents, ["shard", "parent_spine"], "left"
    )
    with_parents = with_parents.withColumn(
        "parent_conv_id", F.coalesce("merged_parent", "parent_conv_id")
    )
    return with_parents.select(*NODE_KEYS, *_NODE_STAT_COLUMNS, "level"), endings


def _merge_spine_nodes(spines: DataFrame) -> DataFrame:
    """Set the merged statistics on every shard's copy of a spine node, flagging all but the first as `is_continued`.

    A shard's continued nodes are at the top of its first path. The shard counted each as a new child of its parent,
    and counted no saved tokens for its first member. Also, if the end of a shard's last path appears in a later shard,
    it is either not a leaf or is counted there. After these corrections, the statistics can be summed across copies.
    """
    node_window = Window.partitionBy("spine")
    shard_window = Window.partitionBy("shard")
    flagged = spines.drop("ending").withColumns(
        {
            "is_continued": F.col("shard") > F.min("shard").over(node_window),
            "goes_on": F.col("shard") < F.max("shard").over(node_window),
        }
    )
    is_continued = F.col("is_continued")
    has_later_copy = F.col("goes_on")
    bottom_up_window = shard_window.orderBy(F.desc("level")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    has_continued_child = is_continued & (
        F.count_if(is_continued).over(bottom_up_window) > 1
    )
    has_false_leaf = has_later_copy & F.bool_or(
        has_later_copy & (F.col("n_children") == 0)
    ).over(bottom_up_window)
    uncounted_savings = F.when(
        is_continued,
        F.sum(F.when(is_continued, F.col("n_tokens"))).over(bottom_up_window),
    ).otherwise(0)
    corrected = flagged.withColumns(
        {
            "n_children": F.col("n_children") - has_continued_child.cast("int"),
            "n_leaves": F.col("n_leaves") - has_false_leaf.cast("int"),
            "saved_tokens": F.col("saved_tokens") + uncounted_savings,
        }
    )
    totals = {
        name: F.sum(name).over(node_window)
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")
    }
    merged = corrected.withColumns(
        {"conv_id": F.min("conv_id").over(node_window), **totals}
    )
    return merged.drop("goes_on").join(
        spines.select("shard", "spine", "ending"), ["shard", "spine"]
    )


def _digest_endings(batches: Batches) -> Batches:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for node_key, chunks in groupby(rows, key=lambda row: row[:2]):
            digest = sha256(next(chunks)[2].encode())
            for *_, ids in chunks:
                digest.update(f",{ids}".encode())
            yield *node_key, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            list(zip(*rows, strict=True)), [*NODE_KEYS, "ends_sha256"]
        )
