"""Convert chat logs into training texts, dropping snapshots that are prefixes of longer conversations.

A chat service that logs every request stores each conversation many times, one exchange longer each time. A rolling
hash identifies every prefix of every conversation, an anti-join keeps the conversations that are not a prefix of a
longer one, and only those are rendered.

A conversation is defined by the sequence of its turns' roles and texts. Turns are ordered by `turn`, nulls last. Ties
are broken by role (system, user, assistant, others), then by a digest of the turn. Duplicate rows count once, a null
text is treated as empty and a null role as `unknown`. Rows with a null `conv_id` are dropped, and empty input gives
empty output. Texts are never truncated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions.labels import rank_by_list
from weighbridge.operators.ranking import with_running_totals
from weighbridge.sources.scratch import stage, workspace

TURNS_PER_PART = 2_000

_ROLES = ("system", "user", "assistant")
_TURN_ORDER = ("turn", "role_rank", "digest")
_MAX_TURN = 2**63 - 1
# A prefix is identified by two independent 64-bit hashes.
_HASH_COLUMNS = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: `before_role`, role, `after_role`, text, `after_text`. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


CHATML = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, keeping the lowest `conv_id` among duplicates.

    Returns one row per conversation and `part`, with `n_parts`, `n_turns`, `n_copies`, `text` and `trained_spans`: the
    character ranges [`start`, `end`) covering the trained role's text and end-of-turn marker. Nearly all conversations
    have only part 0. Longer ones are split into parts of at most `turns_per_part` turns, so that no task has to hold
    a whole one. Splits fall between exchanges unless an exchange spans half a part or more.
    """
    turns = _normalise_turns(turns)
    keys = ["conv_id", *_TURN_ORDER]
    with workspace(turns.sparkSession) as stage_temp:
        numbered = with_running_totals(
            turns.select(*keys).distinct(), ["conv_id"], _TURN_ORDER, position=F.lit(1)
        )
        prefixes = stage_temp(_with_prefix_hashes(numbered), "prefixes")
        maximal = stage_temp(_find_maximal_conversations(prefixes), "maximal")
        to_split = prefixes.join(
            maximal.filter(F.col("position") > turns_per_part), "conv_id", "semi"
        )
        later_parts = stage(
            _with_parts(to_split, turns_per_part)
            .filter("part > 0")
            .select(*keys, "part"),
            "later-parts",
        )
        n_parts = later_parts.groupBy("conv_id").agg(
            (F.max("part") + 1).alias("n_parts")
        )
        deduplicated = stage(
            maximal.select("conv_id", "n_copies")
            .join(n_parts, "conv_id", "left")
            .fillna(1),
            "kept",
        )

    return (
        turns.join(deduplicated, "conv_id")
        .join(later_parts, keys, "left")
        .fillna(0, "part")
        .groupBy("conv_id", "part", "n_parts", "n_copies")
        .agg(
            F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "role", "text"))).alias(
                "turns"
            )
        )
        .withColumn("n_turns", F.size("turns"))
        .select(
            "conv_id",
            "part",
            "n_parts",
            "n_turns",
            "n_copies",
            *_render_turns(F.col("turns"), template),
        )
    )


def _with_parts(numbered: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a `part`, starting a new part in each block of half `turns_per_part` turns.

    A part starts at the block's first user turn that follows an assistant turn, or at the start of the block if there
    is none. An incomplete final block with no such turn is merged into the previous part.
    """
    block_size = max(turns_per_part // 2, 1)
    rank = F.col("role_rank")
    block_window = Window.partitionBy("conv_id", "stretch")
    user, assistant = (_ROLES.index(role) + 1 for role in ("user", "assistant"))
    starts_exchange = (rank == user) & (
        F.lag(rank).over(block_window.orderBy("position")) == assistant
    )
    split_position = F.min(F.when(F.col("begins"), F.col("position"))).over(
        block_window
    )
    in_new_part = F.coalesce(
        F.col("position") >= split_position,
        F.count("*").over(block_window) == block_size,
    )
    return (
        numbered.withColumn(
            "stretch", ((F.col("position") - 1) / block_size).cast("int")
        )
        .withColumn("begins", starts_exchange)
        .withColumn(
            "part", F.greatest(F.col("stretch") - (~in_new_part).cast("int"), F.lit(0))
        )
    )


def _normalise_turns(turns: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    return turns.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        F.coalesce("turn", F.lit(_MAX_TURN)).alias("turn"),
        rank_by_list(role, _ROLES).alias("role_rank"),
        F.struct(
            *[F.xxhash64(F.lit(name), role, text).alias(name) for name in _HASH_COLUMNS]
        ).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _with_prefix_hashes(numbered: DataFrame) -> DataFrame:
    """Add rolling prefix hashes, computed as running sums of the hash of each turn and its position."""
    return with_running_totals(
        numbered,
        ["conv_id"],
        ["position"],
        **{name: _turn_hash(name) for name in _HASH_COLUMNS},
    )


def _turn_hash(name: str) -> Column:
    return F.xxhash64(F.col("digest")[name], "position").cast("decimal(20, 0)")


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return `conv_id`, last `position` and `n_copies` for distinct conversations that no longer one extends."""
    keys = ["position", *_HASH_COLUMNS]
    full_hashes = (
        prefixes.groupBy("conv_id")
        .agg(F.max(F.struct(*keys)).alias("whole"))
        .select("conv_id", "whole.*")
    )
    deduplicated = full_hashes.groupBy(*keys).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.select(
        F.col("position") - 1,
        *[F.col(name) - _turn_hash(name) for name in _HASH_COLUMNS],
    )
    return deduplicated.join(proper_prefixes.toDF(*keys).distinct(), keys, "anti")


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.after_role)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(render_header(turn))
        end = start + F.length(render_body(turn))
        extended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return [
        F.array_join(
            F.transform(
                turns, lambda turn: F.concat(render_header(turn), render_body(turn))
            ),
            "",
        ).alias("text"),
        F.aggregate(turns, initial, accumulate_spans)["spans"].alias("trained_spans"),
    ]
