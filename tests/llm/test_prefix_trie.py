"""Tests that the sharded trie matches a brute-force trie for any shard boundaries. All conversations are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support import rows_of
from weighbridge.llm.parentheses import NOT_FOUND, BalancedParentheses
from weighbridge.llm.prefix_trie import build_prefix_trie
from weighbridge.llm.queries import build_prefix_report
from weighbridge.session import session_setting


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )


def build_trie(spark, logs, **options):
    rows = [
        (conv_id, 3 * position, *turn)
        for conv_id, log in logs.items()
        for position, turn in enumerate(log)
    ]
    conversations_df = spark.createDataFrame(
        [[conv_id] for conv_id in logs], "conv_id bigint"
    )
    return build_prefix_trie(turns(spark, rows[::-1]), conversations_df, **options)


def brute_force(logs):
    ids_by_prefix = defaultdict(list)
    children_by_prefix = defaultdict(set)
    for conv_id, log in sorted(logs.items()):
        for depth in range(len(log) + 1):
            ids_by_prefix[log[:depth]].append(conv_id)
            children_by_prefix[log[:depth]].update(
                [log[: depth + 1]] if depth < len(log) else []
            )
    leaf_counts, saved_tokens, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, children = ids_by_prefix[node], children_by_prefix[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in children) or 1
        saved_tokens[node] = sum(saved_tokens[child] for child in children) + (
            len(ids) - 1
        ) * len(split_words(node and node[-1][1]))
        terminal_ids_hash = sha256(
            ",".join(str(conv_id) for conv_id in ids if logs[conv_id] == node).encode()
        ).hexdigest()
        parent = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent,
                len(ids),
                len(children),
                leaf_counts[node],
                saved_tokens[node],
                terminal_ids_hash,
            )
        )
    return sorted(rows)


@pytest.mark.parametrize(
    ("n_nodes", "climb"), [(1, 1), (32, 1), (33, 0), (700, 1), (5000, 2), (5000, 0)]
)
def test_balanced_parentheses_match_stack_based_reference(random, n_nodes, climb):
    depths = [0]
    while len(depths) < n_nodes:
        depths.append(max(0, depths[-1] + 1 - random.choice([0, climb, 2 * climb])))
    tree = BalancedParentheses(np.array(depths))

    opens = set(tree.opens.tolist())
    stack = []
    closes = {}
    enclosing = {}
    for position in range(2 * n_nodes):
        if position in opens:
            enclosing[position] = stack[-1] if stack else None
            stack.append(position)
        else:
            closes[stack.pop()] = position
    actual = tree.find_close(tree.opens)
    assert actual.tolist() == [closes[start] for start in tree.opens]
    assert tree.find_close(actual).tolist() == [
        closes.get(enclosing[start], NOT_FOUND) for start in tree.opens
    ]
    is_leaf = [closes.get(position) == position + 1 for position in range(2 * n_nodes)]
    assert (
        tree.rank_leaf(np.arange(1, 2 * n_nodes + 1)).tolist()
        == np.cumsum(is_leaf).tolist()
    )


@pytest.mark.parametrize(
    ("shard_rows", "band_turns"),
    [(10_000, 1024), (1, 1024), (7, 1024), (5, 3), (10_000, 1)],
)
def test_trie_matches_brute_force_across_shard_and_band_sizes(
    spark, random, shard_rows, band_turns
):
    def make_conversation(length):
        return tuple(
            (random.choice(["user", "bot"]), random.choice(["hi", "yes or no"]))
            for _ in range(length)
        )

    long = make_conversation(40)
    common = make_conversation(3)
    logs = [make_conversation(random.randrange(7)) for _ in range(120)] + [common] * 60
    logs += [
        long,
        long,
        long[:39],
        long[:12],
        long[:9] + make_conversation(20),
        long + make_conversation(2),
    ]
    logs = dict(zip(random.sample(range(-50, 1000), len(logs)), logs, strict=True))
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(shard_rows)
    ):
        trie = build_trie(spark, logs, band_turns=band_turns)
        assert rows_of(build_prefix_report(trie)) == brute_force(logs)
    terminal_id_lists = [ids for [ids] in rows_of(trie.endings, "conv_ids")]
    assert sorted(conv_id for ids in terminal_id_lists for conv_id in ids) == sorted(
        logs
    )
    assert max(map(len, terminal_id_lists)) <= shard_rows


def test_handles_nulls_ties_duplicates_and_edge_case_texts(spark):
    rows = [
        *[(1, 5, "bot", None), (1, None, None, "first of all")],
        *[(2, 0, "", "first of all"), (2, 1, "bot", ""), (2, 1, "bot", "")],
        *[(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "user", "nobody's")],
        *[
            (conv_id, position, "user", text)
            for conv_id in (5, 6)
            for position, text in enumerate(EDGE_CASE_TEXTS)
        ],
    ]
    prefix = (("", "first of all"), ("bot", ""))
    edge_cases = tuple(("user", text or "") for text in EDGE_CASE_TEXTS)
    logs = {
        1: prefix,
        2: (*prefix, ("bot", "")),
        3: (("ab", "c"),),
        4: (("a", "bc"),),
        5: edge_cases,
        6: edge_cases,
    }
    turns_df = with_conflicting_columns(
        turns(spark, rows), "depth", "digest", "position", "n_tokens", "band"
    )
    assert rows_of(build_prefix_report(build_prefix_trie(turns_df))) == brute_force(
        logs
    )


def test_orders_tied_turns_deterministically_and_accepts_custom_token_counts(spark):
    tied_turns = [(0, "user", "a"), (0, "bot", "b"), (0, "user", "c")]
    rows = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in reversed(tied_turns)
    ]
    nodes_df = build_prefix_trie(
        turns(spark, rows), n_tokens=F.length("text") + 9
    ).nodes
    assert rows_of(nodes_df, "depth", "n_convs", "saved_tokens") == [
        (0, 2, 30),
        (1, 2, 30),
        (2, 2, 20),
        (3, 2, 10),
    ]


def test_empty_input_has_no_root_node(spark):
    assert build_prefix_report(build_prefix_trie(turns(spark, []))).isEmpty()
