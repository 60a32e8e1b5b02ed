"""Tests that BM25 search matches exhaustive scoring and terminates early when it is safe to do so."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same, rows_of, run_sql
from weighbridge.catalog import load_reference_sql
from weighbridge.llm import search
from weighbridge.llm.best_position import ImpactLists
from weighbridge.llm.queries import benchmark_search
from weighbridge.llm.search import Bm25, LexicalIndex
from weighbridge.session import session_setting


def make_queries(spark, texts):
    return documents(spark, texts).toDF("item_id", "text")


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(texts, queries, k, k1_tenths=8, b_percent=90):
    counts = {
        doc_id: terms for doc_id, text in texts.items() if (terms := count_terms(text))
    }
    doc_freq = Counter(term for terms in counts.values() for term in terms)
    n_terms = sum(terms.total() for terms in counts.values())

    def score(terms, query_terms):
        norm = 100 - b_percent + b_percent * terms.total() * len(counts) // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(counts) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        matched = query_terms.keys() & terms.keys()
        return sum(
            idf[term] * (10**9 * terms[term] // (1000 * terms[term] + k1_tenths * norm))
            for term in matched
        )

    rows = []
    for item_id, query in sorted(queries.items()):
        ranked = sorted(
            (-score(terms, count_terms(query)), doc_id)
            for doc_id, terms in counts.items()
        )[:k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, start=1)
            if neg_score
        ]
    return rows


def make_impact_lists(impacts):
    """Build one posting list per row of an impact matrix; a negative impact marks a document absent from that list."""
    return ImpactLists(
        (impacts >= 0).sum(axis=1), np.nonzero(impacts >= 0)[1], impacts[impacts >= 0]
    )


@pytest.mark.parametrize("growth", [1, 1.5])
def test_top_k_matches_exhaustive_scoring_with_many_ties(growth):
    rng = np.random.default_rng(5)
    for _ in range(150):
        impacts = rng.integers(-rng.integers(1, 6), 4, (6, rng.integers(1, 60)))
        impact_lists = make_impact_lists(impacts)
        for k in (1, 3, 100):
            query_terms = rng.permutation(6)[: rng.integers(7)]
            scores = impacts[query_terms].clip(0).sum(axis=0)
            top_k = impact_lists.top(query_terms, k, growth)
            expected = sorted(
                (-score, doc_id) for doc_id, score in enumerate(scores) if score
            )[:k]
            assert list(zip(-top_k.scores, top_k.documents, strict=True)) == expected
            pruned = impact_lists.top(
                query_terms, k, growth, min_score := rng.integers(1, 12)
            )
            assert (
                pruned.documents.tolist()
                == top_k.documents[top_k.scores >= min_score].tolist()
            )
            assert pruned.n_scored <= top_k.n_scored


def test_best_position_bound_terminates_earlier_than_last_read_position():
    # Each of the top three documents ranks first in one list, so scoring them covers the first three positions of all lists.
    impacts = np.array(
        [[90, 80, 10, 9, 1, 1, 1], [10, 90, 80, 1, 9, 1, 1], [80, 10, 90, 1, 1, 9, 1]]
    )
    top_k = make_impact_lists(impacts).top(np.arange(3), k=1, growth=1)
    assert (top_k.documents.tolist(), top_k.scores.tolist(), top_k.n_scored) == (
        [0],
        [180],
        3,
    )


def test_finds_unseen_document_tied_with_threshold():
    impacts = np.array([[5, 5, 9, 1], [5, 5, 1, 9], [-1, 0, -1, -1]])
    assert make_impact_lists(impacts).top(
        np.arange(3), k=1, growth=1
    ).documents.tolist() == [0]


@pytest.mark.usefixtures("tiny_batches")
def test_ranks_match_brute_force_across_shards_and_blocks(spark, random, target):
    def make_text(n_words):
        return " ".join(
            f"{random.choice('wW')}{int(random.paretovariate(0.6))},"
            for _ in range(n_words)
        )

    texts = {
        doc_id: f"the {make_text(random.randrange(40))}"
        for doc_id in random.sample(range(-99, 9999), 300)
    }
    texts |= dict.fromkeys(range(10_000, 10_100), "the much copied w1")
    queries = {item_id: make_text(random.randrange(1, 12)) for item_id in range(30)} | {
        30: "the",
        31: "copied",
        32: "absent",
    }
    LexicalIndex.build(documents(spark, texts), target, shard_postings=300)

    index = LexicalIndex(spark, target)
    assert index.store.read("lists").select("shard").distinct().count() > 5
    assert rows_of(
        index.search(make_queries(spark, queries), block_terms=30)
    ) == brute_force(texts, queries, 10)
    assert rows_of(
        index.search(make_queries(spark, queries), 2, Bm25(12, 75))
    ) == brute_force(texts, queries, 2, 12, 75)


@pytest.mark.usefixtures("tiny_batches")
def test_later_shard_batches_prune_candidates_below_top_k_threshold(
    spark, random, monkeypatch
):
    original_ranked = search._ranked
    candidate_counts = []

    def spy_ranked(candidates_df, k):
        candidate_counts.append(candidates_df.count())
        return original_ranked(candidates_df, k)

    monkeypatch.setattr(search, "_ranked", spy_ranked)
    monkeypatch.setattr(search, "WAVE_GROWTH", 4)
    # Use random ID order so that a document in a later shard batch wins a tie-break against one in an earlier batch.
    doc_ids = random.sample(range(2**62, 2**62 + 10**7), 1200)
    queries = {1: "a b c", 2: "c d", 3: "tied"}
    texts = {
        doc_id: " ".join(random.choices("abcdefgh", k=random.randrange(20, 200)))
        for doc_id in doc_ids
    }
    texts |= dict.fromkeys(doc_ids[::50], "tied")
    index = LexicalIndex.build(documents(spark, texts), shard_postings=1)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert rows_of(index.search(make_queries(spark, queries), k=3)) == brute_force(
            texts, queries, 3
        )
    n_shards = index.store.read("lists").select("shard").distinct().count()
    assert len(candidate_counts) > 3
    # Without score thresholds, each shard would emit three rows for each of the first two queries.
    assert sum(candidate_counts) < 3 * n_shards


def test_edge_case_rows_match_brute_force(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "É_é-WORD\x7fa", "?!", "word " * 200_000])
    )
    queries = dict(enumerate([*EDGE_CASE_TEXTS, "word word WORD", "é"]))
    docs_df = documents(
        spark,
        [
            *texts.items(),
            (3, "a text that sorts earlier"),
            (4, texts[4]),
            (None, "word"),
        ],
    )
    queries_df = make_queries(spark, [*queries.items(), (3, "word"), (None, "word")])
    index = LexicalIndex.build(
        with_conflicting_columns(docs_df, "term", "score", "item_id")
    )
    result_df = index.search(
        with_conflicting_columns(queries_df, "term", "rank", "doc_id")
    )
    assert rows_of(result_df) == brute_force(texts, queries, 10)


@pytest.mark.parametrize(
    ("texts", "items"), [({}, {1: "word"}), ({1: "word"}, {}), ({1: None}, {1: None})]
)
def test_returns_no_results_when_documents_or_queries_have_no_terms(
    spark, texts, items
):
    assert (
        LexicalIndex.build(documents(spark, texts))
        .search(make_queries(spark, items))
        .isEmpty()
    )


def test_sample_matches_reference_sql(spark, sample):
    assert_same(
        benchmark_search(spark, sample),
        run_sql(sample, load_reference_sql(benchmark_search)),
    )
