"""Tests for Jaccard clustering with the grouped prefix join, checked against brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    reference_connected_components,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same, rows_of, run_sql
from weighbridge.catalog import load_reference_sql
from weighbridge.llm import jaccard, shingles
from weighbridge.llm.jaccard import drop_near_duplicates, jaccard_clusters
from weighbridge.llm.queries import similar_documents


def brute_force(texts, n_words, percent):
    ngrams = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - n_words + 1, 1) if words else 0)
        ngrams[doc_id] = {tuple(words[start : start + n_words]) for start in starts}
    pairs = combinations([doc_id for doc_id in ngrams if ngrams[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(ngrams[a] & ngrams[b]) >= percent * len(ngrams[a] | ngrams[b])
    ]
    return sorted(
        (doc_id, len(ngrams[doc_id]), min_id)
        for doc_id, min_id in reference_connected_components(ngrams, edges).items()
    )


@pytest.mark.parametrize(("n_words", "percent"), [(3, 90), (5, 80), (1, 70)])
def test_clusters_match_brute_force(spark, random, monkeypatch, n_words, percent):
    monkeypatch.setattr(jaccard, "_GROUPS_PER_SLICE", 16)
    base = random_words(random, 90)
    chain = [random_words(random, 80)]
    suffixes = [random_words(random, 9) for _ in range(4)]
    for _ in range(60):
        chain.append(edited(random, chain[-1], 1))
    corpus = [*chain, *[edited(random, base, random.randint(1, 4)) for _ in range(250)]]
    corpus += [
        random_words(random, random.randint(1, 12), vocabulary=14) for _ in range(150)
    ]
    # A shared rare prefix followed by common suffixes produces groups of non-identical documents.
    for prefix in [
        random_words(random, length) for length in (8, 20, 40, 80, 160, 300)
    ]:
        corpus += [
            prefix + first + second for first, second in combinations(suffixes, 2)
        ]
    texts = dict(
        zip(
            random.sample(range(-999, 999), len(corpus)),
            map(" ".join, corpus),
            strict=True,
        )
    )

    clusters_df = jaccard_clusters(
        documents(spark, texts), n_words, percent / 100, pack_bytes=20_000
    )
    assert rows_of(clusters_df) == brute_force(texts, n_words, percent)


@pytest.mark.parametrize("fan_out", [3, 5])
def test_multi_stage_frequency_aggregation_matches_single_stage(
    spark, random, monkeypatch, fan_out
):
    docs_df = documents(
        spark,
        {
            doc_id: " ".join(random_words(random, 30, vocabulary=40))
            for doc_id in range(200)
        },
    )
    expected = rows_of(
        shingles.build_shingle_profiles(docs_df, 2, Fraction(1, 2), pack_bytes=1_000)
    )
    monkeypatch.setattr(shingles, "MAX_FAN_OUT", fan_out)
    assert (
        rows_of(
            shingles.build_shingle_profiles(
                docs_df, 2, Fraction(1, 2), pack_bytes=1_000
            )
        )
        == expected
    )


def test_texts_requests_and_responses_are_each_shuffled_once(spark, sample):
    profiles_df = shingles.build_shingle_profiles(
        spark.read.parquet(f"{sample}/documents.parquet"), 5, Fraction(4, 5), 10**6
    )
    profiles_df.collect()
    plan = (
        profiles_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (plan.count("- Exchange"), plan.count("- ReusedExchange")) == (3, 1)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(12)]
    texts = {
        1: " ".join(words),
        2: "\n".join(words[:11]).upper(),
        3: " ".join(words[:10]),
    }
    texts |= {4: "É b", 5: "é B", 6: "é b"} | dict(
        enumerate(EDGE_CASE_TEXTS * 2, start=10)
    )
    actual = rows_of(jaccard_clusters(documents(spark, texts), 3, 0.9))
    assert actual[:6] == [
        (1, 10, 1),
        (2, 9, 1),
        (3, 8, 3),
        (4, 1, 4),
        (5, 1, 5),
        (6, 1, 5),
    ]
    assert actual == brute_force(texts, 3, 90)


def test_large_cluster_needs_few_comparisons_per_document(spark, random, monkeypatch):
    original_verified = jaccard._GroupedPrefixJoin._verified
    pair_counts = []

    def spy_verified(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(jaccard._GroupedPrefixJoin, "_verified", spy_verified)
    base = random_words(random, 300)
    texts = {
        doc_id: " ".join(edited(random, base, doc_id % 3)) for doc_id in range(3000)
    }
    assert set(rows_of(jaccard_clusters(documents(spark, texts)), "component_id")) == {
        (0,)
    }
    assert sum(pair_counts) < 4 * len(texts)


def test_documents_sharing_a_paragraph_are_paired_once_not_per_shingle(
    spark, random, monkeypatch
):
    original_group_pairs = jaccard._GroupedPrefixJoin._group_pairs
    pair_counts = []

    def spy_group_pairs(join, left_df, right_df, join_keys):
        pair_counts.append(
            left_df.alias("a").join(right_df.alias("b"), join_keys).count()
        )
        return original_group_pairs(join, left_df, right_df, join_keys)

    monkeypatch.setattr(jaccard._GroupedPrefixJoin, "_group_pairs", spy_group_pairs)
    paragraphs = [" ".join(random_words(random, 200)) for _ in range(12)]
    texts = {doc_id: " ".join(random.sample(paragraphs, 4)) for doc_id in range(200)}
    expected = brute_force(texts, 3, 90)
    assert rows_of(jaccard_clusters(documents(spark, texts), 3, 0.9)) == expected
    assert len({component for *_, component in expected}) < len(texts)
    assert pair_counts[-1] < len(texts) ** 2


def test_keeps_one_document_per_cluster_and_preserves_columns(spark, random):
    long_text = " ".join(random_words(random, 100_000))
    texts = [
        (4, long_text),
        (3, long_text + " end"),
        (5, None),
        (6, None),
        (7, "x"),
        (7, long_text),
        (None, "y"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "pack", "size", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id", "component_id") == [
        (doc_id, "mine") for doc_id in (3, 5, 6, 7)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_clusters(documents(spark, {})).isEmpty()


def test_sample_matches_reference_sql(spark, sample):
    assert_same(
        similar_documents(spark, sample),
        run_sql(sample, load_reference_sql(similar_documents)),
    )
