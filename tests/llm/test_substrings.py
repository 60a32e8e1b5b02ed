"""Tests for substring deduplication using reference blocks, checked against a brute-force sliding window."""

from __future__ import annotations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same, rows_of, run_sql
from weighbridge.catalog import load_reference_sql
from weighbridge.llm.queries import repeated_passages
from weighbridge.llm.substrings import (
    drop_repeats,
    remove_repeats,
    find_repeated_factors,
)


def brute_force(texts, window):
    seen = set()
    removed = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(passage)
    return removed


@pytest.fixture
def tangled(random):
    """Generate near-duplicates, spliced passages, periodic texts and texts with a two-word vocabulary."""
    base = random_words(random, 90)
    texts = [edited(random, base, random.randint(0, 3)) for _ in range(30)]
    texts += [
        base[random.randrange(60) :][:35] + base[random.randrange(60) :][:25]
        for _ in range(30)
    ]
    texts += [
        random_words(random, period) * repeats
        for period, repeats in [(1, 20), (1, 21), (3, 40), (21, 2)]
    ]
    texts += [random.choices(["a", "b"], [9, 1], k=60) for _ in range(15)]
    doc_ids = random.sample(range(-100, 100), len(texts))
    return {
        doc_id: random.choice([" ", "\n", " \t"]).join(words)
        for doc_id, words in zip(doc_ids, texts, strict=True)
    }


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize(
    ("window", "max_segments_per_anchor"), [(20, 1000), (20, 3), (4, 20)]
)
def test_removed_words_match_brute_force(
    spark, tangled, window, max_segments_per_anchor
):
    deduplicated_df = remove_repeats(
        documents(spark, tangled), window, max_segments_per_anchor
    )
    rows_by_id = {row.doc_id: row for row in deduplicated_df.collect()}
    for doc_id, removed in brute_force(tangled, window).items():
        row, words = rows_by_id[doc_id], split_words(tangled[doc_id])
        assert split_words(row.text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [
            position for span in row.removed_spans for position in range(*span)
        ] == sorted(removed)


def test_factors_reference_identical_earlier_spans(spark, tangled):
    factors = rows_of(find_repeated_factors(documents(spark, tangled)))
    for doc_id, start, length, source_id, source_start in factors:
        assert (source_id, source_start) < (doc_id, start)
        assert (
            split_words(tangled[doc_id])[start:][:length]
            == split_words(tangled[source_id])[source_start:][:length]
        )
    assert (
        min(factor[2] for factor in factors)
        == 20
        < max(factor[2] for factor in factors)
    )


@pytest.mark.parametrize(("period", "most_factors"), [(80, 1.2), (2, 3.2)])
def test_passage_shared_by_all_documents_yields_few_factors_per_document(
    spark, random, period, most_factors
):
    passage = random_words(random, period) * (80 // period)
    texts = {
        doc_id: " ".join(random_words(random, 30) + passage + random_words(random, 30))
        for doc_id in range(1500)
    }
    assert (
        len(texts) - 1
        <= find_repeated_factors(documents(spark, texts)).count()
        < most_factors * len(texts)
    )


def test_drop_repeats_preserves_whitespace_and_columns(spark):
    texts = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na  b c y\tz\n"),
        (3, "p q\na b c\n"),
        (4, "a b\nc"),
        (None, "x y z"),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "row", "spans", "removal", "n_words"
    )
    deduplicated_df = drop_repeats(docs_df, window=3)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert set(rows_of(deduplicated_df, "row", "spans", "removal", "n_words")) == {
        ("mine",) * 4
    }
    expected = [
        (1, "a b c"),
        (2, " x\n\ny\tz\n"),
        (3, "p q\n"),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    assert rows_of(deduplicated_df, "doc_id", "text") == expected


def test_removes_repeat_at_end_of_very_long_text(spark, random):
    words = random_words(random, 400_000)
    deduplicated_df = remove_repeats(
        documents(spark, {1: " ".join(words + words[5:30]), 2: None})
    )
    assert rows_of(deduplicated_df, "doc_id", "n_words", "n_removed") == [
        (1, 400_025, 25),
        (2, 0, 0),
    ]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_input_without_words(spark, texts):
    deduplicated_df = remove_repeats(documents(spark, texts))
    assert rows_of(deduplicated_df, "doc_id", "text", "n_words") == [
        (*row, 0) for row in texts.items()
    ]


def test_sample_matches_reference_sql(spark, sample):
    assert_same(
        repeated_passages(spark, sample),
        run_sql(sample, load_reference_sql(repeated_passages)),
    )
