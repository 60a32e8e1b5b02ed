"""Test that spaced seeds find exactly the same overlaps as a brute-force comparison of all window pairs."""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    stored,
    with_conflicting_columns,
)
from tests.support import rows_of
from weighbridge.llm import decontamination
from weighbridge.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from weighbridge.llm.queries import benchmark_contamination

# Synthetic benchmark question.
QUESTION = "which river runs through the old town and under how many stone bridges does it pass"


def benchmark(spark, items):
    return documents(spark, items).toDF("item_id", "text")


def brute_force(text, items):
    words = re.findall(r"\w+", text.lower())
    matched_ids = set()
    covered_positions = set()
    for item_id, item in items.items():
        item_words = item.split()
        window_size = min(len(item_words), 13)
        for start in range(len(words) - window_size + 1 if window_size >= 8 else 0):
            for offset in range(len(item_words) - window_size + 1):
                if sum(
                    words[start + n] != item_words[offset + n]
                    for n in range(window_size)
                ) <= max(window_size - 11, 0):
                    matched_ids.add(item_id)
                    covered_positions.update(range(start, start + window_size))
    short_matches = [
        item
        for item in items.values()
        if len(item.split()) < 8 and f" {item} " in f" {' '.join(words)} "
    ]
    return (
        bool(matched_ids),
        len(matched_ids),
        len(covered_positions),
        len(short_matches),
    )


@pytest.mark.parametrize(
    ("max_broadcast_seeds", "crowded_above"), [(0, 1), (10**6, 16), (10**6, 0)]
)
def test_overlaps_match_brute_force(
    spark, random, monkeypatch, max_broadcast_seeds, crowded_above
):
    monkeypatch.setattr(decontamination, "_MAX_PASSAGES_PER_SEED", crowded_above)
    items = {
        length: " ".join(random_words(random, length, 40))
        for length in (1, 5, 7, 8, 11, 12, 13, 14, 30)
    }
    items |= {
        100 + n: " ".join(items[30].split()[:n] + random_words(random, 4, 40))
        for n in (7, 8, 9, 10, 11, 20)
    }
    items |= {200: items[5], 201: items[14]}
    texts = {}
    for doc_id in range(300):
        passage = [
            word if random.random() > 0.1 else "other"
            for word in random.choice([*items.values()]).split()
        ]
        prefix, suffix = (
            random_words(random, random.choice([0, 1, 9]), 40) for _ in range(2)
        )
        texts[doc_id] = " ".join(prefix + passage[random.choice([0, 0, 2]) :] + suffix)
    for mismatches in combinations(range(13), 2):
        texts[len(texts)] = " ".join(
            "other" if n in mismatches else word
            for n, word in enumerate(items[13].split())
        )

    report_df = contamination_report(
        documents(spark, texts),
        benchmark(spark, items),
        OverlapRule(),
        max_broadcast_seeds,
    )
    assert rows_of(report_df) == [
        (doc_id, *brute_force(text, items)) for doc_id, text in texts.items()
    ]


def test_handles_casing_punctuation_and_edge_case_rows(spark):
    chinese_text = "这是一个为测试而编写的没有空格的句子"
    texts = [
        *enumerate(EDGE_CASE_TEXTS, start=10),
        (1, "filler " * 50_000 + QUESTION.upper().replace(" ", ",\n")),
        (2, f"前文{chinese_text}后文"),
        *[(3, QUESTION)] * 2,
        (None, QUESTION),
    ]
    benchmark_df = benchmark(
        spark,
        [
            (None, chinese_text),
            (5, QUESTION),
            (5, QUESTION),
            (6, QUESTION),
            *enumerate(EDGE_CASE_TEXTS),
        ],
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts), "words", "seed", "item_id", "count", "row"
    )

    report_rows = rows_of(
        contamination_report(
            docs_df, with_conflicting_columns(benchmark_df, "doc_id", "position")
        )
    )
    assert report_rows[:3] == [
        (1, True, 2, 16, 0),
        (2, True, 1, len(chinese_text), 0),
        (3, True, 2, 16, 0),
    ]
    assert report_rows[3:] == [
        (doc_id, False, 0, 0, doc_id >= 13)
        for doc_id, _ in enumerate(EDGE_CASE_TEXTS, start=10)
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert rows_of(clean_df, "doc_id", "text") == list(
        enumerate(EDGE_CASE_TEXTS, start=10)
    )


def test_overlaps_include_word_offsets(spark):
    text = f"see also {QUESTION.replace('old', 'new').replace('pass', 'go')}"
    overlaps_df = find_overlaps(
        documents(spark, {1: text}), benchmark(spark, {7: QUESTION, 8: QUESTION})
    )
    assert rows_of(overlaps_df) == [
        (1, item_id, start, start + 13) for item_id in (7, 8) for start in (2, 3, 4, 5)
    ]


def test_drops_short_item_matches_only_when_enabled(spark):
    docs_df = documents(spark, {1: "Which river is the longest?", 2: "which river"})
    items = {1: "which river is"}
    assert drop_contaminated(docs_df, benchmark(spark, items)).count() == 2
    assert rows_of(
        drop_contaminated(docs_df, benchmark(spark, items), short_items=True), "doc_id"
    ) == [(2,)]


def test_comparison_count_stays_bounded_when_items_share_a_prefix(
    spark, random, monkeypatch
):
    def generate_question():
        return " ".join(
            ["which of the following is the best way to", *random_words(random, 8)]
        )

    original_comparisons = decontamination._BenchmarkIndex._comparisons
    comparison_counts = []

    def record_comparisons(benchmark_index, hits_df):
        comparison_counts.append(
            (pairs_df := original_comparisons(benchmark_index, hits_df)).count()
        )
        return pairs_df

    monkeypatch.setattr(
        decontamination._BenchmarkIndex, "_comparisons", record_comparisons
    )
    items = {item_id: generate_question() for item_id in range(800)}
    texts = {doc_id: generate_question() for doc_id in range(1000)} | {
        1000: items[5].replace("best", "worst")
    }
    report_df = contamination_report(documents(spark, texts), benchmark(spark, items))
    assert rows_of(report_df.filter("contaminated")) == [(1000, True, 1, 17, 0)]
    assert sum(comparison_counts) < len(texts)


def test_handles_empty_tables(spark):
    assert rows_of(
        contamination_report(documents(spark, {1: QUESTION}), benchmark(spark, {}))
    ) == [(1, False, 0, 0, 0)]
    assert (
        rows_of(
            contamination_report(documents(spark, {}), benchmark(spark, {1: QUESTION}))
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))


def test_flags_exactly_the_sample_documents_with_injected_items(spark, sample):
    def normalize_and_pad(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        normalize_and_pad(item)
        for item in stored(sample, "benchmark", "item_id", "text").values()
    ]
    texts = {
        doc_id: normalize_and_pad(text)
        for doc_id, text in stored(sample, "documents", "doc_id", "text").items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(rows_of(benchmark_contamination(spark, sample), "doc_id", "contaminated"))
        == expected
    )
