"""Tests that common-line removal stays exact despite cuckoo filter false positives and document deletions."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same, rows_of, run_sql, stopped_at_commit
from weighbridge.catalog import load_reference_sql
from weighbridge.llm.cuckoo import BUCKET_SLOTS, CuckooFilter, FilterLayout
from weighbridge.llm.lines import LineIndex, drop_common_lines, restore_lines
from weighbridge.llm.queries import repeated_lines

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def key_of(line):
    return line.encode().strip(b" \t\n\v\f\r").lower()


def find_common_keys(indexed_texts, threshold):
    doc_counts = Counter(
        key
        for text in indexed_texts.values()
        for key in set(map(key_of, (text or "").split("\n")))
    )
    return {key for key, count in doc_counts.items() if key and count >= threshold}


def brute_force(texts, indexed_texts, threshold):
    common_keys = find_common_keys(indexed_texts, threshold)
    rows = []
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if key_of(line) not in common_keys]
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


def pages(random, doc_ids, n_lines=250):
    def make_line():
        return random.choice(["", " ", "Line {}", "line {}\r", "\tLINE {} "]).format(
            random.randrange(n_lines)
        )

    return {
        doc_id: "\n".join(make_line() for _ in range(random.randrange(20)))
        for doc_id in doc_ids
    }


def count_fingerprints(index):
    return sum(
        bool(slot)
        for [slots] in rows_of(index.store.read("filters"), "slots")
        for slot in slots
    )


def test_nearly_full_filter_stores_and_deletes_every_fingerprint(random):
    cuckoo_filter = CuckooFilter([0] * BUCKET_SLOTS * 64)
    keys = [(random.randrange(64), random.randrange(1, 2**31)) for _ in range(230)]
    keys += keys[:3]
    for key in keys:
        cuckoo_filter.insert(*key)
    assert (sum(map(bool, cuckoo_filter.slots)), cuckoo_filter.overflowed) == (
        len(keys),
        False,
    )
    for key in keys:
        cuckoo_filter.delete(*key)
    assert not any(cuckoo_filter.slots)


def test_incremental_upserts_and_deletes_match_full_recompute(spark, random, target):
    texts = pages(random, range(150))
    layout = FilterLayout(n_buckets=16)
    all_docs_df, indexed_texts = documents(spark, texts), {}
    updated_texts = pages(random, range(20, 50))
    changes = [
        {n: texts[n] for n in range(40)},
        {n: texts[n] for n in range(30, 150)},
        range(100, 170),
        updated_texts,
    ]
    for change in changes:
        index = LineIndex(spark, target, 4, layout)
        if isinstance(change, dict):
            index.insert(documents(spark, change))
            indexed_texts |= change
        else:
            index.delete(documents(spark, dict.fromkeys(change)))
            indexed_texts = {
                doc_id: text
                for doc_id, text in indexed_texts.items()
                if doc_id not in change
            }
        assert rows_of(index.deduplicate(all_docs_df), *RESULT_COLUMNS) == brute_force(
            texts, indexed_texts, 4
        )
        assert count_fingerprints(index) == len(find_common_keys(indexed_texts, 4))
    assert index.layout.n_shards > 1

    index.delete(all_docs_df)
    index.compact()
    assert (
        count_fingerprints(index)
        == index.store.read("counts").count()
        == index.store.read("references").count()
        == 0
    )


@pytest.mark.parametrize(
    ("layout", "max_broadcast_bytes"),
    [
        (FilterLayout(n_buckets=64, fingerprint_bits=2), 10**6),
        (FilterLayout(n_buckets=1), 0),
    ],
    ids=["false claims", "overflowing shards that are not broadcast"],
)
def test_exact_counts_override_filter_false_positives(
    spark, random, layout, max_broadcast_bytes
):
    texts = {
        doc_id: f"Home\n{text}" for doc_id, text in pages(random, range(200)).items()
    }
    index = LineIndex(spark, None, 4, layout)
    index.insert(documents(spark, texts))
    deduplicated_df = index.deduplicate(documents(spark, texts), max_broadcast_bytes)
    assert rows_of(deduplicated_df, *RESULT_COLUMNS) == brute_force(texts, texts, 4)
    assert (
        layout.n_buckets > 1
        or not index.store.read("filters").filter("overflowed").isEmpty()
    )


def test_interrupted_or_repeated_insert_is_idempotent(spark, target):
    first_df = documents(spark, {1: "menu\none", 2: "menu\ntwo"})
    second_df = documents(spark, {3: "menu"})
    index = LineIndex(spark, target, 3)
    with stopped_at_commit(1):
        index.insert(first_df)
    index.insert(first_df)
    assert rows_of(drop_common_lines(first_df, 3, target), "text") == [
        ("menu\none",),
        ("menu\ntwo",),
    ]
    assert rows_of(drop_common_lines(second_df, 3, target), "text") == [("",)]
    with pytest.raises(ValueError, match="limit"):
        LineIndex(spark, target, 5)


@pytest.mark.usefixtures("tiny_batches")
def test_edge_case_rows_round_trip_through_drop_and_restore(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "É\n\xa0word\nWORD\n",
                "é",
                "\n\n",
                "word\nown\n" * 100_000,
            ]
        )
    )
    ignored_rows = [(3, "a text that sorts earlier"), (4, texts[4]), (None, "own")]
    docs_df = documents(spark, [*texts.items(), *ignored_rows])
    result_df = drop_common_lines(
        with_conflicting_columns(docs_df, "n_lines", "dropped_lines", "shard", "step"),
        2,
    )
    assert rows_of(result_df, *RESULT_COLUMNS) == brute_force(texts, texts, 2)
    assert set(rows_of(result_df, "shard", "step", "odd.name")) == {("mine",) * 3}
    assert rows_of(restore_lines(result_df), "doc_id", "text") == list(texts.items())


def test_handles_empty_input_and_empty_index(spark):
    assert drop_common_lines(documents(spark, {})).isEmpty()
    index = LineIndex(spark)
    index.delete(documents(spark, {1: None}))
    assert rows_of(
        index.deduplicate(documents(spark, {1: "a\nb"})), *RESULT_COLUMNS
    ) == [(1, "a\nb", 2, 0)]


def test_sample_matches_reference_sql(spark, sample):
    expected = run_sql(sample, load_reference_sql(repeated_lines))
    assert_same(repeated_lines(spark, sample), expected)
    assert any(expected["n_dropped"].to_pylist())
