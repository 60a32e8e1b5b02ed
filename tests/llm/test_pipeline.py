"""Tests that each corpus pipeline stage removes the content it targets and leaves the rest unchanged."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    stored,
    with_conflicting_columns,
)
from tests.support import append_parquet_files, rows_of, stopped_at_commit
from weighbridge.llm.pieces import resolve_tokenizer_path
from weighbridge.llm.queries import TOKENIZER
from weighbridge.sources.scratch import stage


def test_each_stage_drops_only_its_target_documents(spark, sample, random):
    quality = stored(sample, "labels", "doc_id", "quality")
    texts = stored(sample, "documents", "doc_id", "text")
    vocabulary = [
        word
        for n, label in quality.items()
        if label
        for word in texts[n].lower().split()
        if word.isalpha()
    ]

    def make_text(n_sentences):
        return " ".join(
            " ".join(random.choices(vocabulary, k=12)).capitalize() + "."
            for _ in range(n_sentences)
        )

    # Synthetic documents generated from the sample's vocabulary.
    original = make_text(30)
    passage = make_text(6)
    unique_text = make_text(10)
    test_texts = {
        1: f"{original}\n{passage}",
        2: make_text(20),
        3: make_text(9).upper().replace(" ", "!! "),
        4: None,
        5: f"{original}\n{passage}",
        6: f"{make_text(1)} {original}\n{passage}",
        7: f"{unique_text}\n{passage}",
        8: passage,
        9: f"{make_text(8)} {stored(sample, 'benchmark', 'item_id', 'text')[0]} {make_text(8)}",
    }
    rows = [
        (doc_id, text, "en", text and len(text))
        for doc_id, text in [*test_texts.items(), (2, test_texts[2])]
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, n_chars bigint"
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "label", "component_id", "n_removed", "token_ids"
    )

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    input_dtypes, remaining_ids = docs_df.dtypes, {}
    for name, transform in filter_stages:
        docs_df = stage(transform(spark, docs_df, sample), name)
        assert docs_df.dtypes == input_dtypes
        remaining_ids[name] = [doc_id for [doc_id] in rows_of(docs_df, "doc_id")]
    assert remaining_ids == {
        "quality": [1, 2, 2, 5, 6, 7, 8, 9],
        "near_duplicates": [1, 2, 7, 8, 9],
        "repeated_passages": [1, 2, 7, 9],
        "decontamination": [1, 2, 7],
    }

    expected = {1: test_texts[1], 2: test_texts[2], 7: unique_text}
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    assert rows_of(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    encoded = rows_of(
        encode(spark, docs_df, sample), "doc_id", "token_ids", "round_trips"
    )
    assert encoded == [
        (doc_id, tokenizer.encode(text).ids, True) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows_in_isolation(spark, sample, random, name):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, " ".join(random_words(random, 60_000))]))
    df = documents(
        spark, [*texts.items(), (3, "a text that sorts earlier"), (None, "nobody's")]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(df, "words", "n_tokens"), sample
    )
    if name == "bpe":
        assert rows_of(result_df, "round_trips") == [(True,)] * (len(texts) + 2)
    elif name == "quality":
        assert set(rows_of(result_df, "doc_id", "text")) <= set(rows_of(df)) - set(
            list(texts.items())[:3]
        )
    else:
        assert rows_of(result_df, "doc_id", "text") == list(texts.items())


def test_interrupted_run_resumes_after_last_committed_stage(
    spark, sample, target, monkeypatch
):
    def make_filter_stage(stage_index):
        def transform(spark, docs_df, sf_dir):
            executed_stages.append(stage_index)
            return docs_df.filter(f"doc_id != {stage_index}")

        return str(stage_index), transform

    executed_stages = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_filter_stage, range(5)))
    )
    with stopped_at_commit(2, after=True):
        corpus_pipeline.run(spark, sample, target)
    interrupted_run_paths = set(Path(target).glob("docs/write=*"))
    assert rows_of(corpus_pipeline.run(spark, sample, target), "doc_id")[0] == (5,)
    assert executed_stages == [0, 1, 2, 3, 4]
    assert len(set(Path(target).glob("docs/write=*")) - interrupted_run_paths) == 1


def test_pipeline_handles_empty_tables(spark, sample, tmp_path):
    schemas = {
        name: pq.read_schema(f"{sample}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    source_dir = append_parquet_files(
        tmp_path,
        **{name: pa.Table.from_pylist([], schema) for name, schema in schemas.items()},
    )
    assert corpus_pipeline.run(spark, source_dir).isEmpty()
