"""Tests for corpus reading, the CLI, and the query plans of operators that use only built-in Spark functions."""

from __future__ import annotations

import re
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import documents, stored
from tests.support import append_parquet_files, rows_of
from weighbridge.llm import __main__ as command_line
from weighbridge.llm.corpus import deduplicate_by_id, read_corpus_table
from weighbridge.llm.queries import QUERIES


def test_replaces_invalid_utf8_bytes(spark, tmp_path):
    # The text deliberately contains invalid UTF-8.
    source_dir = append_parquet_files(
        tmp_path,
        documents=pa.table(
            {"doc_id": [1], "text": pa.array([b"a\xffb"]).view(pa.string())}
        ),
    )
    assert rows_of(read_corpus_table(spark, source_dir, "documents")) == [
        (1, "a\N{REPLACEMENT CHARACTER}b")
    ]


def test_deduplicate_by_id_keeps_lexicographically_last_text(spark):
    docs_df = documents(
        spark,
        [(1, "a"), (1, None), (1, "b"), (2, None), (2, None), (3, "c"), (None, "d")],
    )
    assert rows_of(deduplicate_by_id(docs_df)) == [(1, "b"), (2, None), (3, "c")]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)


@pytest.mark.parametrize(
    ("command", "table", "key"),
    [
        ("benchmark_contamination", "documents", "doc_id"),
        ("chat_transcripts", "conversations", "conv_id"),
        ("url_verdicts", "pages", "page_id"),
    ],
)
def test_processes_all_rows_without_python_udfs_or_cross_joins(
    spark, sample, target, command, table, key
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    with (
        patch.object(DataFrameWriter, "parquet", spy_parquet),
        patch.object(command_line, "build_session", lambda: spark),
    ):
        command_line.main([command, "--sources", sample, "--output", target])
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin", "".join(plans)
    )
    assert [row_id for [row_id] in rows_of(spark.read.parquet(target), key)] == sorted(
        stored(sample, table, key, key)
    )
