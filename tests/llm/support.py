"""Helpers for building small test corpora, and shared brute-force reference implementations."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Texts that commonly expose bugs in operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "a\0b a\0c",
    "東京 é\xa0ü 😀 x",
    "x" * 70_000,
    "<|endoftext|> \n\n 'S",
]


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with multiple partitions."""
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
    ]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "text"])).repartition(3)


def labels(spark: SparkSession, labels_by_id: Mapping[int, int | None]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `label`."""
    return spark.createDataFrame(list(labels_by_id.items()), "doc_id bigint, label int")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.selectExpr(
        *[f"'mine' AS `{name}`" for name in (*column_names, "odd.name")], "*"
    )


def stored(
    source_dir: str, table_name: str, key_column: str, value_column: str
) -> dict:
    """Read two columns of a source Parquet table into a dict."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return dict(
        zip(table[key_column].to_pylist(), table[value_column].to_pylist(), strict=True)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_words(rng: Random, count: int, vocabulary: int = 10**6) -> list[str]:
    """Generate `count` synthetic words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edited(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + n_deleted] = random_words(
            rng, n_inserted, vocabulary=30
        )
    return words


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node id to the minimum id in its connected component."""
    components = {node_id: {node_id} for node_id in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node_id: min(component) for node_id, component in components.items()}
