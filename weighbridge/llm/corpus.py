"""Read the corpus tables, deduplicate rows by id, and sample training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.sources.scratch import stage
from weighbridge.sources.tables import locate

TABLE_SCHEMAS = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all columns of `folder/TABLE.parquet`, casting the known ones to their declared types.

    The operators expect UTF-8 text, so invalid bytes become the replacement character.
    """
    df = spark.read.parquet(locate(folder, table))
    dtypes = {
        name: dtype
        for name, dtype in TABLE_SCHEMAS[table].items()
        if name in df.columns
    }
    typed = df.withColumns(
        {name: df[name].cast(dtype) for name, dtype in dtypes.items()}
    )
    return typed.withColumns(
        {
            name: F.make_valid_utf8(name)
            for name, dtype in dtypes.items()
            if dtype == "string"
        }
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate the rest by id, keeping the row whose content sorts last.

    Only the ids are shuffled to detect duplicates. Full rows are shuffled only if duplicates exist.
    """
    df = df.filter(F.isnotnull(key))
    duplicate_ids = stage(
        df.groupBy(key).count().filter("count > 1").select(key), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return df
    last_row = F.max_by(F.struct("*"), F.struct(content_column)).alias("row")
    deduplicated = (
        df.join(duplicate_ids, key, "semi").groupBy(key).agg(last_row).select("row.*")
    )
    return (
        df.join(duplicate_ids, key, "anti")
        .unionByName(deduplicated)
        .select(*[f"`{name}`" for name in df.columns])
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a decimal string, modulo `n_folds`, is `fold`. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` labelled documents by id hash, returning `doc_id`, `label` and `text`.

    `labels` has `doc_id` and `label`. Values other than 0 and 1 are ignored, and a document with both counts as 1.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
