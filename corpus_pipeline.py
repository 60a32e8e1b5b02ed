"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage takes the previous stage's output and the directory containing the other tables. All stages except the last
preserve their input columns. The first stage drops null and blank texts. From the second stage on, rows with a null id
are dropped, and rows that share an id are treated as one document, as in `deduplicate_by_id`. Every stage processes
texts of any length without truncation and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm import bpe
from weighbridge.llm.corpus import read_corpus_table
from weighbridge.llm.decontamination import drop_contaminated
from weighbridge.llm.jaccard import drop_near_duplicates
from weighbridge.llm.pieces import resolve_tokenizer_path
from weighbridge.llm.quality import filter_by_quality
from weighbridge.llm.queries import TOKENIZER, train_quality_model
from weighbridge.llm.substrings import drop_repeats
from weighbridge.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 20-word span that occurred earlier, drop documents left empty, and recompute `n_chars`."""
    deduplicated_df = drop_repeats(docs)
    if "n_chars" not in deduplicated_df.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(deduplicated_df.schema["n_chars"].dataType)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids` and `n_tokens`, and whether the tokens decode to the original text."""
    encoded_df = bpe.encode_with_round_trip_check(
        docs.select("doc_id", "text"), resolve_tokenizer_path(TOKENIZER)
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "round_trips",
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to Parquet for the next to read.

    With a `target`, a rerun on the same directory resumes after the last completed stage. A run deletes each of its
    own outputs once the next is written, so at most two copies of the corpus are stored at a time.
    """
    store = Store(spark, target)
    completed_stages = (
        store.notes["finished"] if store.notes.get("sources") == str(sf_dir) else []
    )
    docs = (
        store.read("docs")
        if completed_stages
        else read_corpus_table(spark, sf_dir, "documents")
    )
    for stage_name, transform in STAGES[len(completed_stages) :]:
        store.write("docs", transform(spark, docs, sf_dir))
        docs = store.read("docs")
        completed_stages = [*completed_stages, stage_name]
        store.commit(sources=str(sf_dir), finished=completed_stages)
        store.expire(keep_versions=1)
    return docs
