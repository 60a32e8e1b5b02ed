"""Queries that run each operator over its full table in a corpus directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.llm import bpe
from weighbridge.llm.chat import format_conversations
from weighbridge.llm.corpus import in_fold, read_corpus_table
from weighbridge.llm.crf import LinearChainCRF
from weighbridge.llm.decontamination import contamination_report
from weighbridge.llm.embeddings import embedding_clusters
from weighbridge.llm.jaccard import jaccard_clusters
from weighbridge.llm.lines import drop_common_lines
from weighbridge.llm.pieces import resolve_tokenizer_path
from weighbridge.llm.prefix_trie import (
    PrefixTrie,
    build_prefix_trie,
    with_ending_digests,
)
from weighbridge.llm.quality import fit_quality, score_quality
from weighbridge.llm.search import LexicalIndex
from weighbridge.llm.substrings import remove_repeats
from weighbridge.llm.token_counts import count_tokens
from weighbridge.llm.toxicity import fit_toxicity, score_toxicity
from weighbridge.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, sources: str) -> DataFrame:
    """Find documents that contain a benchmark passage, allowing for a few substituted words."""
    return contamination_report(
        _read_texts(spark, sources), read_corpus_table(spark, sources, "benchmark")
    )


def chat_transcripts(spark: SparkSession, sources: str) -> DataFrame:
    """Format logged conversations as ChatML, dropping duplicates and those contained in a longer conversation."""
    return format_conversations(read_corpus_table(spark, sources, "conversations"))


def token_counts(
    spark: SparkSession,
    sources: str,
    tokenizer: str = TOKENIZER,
    cache: str | None = None,
) -> DataFrame:
    """Count the tokens in each document and flag documents over the 512-token limit."""
    counts = count_tokens(
        _read_texts(spark, sources), resolve_tokenizer_path(tokenizer), cache
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, sources: str) -> DataFrame:
    """Summarize each document after removing every 20-word sequence that occurs earlier in the corpus.

    `kept_sha256` is the digest of the remaining words, joined by single spaces.
    """
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeats(_read_texts(spark, sources))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, sources: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return jaccard_clusters(_read_texts(spark, sources), shingle_words=3, threshold=0.9)


def url_verdicts(spark: SparkSession, sources: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its similarity to rule-matched URLs."""
    pages = read_corpus_table(spark, sources, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def token_round_trip(
    spark: SparkSession, sources: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """BPE-encode and decode each document, returning digests of the comma-joined token ids and the decoded text."""
    tokenizer_path = resolve_tokenizer_path(tokenizer)
    decoded = bpe.decode(
        bpe.encode(_read_texts(spark, sources), tokenizer_path).drop("text"),
        tokenizer_path,
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_embeddings(spark: SparkSession, sources: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95 and pick one representative per cluster."""
    return embedding_clusters(
        read_corpus_table(spark, sources, "embeddings"), threshold=0.95
    )


def toxicity_scores(spark: SparkSession, sources: str) -> DataFrame:
    """Score document toxicity. A quarter of the ids are `held_out` of training; `predicted` flags scores >= 0.3."""
    documents = _read_texts(spark, sources)
    held_out = in_fold(4, 2)
    model = fit_toxicity(
        documents, _read_labels(spark, sources, "toxic").filter(~held_out)
    )
    return _select_predictions(score_toxicity(documents, model), held_out, 0.3)


def quality_scores(spark: SparkSession, sources: str) -> DataFrame:
    """Score each document by its fraction of high-quality content.

    A third of the ids are `held_out` of training; `predicted` flags scores >= 0.5.
    """
    return _select_predictions(
        score_quality(_read_texts(spark, sources), train_quality_model(spark, sources)),
        in_fold(3, 1),
        0.5,
    )


def repeated_lines(
    spark: SparkSession, sources: str, index: str | None = None
) -> DataFrame:
    """Summarize each document after dropping lines that appear in ten or more documents.

    If `index` is given, the documents are added to it, and the counts include documents from earlier runs.
    """
    cleaned = drop_common_lines(
        _read_texts(spark, sources), min_documents=10, root=index
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def conversation_prefixes(spark: SparkSession, sources: str) -> DataFrame:
    """Report shared conversation prefixes and the number of words saved by computing each prefix only once."""
    return build_prefix_report(
        build_prefix_trie(read_corpus_table(spark, sources, "conversations"))
    )


def benchmark_search(spark: SparkSession, sources: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return LexicalIndex.build(_read_texts(spark, sources)).search(
        read_corpus_table(spark, sources, "benchmark"), k=10
    )


QUERIES = (
    benchmark_contamination,
    chat_transcripts,
    token_counts,
    repeated_passages,
    similar_documents,
    url_verdicts,
    token_round_trip,
    similar_embeddings,
    toxicity_scores,
    quality_scores,
    repeated_lines,
    conversation_prefixes,
    benchmark_search,
)


def build_prefix_report(trie: PrefixTrie) -> DataFrame:
    """Return one row per trie node, with its counts and a digest of the ids of the conversations that end there."""
    count_columns = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return with_ending_digests(trie).select(
        "conv_id", "depth", "parent_conv_id", *count_columns, "ends_sha256"
    )


def train_quality_model(spark: SparkSession, sources: str) -> LinearChainCRF:
    """Train the quality classifier on the corpus's labelled documents, excluding the held-out fold."""
    return fit_quality(
        _read_texts(spark, sources),
        _read_labels(spark, sources, "quality").filter(~in_fold(3, 1)),
    )


def _read_texts(spark: SparkSession, sources: str) -> DataFrame:
    return read_corpus_table(spark, sources, "documents").select("doc_id", "text")


def _read_labels(spark: SparkSession, sources: str, label_column: str) -> DataFrame:
    return read_corpus_table(spark, sources, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
