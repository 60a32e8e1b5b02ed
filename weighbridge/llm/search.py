"""Exact top-k BM25 search using the Best Position Algorithm.

The index is sharded by document. Each shard is built in the task that reads its texts, so no text is shuffled and
posting lists stay short even for the most frequent terms. A search computes corpus-wide weights for the query terms,
retrieves the top documents from each shard for each block of queries, and merges the results.

All shards are searched, in waves of increasing size. A query's current kth score is the minimum score for the next
wave, where each shard search terminates early once it cannot reach that score. The number of rows to merge therefore
grows with the number of waves rather than the number of shards.

Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A null text has no terms.
Documents without terms are neither counted nor returned. A query without terms, or an empty table on either side,
produces no rows. Rows are deduplicated with `deduplicate_by_id`. Texts are never truncated, and a task needs roughly
twenty times a text's size in memory to index it. Other columns are ignored.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weighbridge.llm.arrays import (
    list_lengths,
    to_list_array,
    lengths_to_segment_ids,
    iter_segments,
)
from weighbridge.llm.batches import Batches, map_batches
from weighbridge.llm.best_position import ImpactLists
from weighbridge.llm.corpus import deduplicate_by_id
from weighbridge.llm.words import Words, byte_class
from weighbridge.operators.joins import KeySalter
from weighbridge.sources.scratch import stage, workspace
from weighbridge.sources.store import Store
from weighbridge.sources.tables import empty_table

# A task holds one shard's postings in memory at a time and searches it for about BLOCK_TERMS query terms at once.
SHARD_POSTINGS = 2_000_000
BLOCK_TERMS = 50_000
# Each wave multiplies the cumulative number of searched shards by roughly this factor.
WAVE_GROWTH = 8

_IS_TERM_BYTE = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)

# A shard is identified by its minimum document id. It has one row per term, with shard-local document indices
# (`numbers`) and term frequencies (`counts`). One metadata row with a null term maps those indices to `doc_ids` and
# stores the document lengths in `counts`.
_POSTING_LISTS_SCHEMA = "shard bigint, term binary, numbers array<int>, doc_ids array<bigint>, counts array<int>"
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so ranks do not depend on summation order. k1 is in tenths and b in percent.

    A term that occurs in `df` of N documents has the IDF weight `floor(1000 ln((2N + 2) / (2 df + 1)))`.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def impacts(
        self, weights: np.ndarray, frequencies: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Compute each posting's score contribution from its term weight, term frequency and length norm."""
        return weights * (
            10**9 * frequencies // (1000 * frequencies + self.k1_tenths * norms)
        )

    def norms(
        self, doc_lengths: list[int], n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Compute length normalization in percent. Uses Python integers because the products can overflow 64 bits."""
        return np.array(
            [
                100 - self.b_percent + self.b_percent * n * n_documents // n_terms
                for n in doc_lengths
            ],
            np.int64,
        )


DEFAULT_SCORING = Bm25()


class LexicalIndex:
    """An inverted index stored under `root` by `build`: sharded posting `lists` and a `lexicon` of all terms."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = Store(spark, root)

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        root: str | None = None,
        shard_postings: int = SHARD_POSTINGS,
    ) -> LexicalIndex:
        """Index all document terms, overwriting any index at `root`. Uses scratch space if `root` is not given."""
        texts = deduplicate_by_id(
            documents.select(F.col("doc_id").cast("bigint"), "text")
        )
        store = Store(documents.sparkSession, root)
        store.write(
            "lists",
            map_batches(
                texts,
                lambda batches: _build_shards(batches, shard_postings),
                _POSTING_LISTS_SCHEMA,
            ),
        )
        posting_lists = store.read("lists").filter(F.isnotnull("term"))
        store.write(
            "lexicon",
            posting_lists.groupBy("term").agg(
                F.sum(F.size("counts")).alias("n_documents")
            ),
        )
        doc_lengths = (
            store.read("lists")
            .filter(F.isnull("term"))
            .select(F.explode("counts").alias("length"))
        )
        n_documents, n_terms = doc_lengths.agg(F.count("*"), F.sum("length")).first()
        store.commit(n_documents=n_documents, n_terms=n_terms or 0)
        return cls(store.spark, store.root)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        scoring: Bm25 = DEFAULT_SCORING,
        block_terms: int = BLOCK_TERMS,
    ) -> DataFrame:
        """Return the top `k` documents with a positive `score` for each query (`item_id`, `text`).

        Repeated query terms count once. `rank` starts at 1, and ties are broken by ascending `doc_id`.
        """
        if k < 1:
            raise ValueError("a search asks for at least one document")
        texts = deduplicate_by_id(
            queries.select(F.col("item_id").cast("bigint"), "text"), key="item_id"
        )
        with workspace(self.store.spark) as materialize:
            terms = materialize(
                map_batches(texts, _extract_query_terms, "item_id bigint, term binary"),
                "query-terms",
            )
            n_blocks = math.ceil(terms.count() / block_terms) or 1
            terms = terms.withColumn(
                "block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
            )
            weights = materialize(
                self._weights(materialize(terms.select("term").distinct(), "terms")),
                "weights",
            )
            salter = KeySalter(
                self.store.read("lexicon").withColumnRenamed("n_documents", "count"),
                ["term"],
            )

            top_hits = _ranked(
                empty_table(self.store.spark, StructType.fromDDL(_HITS_SCHEMA)), k
            )
            for wave_filter in self._waves():
                min_scores = top_hits.filter(F.col("rank") == k).select(
                    "item_id", F.col("score").alias("floor")
                )
                salted_terms = materialize(
                    salter.repeat(
                        _group_queries_by_term(terms, min_scores).join(weights, "term")
                    ),
                    "asked",
                )
                posting_lists = salter.deal(
                    self.store.read("lists").filter(wave_filter).drop("doc_ids"),
                    "shard",
                )
                hits = self._search_shards(
                    posting_lists.join(salted_terms, ["term", "salt"]),
                    wave_filter,
                    n_blocks,
                    k,
                    scoring,
                )
                top_hits = materialize(
                    _ranked(hits.unionByName(top_hits.drop("rank")), k), "best"
                )
            return stage(top_hits, "ranked")

    def _weights(self, terms: DataFrame) -> DataFrame:
        idf = F.floor(
            1000
            * F.ln(
                F.lit(2.0 * self.store.notes["n_documents"] + 2)
                / (2 * F.col("n_documents") + 1)
            )
        )
        return (
            self.store.read("lexicon")
            .join(terms, "term", "semi")
            .select("term", idf.alias("weight"))
        )

    def _waves(self) -> list[Column]:
        """Return range predicates that cover each shard exactly once. Scans skip row groups outside their range."""
        shards = self.store.read("lists").filter(F.isnull("term"))
        shard = F.col("shard")
        n_shards = shards.count()
        divisors = takewhile(
            lambda divisor: divisor < n_shards,
            (WAVE_GROWTH**power for power in count(1)),
        )
        if not (quantiles := [1 / divisor for divisor in divisors]):
            return [F.lit(True)]
        bounds = sorted(
            set(shards.agg(F.percentile_approx(shard, quantiles)).first()[0])
        )
        return [
            shard <= bounds[0],
            *[(shard > low) & (shard <= high) for low, high in pairwise(bounds)],
            shard > bounds[-1],
        ]

    def _search_shards(
        self,
        posting_lists: DataFrame,
        wave_filter: Column,
        n_blocks: int,
        k: int,
        scoring: Bm25,
    ) -> DataFrame:
        corpus_stats = self.store.notes["n_documents"], self.store.notes["n_terms"]
        block_ids = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1))
        ).alias("block")
        shards = self.store.read("lists").filter(wave_filter & F.isnull("term"))
        shards_by_block = shards.select(
            "shard", "doc_ids", "counts", block_ids
        ).groupBy("shard", "block")
        cogrouped = posting_lists.groupBy("shard", "block").cogroup(shards_by_block)
        return cogrouped.applyInArrow(
            lambda postings, shard: _search_shard(
                postings, shard, k, scoring, corpus_stats
            ),
            _HITS_SCHEMA,
        )


def _group_queries_by_term(terms: DataFrame, min_scores: DataFrame) -> DataFrame:
    """Collect the queries' `item_ids` and minimum scores (`floors`, at least 1) for each term and block."""
    query_list = F.collect_list(F.struct("item_id", "floor")).alias("askers")
    grouped = (
        terms.join(min_scores, "item_id", "left")
        .fillna(1, "floor")
        .groupBy("term", "block")
        .agg(query_list)
    )
    return grouped.selectExpr(
        "term", "block", "askers.item_id AS item_ids", "askers.floor AS floors"
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= k
    )


class _Postings:
    """The distinct (text, term) pairs in one batch. `codes` are indices into `terms`; `owners` are row indices."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(pc.ascii_lower(texts), _IS_TERM_BYTE.take)
        codes, self.terms = words.coded()
        pairs, frequencies = np.unique(words.owners() << 32 | codes, return_counts=True)
        self.owners = (pairs >> 32).astype(np.int32)
        self.codes = pairs.astype(np.int32)
        self.frequencies = frequencies.astype(np.int32)
        self.lengths = words.counts


def _extract_query_terms(batches: Batches) -> Batches:
    for batch in batches:
        postings = _Postings(batch["text"])
        terms = postings.terms.take(postings.codes).cast(pa.binary())
        yield pa.record_batch(
            [batch["item_id"].take(postings.owners), terms], ["item_id", "term"]
        )


def _build_shards(batches: Batches, shard_postings: int) -> Batches:
    ids, chunks = [], []
    for batch in batches:
        if len((chunk := _Postings(batch["text"])).codes):
            ids.append(batch["doc_id"].to_numpy().copy())
            chunks.append(chunk)
        if sum(len(chunk.codes) for chunk in chunks) >= shard_postings:
            yield from _build_posting_lists(np.concatenate(ids), chunks)
            ids, chunks = [], []
    if chunks:
        yield from _build_posting_lists(np.concatenate(ids), chunks)


def _build_posting_lists(
    ids: np.ndarray, chunks: list[_Postings]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of one shard. Local document indices follow id order, so both break ties the same way."""
    doc_lengths = np.concatenate([chunk.lengths for chunk in chunks])
    id_order = np.argsort(ids)
    id_order = id_order[doc_lengths[id_order] > 0]
    doc_indices = np.zeros(len(ids), np.int64)
    doc_indices[id_order] = np.arange(len(id_order))

    vocabulary = pa.concat_arrays([chunk.terms for chunk in chunks]).dictionary_encode()
    codes_by_chunk = iter_segments(
        vocabulary.indices.to_numpy().astype(np.int64),
        [len(chunk.terms) for chunk in chunks],
    )
    doc_indices_by_chunk = iter_segments(
        doc_indices, [len(chunk.lengths) for chunk in chunks]
    )
    pairs = np.concatenate(
        [
            chunk_codes[chunk.codes] << 32 | chunk_doc_indices[chunk.owners]
            for chunk, chunk_codes, chunk_doc_indices in zip(
                chunks, codes_by_chunk, doc_indices_by_chunk, strict=True
            )
        ]
    )
    order = np.argsort(pairs)
    sizes = np.bincount(pairs >> 32)
    frequencies = np.concatenate([chunk.frequencies for chunk in chunks])[order]

    def build_batch(
        terms: pa.Array,
        doc_indices: pa.Array | None,
        doc_ids: pa.Array | None,
        counts: pa.Array,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "shard": np.full(len(terms), ids[id_order[0]]),
                "term": terms.cast(pa.binary()),
                "numbers": doc_indices or pa.nulls(len(terms), pa.list_(pa.int32())),
                "doc_ids": doc_ids or pa.nulls(len(terms), pa.list_(pa.int64())),
                "counts": counts,
            }
        )

    posting_lists = to_list_array(pairs[order].astype(np.int32), sizes)
    yield build_batch(
        vocabulary.dictionary, posting_lists, None, to_list_array(frequencies, sizes)
    )
    yield build_batch(
        pa.nulls(1),
        None,
        pa.array([ids[id_order]]),
        pa.array([doc_lengths[id_order].astype(np.int32)]),
    )


def _search_shard(
    posting_lists: pa.Table,
    shard: pa.Table,
    k: int,
    scoring: Bm25,
    corpus_stats: tuple[int, int],
) -> pa.Table:
    doc_ids = _flatten_to_numpy(shard["doc_ids"])
    norms = scoring.norms(_flatten_to_numpy(shard["counts"]).tolist(), *corpus_stats)
    sizes = list_lengths(posting_lists["numbers"])
    doc_indices = _flatten_to_numpy(posting_lists["numbers"])
    weights = np.repeat(posting_lists["weight"].to_numpy(), sizes)
    impacts = scoring.impacts(
        weights,
        _flatten_to_numpy(posting_lists["counts"]).astype(np.int64),
        norms[doc_indices],
    )
    impact_lists = ImpactLists(sizes, doc_indices, impacts)

    flat_item_ids = _flatten_to_numpy(posting_lists["item_ids"])
    item_ids, first_indices, n_lists = np.unique(
        flat_item_ids, return_index=True, return_counts=True
    )
    list_indices = lengths_to_segment_ids(list_lengths(posting_lists["item_ids"]))[
        np.argsort(flat_item_ids)
    ]
    queries = zip(
        iter_segments(list_indices, n_lists),
        _flatten_to_numpy(posting_lists["floors"])[first_indices].tolist(),
        strict=True,
    )
    results = [
        impact_lists.top(query_lists, k, floor=min_score)
        for query_lists, min_score in queries
    ]
    empty = np.empty(0, np.int64)
    return pa.table(
        {
            "item_id": np.repeat(
                item_ids, [len(result.documents) for result in results]
            ),
            "doc_id": doc_ids[
                np.concatenate([empty, *[result.documents for result in results]])
            ],
            "score": np.concatenate([empty, *[result.scores for result in results]]),
        }
    )


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy()
