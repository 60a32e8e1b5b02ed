"""Count tokens with a persistent cache, so each distinct text is tokenized only once within and across runs.

The cache is an append-only Parquet directory, partitioned by tokenizer digest, that maps text digests to token counts.
An interrupted or concurrent run may write duplicate entries, which are deduplicated on read.

Duplicate input rows each get a count, and empty input returns no rows. Texts are never truncated.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from weighbridge.llm.batches import Batches, map_batches
from weighbridge.llm.pieces import MAX_CACHED_PIECES, Pieces, supports_presplitting
from weighbridge.sources.filesystem import FileSystem
from weighbridge.sources.scratch import make_scratch_path, stage, workspace
from weighbridge.sources.tables import empty_table

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_COUNTS_SCHEMA = "digest binary, n_tokens bigint"

TokenCounter = Callable[[pa.Array], np.ndarray]


def count_tokens(
    documents: DataFrame, tokenizer: str | Path, cache: str | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `was_cached` (cached before this run) for each input row.

    `tokenizer` is the path to a tokenizers `.json` file or a sentencepiece `.model` file. Texts are tokenized without
    BOS/EOS tokens, truncation or padding. Null is treated as an empty string, which has no tokens; no other
    normalisation is applied because it could change the counts. If no `cache` directory is given, the run uses a new,
    empty cache in scratch space.
    """
    spark = documents.sparkSession
    tokenizer = Path(tokenizer)
    if tokenizer.suffix not in _LIBRARIES:
        raise ValueError(
            f"expected a tokenizer file that ends in {' or '.join(_LIBRARIES)}, not {tokenizer.name}"
        )
    library = _LIBRARIES[tokenizer.suffix]
    model = tokenizer.read_bytes()
    tokenizer_digest = hashlib.sha256(
        f"{library} {version(library)}\n".encode() + model
    ).hexdigest()
    cache_path = f"{(cache or make_scratch_path(spark, 'token-cache')).rstrip('/')}/tokenizer={tokenizer_digest}"

    text = F.coalesce("text", F.lit(""))
    # Salt the join key with a hash of the document ID so that duplicate texts don't cause skew.
    keyed = documents.select(
        "doc_id",
        _hash_text(text),
        F.xxhash64("doc_id").alias("copy"),
        text.alias("text"),
    )
    with workspace(spark) as keep:
        digests = keep(
            keyed.select(
                "doc_id", "digest", "copy", F.octet_length("text").alias("n_bytes")
            ),
            "digests",
        )
        lookup_keys = digests.groupBy("digest").agg(F.min("copy").alias("copy"))
        lookups = keep(
            lookup_keys.join(_read_cached_counts(spark, cache_path), "digest", "left"),
            "looked-up",
        )
        misses = keep(
            lookups.filter(F.isnull("n_tokens")).select("digest", "copy"), "misses"
        )

        texts = (
            keyed.join(misses, misses.columns, "semi")
            .dropDuplicates(misses.columns)
            .select("digest", "text")
        )
        new_counts = keep(
            map_batches(texts, partial(_count_batches, library, model), _COUNTS_SCHEMA),
            "encoded",
        )
        if not new_counts.isEmpty():
            new_counts.hint("rebalance").write.mode("append").parquet(cache_path)

        hits = lookups.filter(F.isnotnull("n_tokens")).select(
            "digest", "n_tokens", F.lit(True).alias("was_cached")
        )
        counts = digests.join(
            hits.unionByName(new_counts.withColumn("was_cached", F.lit(False))),
            "digest",
        )
        return stage(
            counts.select(
                "doc_id", F.col("n_bytes").cast("bigint"), "n_tokens", "was_cached"
            ),
            "token-counts",
        )


def _hash_text(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _read_cached_counts(spark: SparkSession, path: str) -> DataFrame:
    if not FileSystem(spark, path).exists(path):
        return empty_table(spark, StructType.fromDDL(_COUNTS_SCHEMA))
    return (
        spark.read.schema(_COUNTS_SCHEMA)
        .parquet(path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _count_batches(library: str, model: bytes, batches: Batches) -> Batches:
    counter = None
    for batch in batches:
        counter = counter or (
            _make_tokenizers_counter
            if library == "tokenizers"
            else _make_sentencepiece_counter
        )(model)
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "n_tokens": pa.array(counter(batch["text"]), pa.int64()),
            }
        )


def _make_sentencepiece_counter(model: bytes) -> TokenCounter:
    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: np.array(
        [len(processor.encode(text)) for text in texts.to_pylist()]
    )


def _make_tokenizers_counter(model: bytes) -> TokenCounter:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    piece_cache: dict[bytes, int] = {}

    def count_by_text(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def count_by_piece(texts: pa.Array) -> np.ndarray:
        if len(piece_cache) > MAX_CACHED_PIECES:
            piece_cache.clear()
        pieces = Pieces(texts)
        uncached = [piece for piece in pieces.distinct if piece not in piece_cache]
        piece_cache.update(
            zip(
                uncached,
                count_by_text([piece.decode() for piece in uncached]),
                strict=True,
            )
        )
        return pieces.totals(
            np.fromiter(map(piece_cache.get, pieces.distinct), np.int64)
        )

    if supports_presplitting(json.loads(model)):
        return count_by_piece
    return lambda texts: np.array(count_by_text(texts.to_pylist()))
