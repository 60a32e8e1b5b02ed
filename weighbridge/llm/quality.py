"""Score document quality by labelling lines with a conditional random field (CRF).

Each line is classified using language-independent shape features of itself and its two neighbours: capitals, symbols,
digits, repeated words and so on. A document's score is the mean probability that its lines are good, weighted by their
size in bytes. Lines without words are ignored, so a null, empty or blank text scores 0.

Scoring reads each text once and needs no shuffle. It returns one row per input row, so none for an empty table. Texts
are never truncated; features are extracted several thousand lines at a time, and only a few values are kept per line.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.arrays import (
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from weighbridge.llm.batches import Batches, batch_column, map_batches
from weighbridge.llm.corpus import sample_labelled_documents
from weighbridge.llm.crf import (
    LinearChainCRF,
    LabelledChains,
    fit_crf,
    compute_marginals,
)
from weighbridge.llm.words import HASH_MULTIPLIER, Words, byte_class
from weighbridge.sources.scratch import workspace

# Maximum number of training lines to fit on the driver. Above this, Spark sums each gradient, with the same result.
MAX_DRIVER_LINES = 200_000

_REG_PARAM = 0.1
_LINES_PER_SLICE = 20_000
# Number of hash buckets (chains) per training document. About a third of the documents collide and are concatenated,
# so that the model sees label transitions within a chain.
_CHAINS_PER_DOCUMENT = 2.5

# Shape features per line. The full feature vector is a bias term, three lines' shapes and two chain boundary flags.
_N_SHAPE_FEATURES = 20
_N_FEATURES = 1 + 3 * _N_SHAPE_FEATURES + 2

_PROSE_PUNCTUATION = ".,'\"-():;?"
_IS_CAPITAL = byte_class(string.ascii_uppercase.encode())
_IS_DIGIT = byte_class(string.digits.encode())
_IS_SYMBOL = byte_class(
    bytes(
        byte
        for byte in string.punctuation.encode()
        if chr(byte) not in _PROSE_PUNCTUATION
    )
)
_IS_SENTENCE_END = byte_class(b".?!")


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_documents: int = 8_000
) -> LinearChainCRF:
    """Fit the quality model on at most `max_documents` whole documents whose `label` is 1 (good) or 0 (bad).

    Each line inherits its document's label. With no labelled documents, the model predicts 0.5 for every line.
    """
    with workspace(documents.sparkSession) as stage_temp:
        sample = sample_labelled_documents(documents, labels, max_documents)
        schema = "doc_id bigint, labels array<int>, shapes array<float>"
        examples = stage_temp(
            map_batches(sample, _build_training_examples, schema), "examples"
        )
        n_documents, n_lines = examples.agg(
            F.count("*"), F.sum(F.size("labels"))
        ).first()
        chain_id = F.pmod(
            F.hash("doc_id"), F.lit(int(_CHAINS_PER_DOCUMENT * n_documents) + 1)
        ).alias("chain")
        grouped = examples.groupBy(chain_id).agg(
            F.sort_array(F.collect_list(F.struct(*examples.columns))).alias("parts")
        )
        chains = grouped.select(
            "chain",
            *[F.flatten(f"parts.{name}").alias(name) for name in ("labels", "shapes")],
        )
        if (n_lines or 0) > MAX_DRIVER_LINES:
            return fit_crf(
                partial(_sum_in_spark, stage_temp(chains, "chains")),
                _N_FEATURES,
                _REG_PARAM,
            )
        collected = _rows_to_chains(chains.toArrow().sort_by("chain"))
    return fit_crf(lambda compute: compute(collected), _N_FEATURES, _REG_PARAM)


def score_quality(documents: DataFrame, field: LinearChainCRF) -> DataFrame:
    """Add a document-level `score` for each `text`, and `line_scores` with the probability that each line is good."""
    scored = documents.withColumn("score", _quality_score_column(documents, field))
    return scored.withColumns(
        {name: scored["score"][name] for name in ("score", "line_scores")}
    )


def filter_by_quality(
    documents: DataFrame, field: LinearChainCRF, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least `min_score`, unchanged."""
    return documents.filter(
        _quality_score_column(documents, field)["score"] >= min_score
    )


def _quality_score_column(documents: DataFrame, field: LinearChainCRF) -> Column:
    return batch_column(
        documents,
        partial(_score_texts, field),
        "struct<score: double, line_scores: array<double>>",
        "text",
    )


class _LineFeatures:
    """Features of a batch's non-blank lines: line `counts` per text, `sizes` in word bytes, and `figures`.

    `figures` is the concatenated result of applying `digest` to the shape features of each slice of lines.
    """

    def __init__(
        self, texts: pa.Array, digest: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        lines = pc.split_pattern(texts, "\n")
        has_words = (
            pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
        )
        self.counts = np.diff(
            lengths_to_offsets(has_words)[lengths_to_offsets(list_lengths(lines))]
        )
        lines = lines.flatten().filter(has_words)
        starts = range(0, max(len(lines), 1), _LINES_PER_SLICE)
        slices = (
            _LineShapes(lines[start : start + _LINES_PER_SLICE]) for start in starts
        )
        slice_results = [
            (line_slice.sizes, digest(line_slice.shapes)) for line_slice in slices
        ]
        self.sizes, self.figures = map(np.concatenate, zip(*slice_results, strict=True))


class _LineShapes:
    """Per-line `sizes` in word bytes and `shapes` feature vectors. Every line must contain at least one word."""

    def __init__(self, lines: pa.Array) -> None:
        words = Words(lines)
        line_starts = words.bounds[:-1]
        n_words = words.counts
        word_bytes = words.ends - words.starts
        self.sizes = np.add.reduceat(word_bytes, line_starts)

        # Smooth the denominators with a pseudocount of plain words to avoid extreme ratios on very short lines.
        def byte_ratio(mask: np.ndarray) -> np.ndarray:
            positions = np.flatnonzero(mask[words.data])
            return np.diff(
                np.searchsorted(positions, words.starts[line_starts]),
                append=len(positions),
            ) / (self.sizes + 20)

        def word_ratio(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, line_starts, dtype=np.int64) / (n_words + 4)

        # Sorting by (line, word) keeps each line's words within that line's index range.
        codes = words.coded()[0].astype(np.uint64)
        line_keys = lengths_to_segment_ids(n_words).astype(np.uint64) << 32
        bigram_hashes = (
            codes * HASH_MULTIPLIER + np.roll(codes, 1)
        ) * HASH_MULTIPLIER >> 32
        bigram_hashes[line_starts] = 0
        ratios = [
            *map(byte_ratio, (_IS_CAPITAL, _IS_DIGIT, _IS_SYMBOL)),
            word_ratio(_IS_SYMBOL[words.data[words.ends - 1]]),
            word_ratio(word_bytes <= 3),
            word_ratio(_equals_previous(line_keys | codes)),
            word_ratio(_equals_previous(np.sort(line_keys | codes))),
            word_ratio(_equals_previous(np.sort(line_keys | bigram_hashes))),
        ]
        self.shapes = np.column_stack(
            [
                *ratios,
                *np.sqrt(ratios),
                np.log(self.sizes / n_words).clip(max=4) / 2,
                np.log(n_words).clip(max=6) / 4,
                _IS_CAPITAL[words.data[words.starts[line_starts]]],
                _IS_SENTENCE_END[words.data[words.ends[words.bounds[1:] - 1] - 1]],
            ]
        )


def _equals_previous(values: np.ndarray) -> np.ndarray:
    return np.append(False, values[1:] == values[:-1])[: len(values)]


def _chain_boundary_masks(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of each chain's first and last line. These use their own features for the missing neighbour."""
    offsets = lengths_to_offsets(lengths)
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = True
    return is_boundary[:-1], is_boundary[1:]


def _build_training_examples(batches: Batches) -> Batches:
    for batch in batches:
        lines = _LineFeatures(batch["text"], np.float32)
        labels = to_list_array(
            np.repeat(batch["label"].to_numpy(), lines.counts), lines.counts
        )
        columns = [
            batch["doc_id"].cast(pa.int64()),
            labels,
            to_list_array(lines.figures.ravel(), lines.counts * _N_SHAPE_FEATURES),
        ]
        yield pa.record_batch(columns, ["doc_id", "labels", "shapes"])


def _rows_to_chains(rows: pa.Table) -> LabelledChains:
    labels, shapes = (
        rows[name].combine_chunks().flatten().to_numpy()
        for name in ("labels", "shapes")
    )
    lengths = list_lengths(rows["labels"])
    shapes = shapes.reshape(-1, _N_SHAPE_FEATURES)
    indices = np.arange(len(labels))
    is_first, is_last = _chain_boundary_masks(lengths)
    features = [
        np.ones(len(indices)),
        shapes,
        shapes[indices - ~is_first],
        shapes[indices + ~is_last],
        is_first,
        is_last,
    ]
    return LabelledChains(np.column_stack(features), labels, lengths)


def _sum_in_spark(
    chains: DataFrame, compute: Callable[[LabelledChains], np.ndarray]
) -> np.ndarray:
    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            values = compute(_rows_to_chains(pa.table(batch)))
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    sums = (
        map_batches(chains, compute_partial_sums, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    return sums.toArrow().sort_by("place").column(1).to_numpy()


def _compute_emission_scores(
    contributions: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the dot product of the `_rows_to_chains` features and the weights.

    `contributions` holds the score that each line's shape adds as the current, previous and next line.
    """
    (is_first, is_last), (as_current, as_previous, as_next) = (
        _chain_boundary_masks(lengths),
        contributions.T,
    )
    previous_scores = np.where(
        is_first, as_previous + weights[-2], np.roll(as_previous, 1)
    )
    return (
        weights[0]
        + as_current
        + previous_scores
        + np.where(is_last, as_next + weights[-1], np.roll(as_next, -1))
    )


def _score_texts(field: LinearChainCRF, texts: pa.Array) -> pa.StructArray:
    lines = _LineFeatures(
        texts,
        lambda shapes: shapes @ field.weights[1:-2].reshape(3, _N_SHAPE_FEATURES).T,
    )
    line_scores = compute_marginals(
        _compute_emission_scores(lines.figures, lines.counts, field.weights),
        lines.counts,
        field.coupling,
    )
    doc_indices = lengths_to_segment_ids(lines.counts)
    good_bytes, total_bytes = (
        np.bincount(doc_indices, lines.sizes * weight, len(texts))
        for weight in (line_scores, 1)
    )
    scores = good_bytes / np.maximum(total_bytes, 1)
    return pa.StructArray.from_arrays(
        [scores, to_list_array(line_scores, lines.counts)], ["score", "line_scores"]
    )
