"""Score toxicity with a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so an insult and the mention of a group can be
toxic together even if neither is alone. Terms are lower-cased words plus their byte prefixes and suffixes, which lets
inflected forms share parameters. A term's feature value grows with the number of distinct words that contain it.

Every term in the training data is a candidate feature, but regularisation leaves nearly all of them at zero. Training
therefore uses a working-set method: Spark computes linear and pairwise gradients for each term, the model is refitted
on its active terms plus the strongest candidates, and this repeats until the loss stops improving enough.

Scoring is a single pass with no shuffle. It returns one row per input row, so empty input returns no rows. A null or
empty text has no terms and is scored from the model's bias alone. Texts are never truncated.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.arrays import (
    list_lengths,
    to_list_array,
    lengths_to_segment_ids,
    iter_segments,
)
from weighbridge.llm.batches import Batches, batch_column, map_batches
from weighbridge.llm.corpus import sample_labelled_documents
from weighbridge.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from weighbridge.llm.words import (
    HASH_MULTIPLIER,
    Words,
    byte_class,
    hash_values,
    text_bytes,
)
from weighbridge.sources.scratch import Stage, workspace

_PREFIX_BYTES = (3, 4, 5, 6, 7)
_SUFFIX_BYTES = (5,)
_REG_PARAM = 2.5

# Per-step limits on the terms and term occurrences added to the working set; they don't cap the model size.
# Training stops at the first step whose relative reduction in regularised loss is below `_MIN_GAIN`.
_TERMS_PER_STEP = 2_000
_ENTRIES_PER_STEP = 1_000_000
_MIN_GAIN = 0.02

# Gradients use only documents with an absolute residual of at least `_MIN_ERROR`. Pairwise gradients are estimated
# from random projections of a document's other terms, one per probe column.
_MIN_ERROR = 0.05
_PROBE_COLUMNS = [f"probe_{i}" for i in range(16)]

# Near-duplicate candidates share one of their smallest word n-gram hashes and are verified on the full MinHash sketch.
_RUN_WORDS = 5
_FIRST_HASHES = 3
_KEPT_HASHES = 128
_COPY_SIMILARITY = 0.8

_IS_WORD_BYTE = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model whose features are the hashes in `terms`, followed by text length. Other terms are ignored."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_documents: int = 20_000, rank: int = 4
) -> ToxicityModel:
    """Train on at most `max_documents` untruncated documents whose `label` is 1 (toxic) or 0 (non-toxic).

    `rank` is the number of latent factors per term; 0 gives a linear model. With no labelled documents, every text
    scores 0.1.
    """
    with workspace(documents.sparkSession) as keep:
        sample = keep(
            sample_labelled_documents(documents, labels, max_documents), "sample"
        )
        sample = sample.join(
            F.broadcast(keep(_compute_sample_weights(sample, keep), "shares")), "doc_id"
        )
        term_stats = keep(_score_candidate_terms(sample), "evidence")
        model, penalties, loss = _fit_working_set(
            sample, _select_top_terms(term_stats), rank
        )
        while new_terms := _select_top_terms(
            _find_kkt_violations(sample, model, term_stats)
        ):
            trial_model, trial_penalties, trial_loss = _fit_working_set(
                sample, penalties | new_terms, rank
            )
            if trial_loss > (1 - _MIN_GAIN) * loss:
                break
            model, penalties, loss = trial_model, trial_penalties, trial_loss
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the full `text` is toxic."""
    return documents.withColumn(
        "score", batch_column(documents, partial(_score_texts, model), "double", "text")
    )


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    return pa.array(model.machine.probabilities(_Terms(texts).rows(model.terms)))


def _compute_sample_weights(sample: DataFrame, keep: Stage) -> DataFrame:
    """Return each document's weight as `share`: 1 / the size of its same-label near-duplicate cluster, or 1 if unique.

    All documents are used for training, but each cluster counts only once in the term statistics. Otherwise a heavily
    duplicated toxic text would make all its words look toxic. Broadcasts take at most a few KB per sampled document.
    """
    hashes = batch_column(sample, _compute_min_hashes, "array<bigint>", "text").alias(
        "hashes"
    )
    sketches = keep(sample.select("doc_id", "label", hashes), "sketches")
    keyed = sketches.withColumn(
        "hash", F.explode_outer(F.slice("hashes", 1, _FIRST_HASHES))
    )
    representative = F.when(F.count("*") > 1, F.min(F.struct("doc_id", "hashes")))
    representatives = keyed.groupBy("label", "hash").agg(representative.alias("first"))
    n_common, n_union = (
        F.size(set_op("hashes", "first.hashes"))
        for set_op in (F.array_intersect, F.array_union)
    )
    canonical_id = F.when(n_common >= _COPY_SIMILARITY * n_union, F.col("first.doc_id"))
    clusters = keep(
        keyed.join(F.broadcast(representatives.dropna()), ["label", "hash"], "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce(canonical_id, "doc_id")).alias("family")),
        "families",
    )
    weights = clusters.groupBy("family").agg((1 / F.count("*")).alias("share"))
    return clusters.join(F.broadcast(weights), "family").drop("family")


def _compute_min_hashes(texts: pa.Array) -> pa.ListArray:
    words = Words(texts)
    hashes = iter_segments(words.gram_hashes(_RUN_WORDS).view(np.int64), words.counts)
    return pa.array(
        [np.unique(text_hashes)[:_KEPT_HASHES] for text_hashes in hashes],
        pa.list_(pa.int64()),
    )


def _score_candidate_terms(sample: DataFrame) -> DataFrame:
    """Return terms that occur in multiple documents, each with a `penalty` that decreases with its `strength`.

    `strength` is the absolute z-score of the term's weighted toxic document count against the base rate.
    """
    n_total, n_toxic = (
        value or 0
        for value in sample.agg(F.sum("share"), F.sum(F.expr("share * label"))).first()
    )
    doc_freq = F.col("share")
    base_rate = (n_toxic + 0.5) / (n_total + 1)
    stddev = F.sqrt(
        doc_freq * (1 - doc_freq / (n_total + 1)) * base_rate * (1 - base_rate)
    )
    z_score = F.abs(F.col("toxic") - doc_freq * base_rate) / stddev
    sums = _sum_by_term(
        map_batches(
            sample,
            _count_terms,
            "term bigint, n_documents bigint, share double, toxic double",
        )
    )
    stats = {
        "spread": stddev,
        "strength": z_score,
        "penalty": _REG_PARAM / (1 + z_score),
    }
    # Round away floating-point differences from Spark's summation order so that ties are deterministic.
    rounded = [F.round(value, 6).alias(name) for name, value in stats.items()]
    return sums.filter("n_documents > 1").select("term", "n_documents", *rounded)


def _find_kkt_violations(
    sample: DataFrame, model: ToxicityModel, term_stats: DataFrame
) -> DataFrame:
    """Return terms outside the model whose gradient magnitude exceeds their penalty, scored by `strength`.

    A term that matters only in interactions has no linear gradient. However, its documents' residuals correlate with
    some of their other terms, and therefore with random projections of those terms, more than expected by chance.
    """
    schema = ", ".join(
        [
            "term bigint",
            *[
                f"{name} double"
                for name in ("pull", "shared_pull", "chance", *_PROBE_COLUMNS)
            ],
        ]
    )
    gradients = _sum_by_term(
        map_batches(sample, partial(_compute_gradients, model), schema)
    ).join(term_stats, "term")
    mean_square = sum(F.col(name) * F.col(name) for name in _PROBE_COLUMNS) / len(
        _PROBE_COLUMNS
    )
    pairwise_z_score = (F.try_divide(mean_square, "chance") - 1) * math.sqrt(
        len(_PROBE_COLUMNS) / 2
    )
    z_score = F.round(
        F.greatest(F.try_divide(F.abs("shared_pull"), "spread"), pairwise_z_score), 6
    )
    violates_kkt = (F.abs("pull") > F.col("penalty")) | (
        mean_square - F.col("chance") > F.col("penalty") * F.col("penalty")
    )
    return gradients.filter(violates_kkt).withColumn("strength", z_score)


def _sum_by_term(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in partial_sums.columns[1:]]
    )


def _select_top_terms(terms: DataFrame) -> dict[int, float]:
    """Return the strongest terms within the per-step limits, as a mapping from term hash to penalty."""
    top = (
        terms.orderBy(F.desc("strength"), "term")
        .limit(_TERMS_PER_STEP)
        .select("term", "penalty", "n_documents")
    )
    hashes, penalties, doc_counts = (
        column.to_numpy() for column in top.toArrow().columns
    )
    within_budget = np.cumsum(doc_counts) - doc_counts < _ENTRIES_PER_STEP
    return dict(
        zip(
            hashes[within_budget].tolist(),
            penalties[within_budget].tolist(),
            strict=True,
        )
    )


def _fit_working_set(
    sample: DataFrame, working_set: dict[int, float], rank: int
) -> tuple[ToxicityModel, dict[int, float], float]:
    """Fit on the working set and return the model, the penalties of its non-zero terms and the regularised loss."""
    terms = np.array([*working_set], np.int64)
    penalties = np.array([*working_set.values(), 1])
    schema = "doc_id bigint, label int, features array<int>, values array<double>"
    examples = (
        map_batches(sample, partial(_build_training_examples, terms), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    features, values = (
        examples[name].combine_chunks().flatten().to_numpy()
        for name in ("features", "values")
    )
    rows = SparseRows(
        len(examples),
        lengths_to_segment_ids(list_lengths(examples["features"])),
        features.astype(np.intp),
        values,
    )
    machine, loss = fit_factorization_machine(
        rows, examples["label"].to_numpy(), penalties, rank
    )

    is_active = np.append(
        ((machine.weights != 0) | machine.factors.any(axis=0))[:-1], True
    )
    machine = FactorizationMachine(
        machine.bias, machine.weights[is_active], machine.factors[:, is_active]
    )
    model = ToxicityModel(terms[is_active[:-1]], machine)
    return model, {term: working_set[term] for term in model.terms.tolist()}, loss


class _Terms:
    """The distinct (text, word) pairs in a batch, with one row of term hashes per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(pc.utf8_lower(texts), _is_word_byte)
        codes, vocabulary = words.coded()
        self.n_words = words.counts
        self.owners, self.codes, _ = _count_distinct_pairs(words.owners(), codes)
        self.hashes = _hash_terms(vocabulary)

    def rows(self, terms: np.ndarray) -> SparseRows:
        """Build a sparse feature row for each text from the given terms and its word count."""
        lookup = (
            pc.index_in(self.hashes.ravel(), pa.array(terms))
            .fill_null(-1)
            .to_numpy()
            .reshape(self.hashes.shape)
        )
        pairs = np.flatnonzero((lookup >= 0).any(axis=1)[self.codes])
        features = lookup[self.codes[pairs]]
        text_ids = np.repeat(self.owners[pairs], (features >= 0).sum(axis=1))
        text_ids, features, counts = _count_distinct_pairs(
            text_ids, features[features >= 0]
        )
        n_texts = len(self.n_words)
        return SparseRows(
            n_texts,
            np.append(text_ids, np.arange(n_texts)),
            np.append(features, np.full(n_texts, len(terms))),
            np.append(
                np.log2(1 + counts), np.log10(np.clip(self.n_words, 30, 30_000) / 30)
            ),
        )

    def occurrences(
        self, text_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected texts' distinct terms, plus the text and term indices of each distinct occurrence."""
        pairs = np.flatnonzero(text_mask[self.owners])
        hashes = self.hashes[self.codes[pairs]]
        encoded = pa.array(hashes[hashes != 0]).dictionary_encode()
        text_ids = np.repeat(self.owners[pairs], np.count_nonzero(hashes, axis=1))
        return (
            encoded.dictionary.to_numpy(),
            *_count_distinct_pairs(text_ids, encoded.indices.to_numpy())[:2],
        )


def _count_distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (left, right) pairs of 32-bit integers and their counts."""
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag alphanumeric and non-ASCII bytes, except Latin-1 symbols and general punctuation such as curly quotes."""
    mask = _IS_WORD_BYTE[data]
    symbols = np.flatnonzero(data[:-1] == 0xC2)
    punctuation = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    mask[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    return mask


def _hash_terms(words: pa.Array) -> np.ndarray:
    """Hash each word, its prefixes and its suffixes, using 0 where the word is shorter than the affix."""
    data, offsets = text_bytes(words)
    lengths = np.diff(offsets)
    columns = [hash_values(words)]
    for sizes, starts, step in (
        (_PREFIX_BYTES, offsets[:-1], 1),
        (_SUFFIX_BYTES, offsets[1:] - 1, -1),
    ):
        running_hash = np.full(len(words), 2 + step, np.uint64)
        for size in range(1, max(sizes) + 1):
            running_hash = running_hash * HASH_MULTIPLIER + data.take(
                starts + step * (size - 1), mode="clip"
            )
            if size in sizes:
                columns.append(running_hash * (lengths >= size))
    return np.column_stack(columns).view(np.int64)


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        terms, text_ids, term_ids = _Terms(batch["text"]).occurrences(
            np.ones(len(batch), bool)
        )
        weights, labels = batch["share"].to_numpy(), batch["label"].to_numpy()
        if len(terms):
            sums = [
                np.bincount(term_ids, values)
                for values in (None, weights[text_ids], (weights * labels)[text_ids])
            ]
            yield pa.record_batch(
                [terms, *sums], ["term", "n_documents", "share", "toxic"]
            )


def _compute_gradients(model: ToxicityModel, batches: Batches) -> Batches:
    for batch in batches:
        batch_terms = _Terms(batch["text"])
        weights = batch["share"].to_numpy()
        residuals = (
            model.machine.probabilities(batch_terms.rows(model.terms))
            - batch["label"].to_numpy()
        )
        terms, text_ids, term_ids = batch_terms.occurrences(
            np.abs(residuals) >= _MIN_ERROR
        )
        if not len(terms):
            continue
        # Scale so that a random projection of a text's other terms has unit variance regardless of text length.
        scaled = (
            weights
            * residuals
            / np.sqrt(np.maximum(np.bincount(text_ids, minlength=len(batch)) - 1, 1))
        )[text_ids]
        text_stats = {
            "pull": residuals,
            "shared_pull": weights * residuals,
            "chance": weights * residuals**2,
        }
        sums = {
            name: np.bincount(term_ids, values[text_ids])
            for name, values in text_stats.items()
        }
        mixed = terms.view(np.uint64) * HASH_MULTIPLIER
        mixed = (mixed ^ mixed >> 32) * HASH_MULTIPLIER
        for i, name in enumerate(_PROBE_COLUMNS):
            signs = (2.0 * (mixed >> 63 - i & 1) - 1)[term_ids]
            sums[name] = np.bincount(
                term_ids, scaled * (np.bincount(text_ids, signs)[text_ids] - signs)
            )
        yield pa.record_batch({"term": terms, **sums}).filter(
            ~np.isin(terms, model.terms)
        )


def _build_training_examples(terms: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        matrix = _Terms(batch["text"]).rows(terms)
        order = np.argsort(matrix.rows, kind="stable")
        lengths = np.bincount(matrix.rows)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "label": batch["label"],
                "features": to_list_array(
                    matrix.features[order].astype(np.int32), lengths
                ),
                "values": to_list_array(matrix.values[order], lengths),
            }
        )
