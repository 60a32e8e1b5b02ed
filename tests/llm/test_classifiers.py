"""Test the quality and toxicity classifiers against brute-force references and for accuracy on held-out rows."""

from __future__ import annotations

import math
import re
import string
import tracemalloc
from collections import Counter
from functools import reduce
from itertools import accumulate, combinations, pairwise, product
from statistics import mean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    labels,
    random_words,
    stored,
    with_conflicting_columns,
)
from tests.support import append_parquet_files, assert_same, rows_of
from weighbridge.llm import crf, toxicity
from weighbridge.llm import quality as line_quality
from weighbridge.llm.crf import LinearChainCRF, LabelledChains, fit_crf
from weighbridge.llm.factorization import FactorizationMachine, SparseRows
from weighbridge.llm.quality import fit_quality, filter_by_quality, score_quality
from weighbridge.llm.queries import train_quality_model, quality_scores, toxicity_scores
from weighbridge.llm.toxicity import fit_toxicity, score_toxicity
from weighbridge.llm.words import HASH_MULTIPLIER

QUERIES = [(quality_scores, "quality", 3, 1), (toxicity_scores, "toxic", 4, 2)]


def enumerate_labellings(emissions, coupling):
    """Return all possible labellings of one chain and their probabilities."""
    labellings = np.array(list(product([0, 1], repeat=len(emissions))))
    weights = np.exp(
        [
            chain @ emissions + coupling * sum(a == b for a, b in pairwise(chain))
            for chain in labellings
        ]
    )
    return labellings, weights / weights.sum()


def test_crf_marginals_match_brute_force():
    emissions = np.random.default_rng(1).normal(0, 2, 13)
    lengths = np.array([1, 0, 7, 2, 3])
    chains = [
        enumerate_labellings(chain, 1.5)
        for chain in np.split(emissions, lengths.cumsum()[:-1])
        if len(chain)
    ]
    expected = np.concatenate([probs @ labellings for labellings, probs in chains])
    np.testing.assert_allclose(
        LinearChainCRF(np.ones(1), 1.5).marginals(emissions[:, None], lengths), expected
    )


def test_fit_crf_recovers_true_parameters():
    rng = np.random.default_rng(2)
    weights = np.array([1.0, -2.0])
    features = rng.normal(size=(3000, 4, 2))
    targets = [
        rng.choice(labellings, p=probs)
        for labellings, probs in (
            enumerate_labellings(f @ weights, 0.8) for f in features
        )
    ]
    chains = LabelledChains(
        features.reshape(-1, 2), np.concatenate(targets), np.full(3000, 4)
    )
    model = fit_crf(lambda compute: compute(chains), n_features=2, penalty=0.1)
    np.testing.assert_allclose([*model.weights, model.coupling], [1, -2, 0.8], atol=0.1)


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(3)
    fm = FactorizationMachine(-1.0, rng.normal(size=6), rng.normal(size=(3, 6)) / 2)
    row = {0: 1.0, 2: 0.5, 3: 2.0, 5: 1.0}
    interactions = sum(
        fm.factors[:, a] @ fm.factors[:, b] * row[a] * row[b]
        for a, b in combinations(row, 2)
    )
    log_odds = np.array(
        [
            -1,
            -1
            + sum(fm.weights[feature] * value for feature, value in row.items())
            + interactions,
        ]
    )
    rows = SparseRows(2, np.ones(4, int), np.array([*row]), np.array([*row.values()]))
    np.testing.assert_allclose(fm.probabilities(rows), 1 / (1 + np.exp(-log_odds)))


@pytest.mark.parametrize("vocabulary", [300, 20_000])
def test_learns_term_interactions_where_linear_model_fails(spark, random, vocabulary):
    # Each synthetic slur is toxic only when it co-occurs with its target group, so no single word is predictive.
    texts, true_labels = {}, {}
    for doc_id in range(1500):
        slur = random.randrange(2)
        group = random.randrange(2)
        words = [
            ["grobnik", "snarfle"][slur],
            ["tarvians", "quendish"][group],
            *random_words(random, 15, vocabulary),
        ]
        texts[doc_id], true_labels[doc_id] = "“" + "” ".join(
            random.sample(words, len(words))
        ), int(slur == group)
    docs_df = documents(spark, texts)
    train_labels_df = labels(spark, true_labels).filter("doc_id < 1000")

    def compute_accuracy(rank):
        scored_df = score_toxicity(
            docs_df.filter("doc_id >= 1000"),
            fit_toxicity(docs_df, train_labels_df, rank=rank),
        )
        return mean(
            (score >= 0.5) == true_labels[doc_id]
            for doc_id, score in rows_of(scored_df, "doc_id", "score")
        )

    assert compute_accuracy(rank=4) > 0.97
    assert compute_accuracy(rank=0) < 0.7


def test_near_duplicates_do_not_displace_predictive_terms(spark, random, monkeypatch):
    monkeypatch.setattr(toxicity, "_TERMS_PER_STEP", 100)
    # One synthetic slur appears in a few distinct texts, another in a large cluster of near-duplicates.
    base_words = random_words(random, 300)
    texts = {
        n: " ".join([*random_words(random, 30), *["grobnik"] * (n % 10 == 0)])
        for n in range(400)
    }
    texts |= {
        n: " ".join(["snarfle", *edited(random, base_words, 2)])
        for n in range(400, 600)
    }
    true_labels = {doc_id: int(doc_id >= 400 or doc_id % 10 == 0) for doc_id in texts}
    model = fit_toxicity(documents(spark, texts), labels(spark, true_labels))
    scored_df = score_toxicity(
        documents(spark, {1: "you Grobniks!", 2: "you people"}), model
    )
    assert [score >= 0.3 for _, score in rows_of(scored_df, "doc_id", "score")] == [
        True,
        False,
    ]


@pytest.mark.parametrize("footer_words", [60, 400])
def test_shared_footer_does_not_mask_toxicity(spark, random, footer_words):
    # Toxic comments contain a synthetic slur. With the longer footer, the texts are true near-duplicates.
    footer = random_words(random, footer_words)
    true_labels = {doc_id: int(doc_id % 10 == 0) for doc_id in range(2000)}
    texts = {
        n: " ".join(
            [*["grobnik"] * true_labels[n], *random_words(random, 15, 5000), *footer]
        )
        for n in true_labels
    }
    docs_df = documents(spark, texts)
    train_labels_df = labels(spark, true_labels).filter("doc_id < 1500")
    scored_df = score_toxicity(
        docs_df.filter("doc_id >= 1500"), fit_toxicity(docs_df, train_labels_df)
    )
    assert all(
        (score >= 0.3) == true_labels[doc_id]
        for doc_id, score in rows_of(scored_df, "doc_id", "score")
    )


def test_terms_per_step_does_not_limit_total_selected_terms(spark, random, monkeypatch):
    monkeypatch.setattr(toxicity, "_TERMS_PER_STEP", 4)
    # These synthetic slurs are too short to produce prefix or suffix terms.
    slurs = [f"x{letter}" for letter in "abcdefghij"]
    texts = {
        n: " ".join([*random_words(random, 10, 50), *slurs[n % 40 : n % 40 + 1]])
        for n in range(800)
    }
    model = fit_toxicity(
        documents(spark, texts), labels(spark, {n: int(n % 40 < 10) for n in texts})
    )
    assert all(
        score > 0.5
        for [score] in rows_of(
            score_toxicity(documents(spark, enumerate(slurs)), model), "score"
        )
    )


def test_toxicity_scores_match_reference(spark, sample):
    def hash_terms(word):
        def rolling_hash(affix, seed):
            return reduce(
                lambda acc, byte: (acc * int(HASH_MULTIPLIER) + byte) % 2**64,
                affix,
                seed,
            )

        affixes = [(word[:size], 3) for size in range(3, min(len(word), 7) + 1)] + [
            (word[:-6:-1], 1)
        ] * (len(word) >= 5)
        return [xxh3_64_intdigest(word), *[rolling_hash(*affix) for affix in affixes]]

    def compute_reference_score(text):
        words = [
            word.encode()
            for word in re.findall(
                "[0-9a-z\u00c0-\u1fff\u2040-\U0010ffff]+", text.lower()
            )
        ]
        counts = Counter(term for word in set(words) for term in hash_terms(word))
        features = [
            math.log2(1 + counts[term % 2**64]) for term in model.terms.tolist()
        ]
        features = np.array(
            [*features, math.log10(min(max(len(words), 30), 30_000) / 30)]
        )
        interactions = np.triu(
            fm.factors.T @ fm.factors * np.outer(features, features), 1
        ).sum()
        return 1 / (1 + math.exp(-fm.bias - fm.weights @ features - interactions))

    texts = dict(list(stored(sample, "documents", "doc_id", "text").items())[:40])
    terms = np.array(
        sorted(
            {
                term
                for word in texts[0].lower().split()
                for term in hash_terms(word.encode())
            }
        ),
        np.uint64,
    )
    params = np.random.default_rng(4).normal(0, 0.03, (3, len(terms) + 1))
    fm = FactorizationMachine(-1.0, params[0], params[1:])
    model = toxicity.ToxicityModel(terms.view(np.int64), fm)
    actual = dict(
        rows_of(score_toxicity(documents(spark, texts), model), "doc_id", "score")
    )
    assert actual == pytest.approx(
        {doc_id: compute_reference_score(text) for doc_id, text in texts.items()}
    )


def test_quality_scores_match_reference(spark, sample):
    symbols = set(string.punctuation.encode()) - set(b".,'\"-():;?")

    def extract_line_features(words):
        data = b"".join(words)
        bigrams = list(pairwise(words))
        char_classes = (
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            symbols,
        )
        counts = [
            sum(word[-1] in symbols for word in words),
            sum(len(word) <= 3 for word in words),
        ]
        counts += [
            sum(a == b for a, b in bigrams),
            len(words) - len(set(words)),
            len(bigrams) - len(set(bigrams)),
        ]
        ratios = [
            sum(byte in char_class for byte in data) / (len(data) + 20)
            for char_class in char_classes
        ]
        ratios += [count / (len(words) + 4) for count in counts]
        length_features = [
            min(math.log(len(data) / len(words)), 4) / 2,
            min(math.log(len(words)), 6) / 4,
        ]
        return [
            *ratios,
            *map(math.sqrt, ratios),
            *length_features,
            data[:1].isupper(),
            data[-1] in b".?!",
        ]

    def compute_reference_score(text):
        lines = [
            words for line in text.encode().split(b"\n") if (words := line.split())
        ]
        features = list(map(extract_line_features, [lines[0], *lines, lines[-1]]))
        last_index = len(lines) - 1
        rows = [
            [
                1,
                *features[n + 1],
                *features[n],
                *features[n + 2],
                n == 0,
                n == last_index,
            ]
            for n in range(len(lines))
        ]
        labellings, probs = enumerate_labellings(
            np.array(rows) @ model.weights, model.coupling
        )
        return np.average(
            probs @ labellings, weights=[sum(map(len, words)) for words in lines]
        )

    texts = stored(sample, "documents", "doc_id", "text")
    texts = dict(
        [
            (doc_id, text)
            for doc_id, text in texts.items()
            if text.strip() and text.count("\n") < 9
        ][:60]
    )
    model = LinearChainCRF(np.random.default_rng(5).normal(0, 0.5, 63), 0.7)
    actual = dict(
        rows_of(score_quality(documents(spark, texts), model), "doc_id", "score")
    )
    assert actual == pytest.approx(
        {doc_id: compute_reference_score(text) for doc_id, text in texts.items()}
    )


def test_long_chain_marginals_match_sequential_forward_backward():
    def forward(emissions):
        alphas = accumulate(
            emissions,
            lambda acc, emission: emission
            + np.logaddexp(0, acc + 6)
            - np.logaddexp(6, acc),
        )
        return np.array(list(alphas))

    emissions = np.random.default_rng(6).standard_cauchy(20_001)
    log_odds = forward(emissions) + forward(emissions[::-1])[::-1] - emissions
    actual = LinearChainCRF(np.ones(1), 6.0).marginals(
        emissions[:, None], np.array([len(emissions)])
    )
    np.testing.assert_allclose(actual, np.exp(-np.logaddexp(0, -log_odds)), atol=1e-9)


def test_scores_one_million_lines_within_memory_limit():
    tracemalloc.start()
    [result] = line_quality._score_texts(
        LinearChainCRF(np.zeros(63), 1.0), pa.array(["x\n" * 2**20])
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (len(result["line_scores"]), result["score"].as_py()) == (2**20, 0.5)
    assert peak_bytes < 200e6


def test_distributed_gradient_aggregation_matches_driver_training(
    spark, random, monkeypatch
):
    monkeypatch.setattr(crf, "_MAX_STEPS", 4)
    texts = {
        n: "\n".join(" ".join(random_words(random, 3 + n % 2)) for _ in range(n))
        for n in range(60)
    }
    docs_df = documents(spark, texts)
    train_labels_df = labels(spark, {n: n % 2 for n in texts})
    driver_model = fit_quality(docs_df, train_labels_df)
    monkeypatch.setattr(line_quality, "MAX_DRIVER_LINES", 0)
    np.testing.assert_allclose(
        fit_quality(docs_df, train_labels_df).weights, driver_model.weights, atol=1e-6
    )


def test_document_score_tracks_fraction_of_high_quality_lines(spark, sample):
    texts = stored(sample, "documents", "doc_id", "text")
    quality_labels = stored(sample, "labels", "doc_id", "quality")
    clean_lines = [
        line
        for n, is_good in quality_labels.items()
        for line in texts[n].split("\n")
        if is_good and 400 < len(line) < 440
    ]
    # Deliberately corrupt the clean lines.
    noisy_lines = [line.upper().replace(" ", "!! ")[:400] for line in clean_lines]
    mixed_texts = {
        n_noisy: "\n\n".join(clean_lines[n_noisy:10] + noisy_lines[:n_noisy])
        for n_noisy in (0, 3, 7, 10)
    }
    model = train_quality_model(spark, sample)
    docs_df = with_conflicting_columns(documents(spark, mixed_texts), "score")

    for n_noisy, score, line_scores in rows_of(
        score_quality(docs_df, model), "doc_id", "score", "line_scores"
    ):
        assert score == pytest.approx(1 - n_noisy / 10, abs=0.12)
        assert (
            sum(
                abs(line_score - (index < 10 - n_noisy))
                for index, line_score in enumerate(line_scores)
            )
            < 1.2
        )
    assert rows_of(filter_by_quality(docs_df, model), "doc_id", "score") == [
        (0, "mine"),
        (3, "mine"),
    ]


@pytest.mark.parametrize(("query", "label", "folds", "fold"), QUERIES)
def test_predicts_held_out_rows_without_label_leakage(
    spark, sample, tmp_path, query, label, folds, fold
):
    def is_held_out(doc_id):
        return crc32(str(doc_id).encode()) % folds == fold

    result = query(spark, sample).toArrow()
    true_labels = stored(sample, "labels", "doc_id", label)
    assert all(
        held_out == is_held_out(doc_id)
        for doc_id, held_out in rows_of(result, "doc_id", "held_out")
    )
    predictions = dict(rows_of(result, "doc_id", "predicted"))
    for value in (0, 1):
        assert (
            mean(
                predictions[n] == value
                for n in true_labels
                if true_labels[n] == value and is_held_out(n)
            )
            > 0.9
        )

    flipped_labels = [
        value ^ is_held_out(doc_id) for doc_id, value in true_labels.items()
    ]
    flipped_table = (
        pq.read_table(f"{sample}/labels.parquet")
        .drop_columns(label)
        .append_column(label, [flipped_labels])
    )
    source_dir = append_parquet_files(
        tmp_path,
        documents=pq.read_table(f"{sample}/documents.parquet"),
        labels=flipped_table,
    )
    assert_same(query(spark, source_dir), result)


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
@pytest.mark.parametrize(
    "known", [{}, {0: 1, 1: 1}, {n: [0, 1, None][n % 3] for n in range(30)}]
)
def test_edge_case_rows_and_labels_produce_one_score_per_row(spark, fit, score, known):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, "line\n" * 20_000),
        (3, "word"),
        (None, "word"),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "label", "score")
    model = fit(docs_df, labels(spark, known))
    scores = rows_of(score(docs_df, model), "text", "score")
    assert len(scores) == len(texts)
    assert all(0 <= value <= 1 for _, value in scores)
    assert len({round(value, 9) for text, value in scores if text == "word"}) == 1
    assert (
        len({round(value, 9) for text, value in scores if not (text or "").strip()})
        == 1
    )
    assert rows_of(score(documents(spark, {1: None}), model), "score") == [
        pytest.approx((scores[0][1],))
    ]


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_empty_input_returns_no_rows(spark, fit, score):
    empty_df = documents(spark, {})
    assert score(empty_df, fit(empty_df, labels(spark, {1: 1}))).collect() == []
