"""Tests for rule-based URL filtering with character n-gram models as the fallback. All URLs are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from statistics import NormalDist, mean

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import rows_of
from weighbridge.llm.queries import URL_RULES
from weighbridge.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls, with_rules


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://Example.COM/en/1?x=/#y": (
            "example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://É.net/fr/\n/://b.com/": ("É.net", "/fr/\n/://b.com/", "net/fr/", BLOCK),
        "http://net/es/": ("net", "/es/", "net/es/", BLOCK),
        "http://a.net/es": ("a.net", "/es", None, None),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = rows_of(
        with_rules(pages(spark, expected), URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert {url: tuple(rest) for url, *rest in actual} == expected


@pytest.mark.parametrize("max_broadcast_grams", [0, 10**6])
def test_unmatched_urls_are_classified_by_ngram_models(
    spark, random, max_broadcast_grams
):
    topics = {
        ALLOW: ["library", "science", "garden", "history"],
        BLOCK: ["casino", "pills", "jackpot", "bonus"],
    }

    def make_url(label, tld):
        first, second, third = random.choices(topics[label], k=3)
        return f"https://{first}-{second}.{tld}/{third}/{random.randrange(999)}"

    matched = {
        make_url(label, tld): label
        for label, tld in [(ALLOW, "test"), (BLOCK, "invalid")]
        for _ in range(150)
    }
    unmatched = {
        make_url(label, "example"): label for label in topics for _ in range(40)
    }
    rules = [UrlRule(ALLOW, "test"), UrlRule(BLOCK, "invalid")]
    result_df = filter_urls(
        pages(spark, [*matched, *matched, *unmatched]),
        rules,
        max_broadcast_grams=max_broadcast_grams,
    )
    assert dict(rows_of(result_df, "url", "verdict")) == matched | unmatched

    symbols = {url: f"SSS{re.sub('[0-9]', '0', url)}E" for url in matched | unmatched}
    hashes = dict(
        rows_of(pages(spark, symbols.values()).select("url", F.xxhash64("url")))
    )
    ngram_counts = {label: defaultdict(Counter) for label in topics}
    for url, label in matched.items():
        text = symbols[url]
        for position in range(3, len(text)) if hashes[text] % 5 else ():
            for order in range(4):
                ngram_counts[label][text[position - order : position]][
                    text[position]
                ] += 1

    def log_likelihood(label, text, position):
        estimate = 1 / 61
        for order in range(4):
            if counts := ngram_counts[label][text[position - order : position]]:
                estimate = (counts[text[position]] + len(counts) * estimate) / (
                    counts.total() + len(counts)
                )
        return math.log(estimate)

    def log_ratio(text):
        return mean(
            log_likelihood(BLOCK, text, i) - log_likelihood(ALLOW, text, i)
            for i in range(3, len(text))
        )

    expected = {url: log_ratio(text) for url, text in symbols.items()}
    assert dict(rows_of(result_df, "url", "log_ratio")) == pytest.approx(expected)

    calibration_urls = [url for url in matched if not hashes[symbols[url]] % 5]
    ratios_by_label = {
        label: [expected[url] for url in calibration_urls if matched[url] == label]
        for label in topics
    }
    pooled_std = math.sqrt(
        mean(
            (ratio - mean(ratios)) ** 2
            for ratios in ratios_by_label.values()
            for ratio in ratios
        )
    )
    for _, ratio, probability in rows_of(
        result_df, "url", "log_ratio", "block_probability"
    ):
        weights = {
            label: len(ratios) * NormalDist(mean(ratios), pooled_std).pdf(ratio)
            for label, ratios in ratios_by_label.items()
        }
        assert probability == pytest.approx(
            weights[BLOCK] / sum(weights.values()), abs=1e-200, rel=1e-6
        )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [UrlRule(BLOCK, "test", "/ab"), UrlRule(ALLOW, "a.test")]
    rules += [UrlRule(ALLOW, "b.test"), UrlRule(BLOCK, "b.test")]
    result_df = with_rules(pages(spark, ["x://a.test/ab", "x://b.test/"]), rules)
    assert rows_of(result_df, "rule", "verdict") == [
        ("a.test/", ALLOW),
        ("b.test/", BLOCK),
    ]


def test_trains_models_on_labelled_urls_without_rules(spark, random):
    topics = {"library": ALLOW, "casino": BLOCK}
    names = ["".join(random.choices("abcdefgh", k=5)) for _ in range(60)]
    examples = [
        (f"x://{name}.test/{topic}", label)
        for name in names
        for topic, label in topics.items()
    ]
    labelled_df = spark.createDataFrame(examples, "url string, verdict string")
    result_df = filter_urls(
        pages(spark, [f"x://new.test/{topic}" for topic in topics]),
        [],
        labelled=labelled_df,
    )
    assert rows_of(result_df, "page_id", "verdict") == [(0, ALLOW), (1, BLOCK)]


def test_classifies_all_edge_case_rows(spark):
    urls = [
        None,
        "",
        "://",
        "x://東京.example/😀",
        "x://a.example/" + "é/" * 50_000,
        "http://a.com/",
        "x://net/es/",
    ]
    pages_df = pages(spark, urls).withColumn("page_id", F.lit(None).cast("bigint"))
    duplicated_df = with_conflicting_columns(
        pages_df.union(pages_df), "symbols", "host", "verdict", "log_ratio"
    )
    actual = filter_urls(duplicated_df, URL_RULES).collect()
    assert Counter(row.url for row in actual) == Counter(urls * 2)
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.block_probability <= 1
        for row in actual
    )
    assert {row.symbols for row in actual} == {"mine"}


@pytest.mark.parametrize("urls", [[], ["http://a.com/", "http://b.example/", None]])
def test_allows_all_urls_without_blocked_examples(spark, urls):
    assert rows_of(filter_urls(pages(spark, urls), URL_RULES), "verdict") == [
        (ALLOW,)
    ] * len(urls)
