"""Filter URLs by rules, classifying unmatched URLs by similarity to blocked ones. Uses only built-in Spark functions.

Allowed and blocked URLs each train a character-level Markov model, with orders interpolated by Witten-Bell smoothing.
A URL's score is its log-likelihood ratio per character. One fifth of the rule-matched URLs is held out of training to
calibrate that score into a probability.

A null URL, or one without `://`, has an empty host and path, matches no rule and is scored like any other text. If
there are no blocked examples or no allowed examples, the classes can't be compared and unmatched URLs are allowed.
URLs are never truncated, and empty input returns no rows.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

# Maximum number of n-gram scores to broadcast. Larger tables use a shuffle join, with the same result.
MAX_BROADCAST_GRAMS = 2_000_000

_CALIBRATION_FOLDS = 5
# Variance floor that keeps the calibration finite when all URLs in a class have the same score.
_MIN_VARIANCE = 1e-4
# The alphabet is lower-cased printable ASCII, with 0 for any digit, X for any other character, and start/end markers.
_OTHER, _START, _END = "X", "S", "E"
_ALPHABET_SIZE = len(string.ascii_lowercase + string.punctuation + "0" + _OTHER + _END)


class UrlRule(NamedTuple):
    """An allow or block rule for a lower-case host and all its subdomains, limited to paths starting with `path`."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 3,
    threshold: float = 0.5,
    max_broadcast_grams: int = MAX_BROADCAST_GRAMS,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_probability`.

    The longest matching rule applies; ties prefer the longer host, then a block rule. An unmatched URL is blocked if
    its probability exceeds `threshold`. The models use `order` characters of context and train on deduplicated URLs.
    Trained on rule matches alone, they mostly learn the words in the rules. `labelled` supplies extra examples with
    `url` and `verdict` columns, which are used for training only and never set a verdict directly.
    """
    with_verdicts = with_rules(pages, rules)
    examples = with_verdicts.select("url", "verdict")
    if labelled is not None:
        examples = examples.union(labelled.select("url", "verdict"))
    encoded_url = _encode_url(F.col("url"), order)
    url_counts = stage(
        examples.distinct()
        .groupBy(encoded_url.alias("symbols"))
        .agg(
            *[
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            ]
        )
        .withColumn(
            "calibrates", F.pmod(F.xxhash64("symbols"), F.lit(_CALIBRATION_FOLDS)) == 0
        ),
        "spellings",
    )
    ngrams = url_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("symbols") - order))
    ).withColumn("gram", F.substring("symbols", F.col("place"), order + 1))
    ratios = stage(_compute_log_ratios(ngrams, order), "gram-ratios")
    scores = stage(
        ngrams.join(
            F.broadcast(ratios) if ratios.count() <= max_broadcast_grams else ratios,
            "gram",
        )
        .groupBy(*url_counts.columns)
        .agg(F.avg("log_ratio").alias("log_ratio")),
        "url-scores",
    )

    predictions = scores.select(
        "symbols",
        "log_ratio",
        _calibrate_probability(scores).alias("block_probability"),
    )
    unscored = with_verdicts.drop("log_ratio", "block_probability")
    scored = unscored.join(
        predictions, encoded_url == predictions["symbols"], "left"
    ).drop(predictions["symbols"])
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def with_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add `host`, `path`, and the best-matching `rule` with its `verdict`, both null if no rule matches."""
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule's verdict is {ALLOW} or {BLOCK}, not {sorted(unknown)}"
        )
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})

    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match, F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    best_match = F.coalesce(*map(match_rule, ranked), F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _encode_url(url: Column, order: int) -> Column:
    normalised = F.translate(
        _ascii_lower(F.coalesce(url, F.lit(""))), string.digits, "0" * 10
    )
    # Cast to binary so that substring can use byte offsets instead of scanning characters from the start.
    return F.concat(
        F.lit(_START * order),
        F.regexp_replace(normalised, "[^!-~]", _OTHER),
        F.lit(_END),
    ).cast("binary")


def _compute_log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """For each observed `gram`, compute the block/allow log-likelihood ratio of its last character given the rest."""
    labels = (ALLOW, BLOCK)
    training_sums = [
        F.sum(F.when(F.col("calibrates"), 0).otherwise(F.col(label))).alias(label)
        for label in labels
    ]
    counts = stage(ngrams.groupBy("gram").agg(*training_sums), "gram-counts")

    suffixes = counts.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    ).withColumns(
        {
            "context": F.substring("gram", order + 1 - F.col("depth"), F.col("depth")),
            "next": F.substring("gram", -1, 1),
        }
    )
    transitions = suffixes.groupBy("context", "next").agg(
        *[F.sum(label).alias(f"{label}_count") for label in labels]
    )
    contexts = transitions.groupBy("context").agg(
        *[F.sum(f"{label}_count").alias(f"{label}_total") for label in labels],
        *[
            F.count_if(F.col(f"{label}_count") > 0).alias(f"{label}_kinds")
            for label in labels
        ],
    )
    stat_columns = [
        f"{label}_{stat}" for label in labels for stat in ("count", "total", "kinds")
    ]
    levels = (
        suffixes.join(
            stage(transitions.join(contexts, "context"), "followers"),
            ["context", "next"],
        )
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", *stat_columns))).alias(
                "levels"
            )
        )
    )
    return levels.select(
        "gram", F.log(_witten_bell(BLOCK) / _witten_bell(ALLOW)).alias("log_ratio")
    )


def _witten_bell(label: str) -> Column:
    """Return the smoothed probability; contexts with more distinct successors give lower orders more weight."""

    def interpolate(lower_order: Column, level: Column) -> Column:
        count, total, n_distinct = (
            level[f"{label}_{stat}"] for stat in ("count", "total", "kinds")
        )
        return F.coalesce(
            F.try_divide(count + n_distinct * lower_order, total + n_distinct),
            lower_order,
        )

    return F.aggregate("levels", F.lit(1 / _ALPHABET_SIZE), interpolate)


def _calibrate_probability(scores: DataFrame) -> Column:
    """Return the block probability as a logistic function of `log_ratio`, assuming equal-variance Gaussian classes.

    Fits on the held-out calibration set, falling back to all URLs with a verdict if that set is missing a class.
    """
    moments = [
        F.sum(F.col(label) * F.pow("log_ratio", power))
        for label in (ALLOW, BLOCK)
        for power in range(3)
    ]
    for sample in (scores.filter("calibrates"), scores):
        (
            n_allowed,
            allowed_sum,
            allowed_sum_sq,
            n_blocked,
            blocked_sum,
            blocked_sum_sq,
        ) = sample.agg(*moments).first()
        if n_allowed and n_blocked:
            allowed_mean = allowed_sum / n_allowed
            blocked_mean = blocked_sum / n_blocked
            residual_sum_sq = (
                allowed_sum_sq
                - allowed_mean * allowed_sum
                + blocked_sum_sq
                - blocked_mean * blocked_sum
            )
            slope = max(blocked_mean - allowed_mean, 0) / max(
                residual_sum_sq / (n_allowed + n_blocked), _MIN_VARIANCE
            )
            log_odds = slope * (
                F.col("log_ratio") - (allowed_mean + blocked_mean) / 2
            ) + math.log(n_blocked / n_allowed)
            return 1 / (1 + F.exp(-log_odds))
    return F.lit(0.0)
