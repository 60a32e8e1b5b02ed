"""Detect benchmark contamination in training documents using spaced seeds and built-in Spark functions only.

A seed hashes the words selected by a fixed mask and ignores the rest, so it still matches when an ignored word is
substituted (Ma, Tromp and Li, "PatternHunter", 2002). Benchmark seeds are joined with document seeds, and each hit is
then verified by comparing the surrounding words.

Items with a common stem, such as templated questions, share its seeds, and comparing every hit with every item would
cost O(hits * items). For these high-frequency ("crowded") seeds, the masks are extended to the full window, one per
combination of substitution positions. Extended seeds match only true overlaps, regardless of the number of items.

Text is lowercased and tokenised into runs of letters and digits, or single Chinese and Japanese characters. Null or
empty texts and an empty benchmark produce no overlaps, and an empty corpus produces no rows. Texts are never truncated.
Documents are deduplicated with `deduplicate_by_id`; benchmark rows are not. A passage shared by several items is
indexed once and attributed to all of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.text import sql_array_literal
from weighbridge.llm.corpus import deduplicate_by_id
from weighbridge.operators.joins import salted_join
from weighbridge.sources.scratch import Stage, stage, workspace

# Maximum number of 8-byte seeds to broadcast. Larger benchmarks fall back to a shuffle join with the same result.
MAX_BROADCAST_SEEDS = 4_000_000

# Seeds that occur in more passages than this are treated as high-frequency.
_MAX_PASSAGES_PER_SEED = 16

_CJK_RANGES = r"぀-ヿ㐀-鿿"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap: `window` consecutive item words found in a document with at most `substitutions` replaced.

    An item shorter than the window must appear in full, and each word it falls short by uses up one substitution. Items
    with fewer than `min_words` words are too common to indicate contamination, so they are counted separately. The
    `masks` must guarantee that every overlap contains a matching seed.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap in which words {replaced} are replaced"
                )
        if self.window - self.margin > self.min_words or any(
            mask.strip("0") != mask for mask in self.masks
        ):
            raise ValueError(
                "masks must start and end with 1, and one of them must fit the shortest items"
            )

    @property
    def margin(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


DEFAULT_RULE = OverlapRule()


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per document with a `contaminated` flag and counts of matched items and overlapping words.

    `n_short_items` counts the items shorter than `rule.min_words` that the document contains in full.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    with workspace(documents.sparkSession) as keep:
        index = _BenchmarkIndex(benchmark, rule, max_broadcast_seeds, keep)
        matches = keep(index.matches(documents), "matches")
        positions = F.flatten(
            F.transform(
                "starts", lambda start: F.sequence(start, start + F.col("length") - 1)
            )
        )
        overlap_words = matches.select(
            "doc_id", F.explode(F.array_distinct(positions))
        ).distinct()
        counts = [
            index.item_counts(matches).toDF("doc_id", "n_items"),
            overlap_words.groupBy("doc_id").agg(F.count("*").alias("n_overlap_words")),
            index.short_item_counts(documents).toDF("doc_id", "n_short_items"),
        ]
        combined = reduce(
            lambda acc, df: acc.unionByName(df, True),
            counts,
            documents.select("doc_id"),
        )
        report = (
            combined.fillna(0)
            .groupBy("doc_id")
            .agg(*[F.sum(name).alias(name) for name in combined.columns[1:]])
        )
        return stage(
            report.selectExpr(
                "doc_id", "n_items > 0 AS contaminated", *combined.columns[1:]
            ),
            "report",
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    short_items: bool = False,
) -> DataFrame:
    """Drop documents that overlap a benchmark item, keeping all columns. Set `short_items` to match short items too."""
    documents = deduplicate_by_id(documents)
    with workspace(documents.sparkSession) as keep:
        index = _BenchmarkIndex(benchmark, rule, MAX_BROADCAST_SEEDS, keep)
        matched_ids = index.matches(documents).select("doc_id")
        if short_items:
            matched_ids = matched_ids.union(
                index.short_item_counts(documents).select("doc_id")
            )
        contaminated = stage(matched_ids.distinct(), "contaminated")
    return documents.join(
        contaminated, documents["doc_id"] == contaminated["doc_id"], "anti"
    )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per overlapping window: `doc_id`, `item_id` and the document's word range [`start`, `end`)."""
    with workspace(documents.sparkSession) as keep:
        index = _BenchmarkIndex(benchmark, rule, MAX_BROADCAST_SEEDS, keep)
        matches = keep(index.matches(deduplicate_by_id(documents)), "matches")
        windows = salted_join(matches, index.credits, ["passage"], "doc_id").withColumn(
            "start", F.explode("starts")
        )
        return stage(
            windows.selectExpr(
                "doc_id", "item_id", "start", "start + length AS end"
            ).distinct(),
            "overlaps",
        )


class _BenchmarkIndex:
    """Seed index of a benchmark. A `passage` is the hash of a matchable span, and `credits` maps passages to items."""

    def __init__(
        self,
        benchmark: DataFrame,
        rule: OverlapRule,
        max_broadcast_seeds: int,
        keep: Stage,
    ) -> None:
        self._benchmark = benchmark
        self._rule = rule
        self._max_broadcast_seeds = max_broadcast_seeds
        self._keep = keep
        length = F.least(F.size("words") - rule.margin, F.lit(rule.window)).alias(
            "length"
        )
        seeds = _seeds(benchmark, "item_id", rule).select(
            "item_id", "seed", length, _seed_context(rule)
        )
        seeds = keep(
            seeds.withColumn("passage", F.xxhash64("seed", "length", "words")), "seeds"
        )
        crowded_lengths = F.when(
            F.count_distinct("passage") > _MAX_PASSAGES_PER_SEED,
            F.collect_set("length"),
        )
        self._seeds = keep(
            seeds.groupBy("seed").agg(crowded_lengths.alias("crowded_lengths")), "seeds"
        )
        self._n_seeds, self._n_crowded = self._seeds.agg(
            F.count("*"), F.count("crowded_lengths")
        ).first()

        frequent = self._seeds.filter(F.isnotnull("crowded_lengths"))
        infrequent = seeds.join(frequent, "seed", "anti") if self._n_crowded else seeds
        self._passages = infrequent.select(
            "seed", "passage", "length", F.col("words").alias("item_words")
        ).distinct()
        self.credits = infrequent.select("passage", "item_id")
        if self._n_crowded:
            windows = _explode_windows(
                seeds.join(frequent, "seed", "semi"), rule
            ).select("item_id", "length", "window")
            self._extended = keep(
                _extend_seeds(windows.distinct(), rule).select("passage", "item_id"),
                "extended",
            )
            self.credits = self.credits.union(self._extended)

    def matches(self, documents: DataFrame) -> DataFrame:
        """Return matching (`doc_id`, `passage`) rows with the `length` and `starts` of their overlapping windows."""
        hits = self._keep(self._hits(documents), "hits")
        rule = self._rule
        differences = F.zip_with(
            "words", "item_words", lambda a, b: _substitution_cost(a, b, rule)
        )
        starts = F.transform(
            _overlapping_windows(rule),
            lambda shift: F.col("position") - rule.margin + shift,
        )
        verified = (
            self._comparisons(hits.filter(F.isnull("crowded_lengths")))
            .withColumn("differences", differences)
            .select(
                "doc_id",
                "passage",
                "length",
                F.explode(F.array(starts)).alias("starts"),
            )
            .filter(F.size("starts") > 0)
        )
        if not self._n_crowded:
            return verified
        start = (F.col("position") - rule.margin + F.col("shift")).alias("start")
        windows = _explode_windows(
            hits.withColumn("length", F.explode("crowded_lengths")), rule
        )
        extended = _extend_seeds(
            windows.select("doc_id", start, "length", "window").distinct(), rule
        )
        matched = extended.join(
            self._known(self._extended.select("passage").distinct()), "passage", "semi"
        )
        return verified.union(
            matched.select("doc_id", "passage", "length", F.array("start"))
        )

    def item_counts(self, matches: DataFrame) -> DataFrame:
        """Count distinct items per matching document, computing the count once per distinct set of passages."""
        pairs = self._keep(matches.select("doc_id", "passage").distinct(), "links")
        fingerprints = self._keep(
            pairs.groupBy("doc_id").agg(
                F.bit_xor(F.xxhash64("passage")).alias("passages")
            ),
            "sets",
        )
        exemplars = pairs.join(
            fingerprints.groupBy("passages").agg(F.min("doc_id").alias("doc_id")),
            "doc_id",
        )
        counts = (
            exemplars.join(self.credits, "passage")
            .groupBy("passages")
            .agg(F.count_distinct(F.struct("item_id")))
        )
        return salted_join(fingerprints, counts, ["passages"], "doc_id").drop(
            "passages"
        )

    def short_item_counts(self, documents: DataFrame) -> DataFrame:
        """Count exactly matched short items per matching document. Skips the scan if there are no short items."""
        items = self._benchmark.select("item_id", _words().alias("words"))
        short_items = items.filter(F.size("words").between(1, self._rule.min_words - 1))
        phrases = short_items.groupBy(
            F.size("words").alias("length"), F.xxhash64("words").alias("phrase")
        )
        phrases = self._keep(
            phrases.agg(F.count_distinct(F.struct("item_id")).alias("n_items")),
            "phrases",
        )
        if not (lengths := phrases.agg(F.collect_set("length")).first()[0]):
            return documents.select("doc_id", F.lit(0).cast("bigint")).limit(0)
        ngrams = [
            F.xxhash64(*[F.get("words", F.col("position") + n) for n in range(length)])
            for length in lengths
        ]
        return (
            documents.select("doc_id", _words().alias("words"))
            .withColumn("position", F.explode(F.sequence(F.lit(0), F.size("words"))))
            .select("doc_id", F.explode(F.array(*ngrams)).alias("phrase"))
            .join(self._known(phrases.drop("length")), "phrase")
            .distinct()
            .groupBy("doc_id")
            .sum("n_items")
        )

    def _hits(self, documents: DataFrame) -> DataFrame:
        seeds = _seeds(documents, "doc_id", self._rule)
        doc_columns = ["doc_id", "position", "seed", _seed_context(self._rule)]
        if self._n_seeds <= self._max_broadcast_seeds:
            return seeds.join(F.broadcast(self._seeds), "seed").select(
                *doc_columns, "crowded_lengths"
            )
        candidate_ids = self._keep(
            seeds.join(self._seeds, "seed", "semi").select("doc_id").distinct(),
            "suspects",
        )
        seeds = _seeds(
            documents.join(candidate_ids, "doc_id", "semi"), "doc_id", self._rule
        )
        return seeds.select(*doc_columns).join(self._seeds, "seed")

    def _comparisons(self, hits: DataFrame) -> DataFrame:
        return salted_join(hits, self._passages, ["seed"], "doc_id")

    def _known(self, hashes: DataFrame) -> DataFrame:
        return (
            F.broadcast(hashes)
            if hashes.count() <= self._max_broadcast_seeds
            else hashes
        )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _seeds(texts: DataFrame, key: str, rule: OverlapRule) -> DataFrame:
    """Emit a seed per word `position` and mask. Left-pads `words` with `rule.margin` empty strings to align slices."""
    n_words = F.size("words") - rule.margin
    positions = F.when(
        n_words >= rule.min_words,
        F.sequence(F.lit(0), n_words - (rule.window - rule.margin)),
    )

    def hash_seed(mask_id: int, mask: str) -> Column:
        offsets = [
            rule.margin + offset for offset, bit in enumerate(mask) if bit == "1"
        ]
        return F.xxhash64(
            F.lit(mask_id),
            *[F.get("words", F.col("position") + offset) for offset in offsets],
        )

    return (
        texts.select(
            key,
            F.concat(F.array_repeat(F.lit(""), rule.margin), _words()).alias("words"),
        )
        .withColumn("position", F.explode(positions))
        .withColumn(
            "seed",
            F.explode(
                F.array(
                    *[
                        hash_seed(mask_id, mask)
                        for mask_id, mask in enumerate(rule.masks)
                    ]
                )
            ),
        )
    )


def _explode_windows(contexts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode each seed context into one row per `shift` that yields a complete `window` of `length` words."""
    shifted = contexts.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(rule.margin)))
    )
    windows = shifted.withColumn(
        "window", F.slice("words", F.col("shift") + 1, "length")
    )
    return windows.filter(
        (F.size("window") == F.col("length")) & (F.get("window", 0) != "")
    )


def _extend_seeds(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Emit a row per window and combination of substitution positions, hashing the remaining words as `passage`."""
    min_matches = rule.window - rule.substitutions
    combos = [
        list(combinations(range(length), max(length - min_matches, 0)))
        for length in range(rule.window + 1)
    ]
    hashes = F.transform(
        "window", lambda word, offset: F.xxhash64("length", offset, word)
    )
    ignored_hashes = [
        F.coalesce(F.get("hashes", F.get("ignored", n)), F.lit(0))
        for n in range(rule.substitutions)
    ]
    return (
        windows.withColumn("hashes", hashes)
        .withColumn(
            "whole",
            F.aggregate(
                "hashes", F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b)
            ),
        )
        .withColumn(
            "ignored",
            F.explode(
                F.expr(sql_array_literal(combos, "ARRAY<ARRAY<ARRAY<INT>>>"))[
                    F.col("length")
                ]
            ),
        )
        .withColumn(
            "passage",
            reduce(lambda a, b: a.bitwiseXOR(b), ignored_hashes, F.col("whole")),
        )
    )


def _seed_context(rule: OverlapRule) -> Column:
    """Return the slice of words spanning every window that can contain the seed."""
    return F.slice("words", F.col("position") + 1, rule.margin + rule.window).alias(
        "words"
    )


def _substitution_cost(
    doc_word: Column, item_word: Column, rule: OverlapRule
) -> Column:
    """Return 0 for equal words and 1 for a substitution. Positions outside either text disqualify their windows."""
    return F.when(
        (doc_word != "") & (item_word != ""), (doc_word != item_word).cast("int")
    ).otherwise(rule.window)


def _overlapping_windows(rule: OverlapRule) -> Column:
    max_substitutions = F.greatest(
        F.col("length") - rule.window + rule.substitutions, F.lit(0)
    )

    def is_overlap(shift: Column) -> Column:
        substitutions = F.aggregate(
            F.slice("differences", shift + 1, "length"), F.lit(0), lambda a, b: a + b
        )
        return (shift + F.col("length") <= F.size("differences")) & (
            substitutions <= max_substitutions
        )

    return F.filter(F.sequence(F.lit(0), F.lit(rule.margin)), is_overlap)
