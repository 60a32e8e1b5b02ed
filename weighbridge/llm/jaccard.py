"""Cluster near-duplicate documents with an exact Jaccard similarity join on their word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis (2012). Two similar sets must share one of their rarest
shingles, so documents are grouped by prefix and size, each pair of groups is filtered once, and only the remaining
candidates are expanded to their members and verified.

A large cluster of near-duplicates would still generate a quadratic number of pairs. An edge between already connected
documents cannot change the clusters, so the join runs in two passes: the first compares each group with a few leader
groups, and the second checks all candidate pairs still in different components. The clusters remain exact. Groups that
share a whole paragraph only need comparing on its rarest shingle, and most of the redundant comparisons are skipped.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle yields one shingle;
null or blank texts yield none and match nothing. Documents are deduplicated with `deduplicate_by_id`, and empty input
produces no rows. Texts are never truncated, and a task needs roughly 20 times a text's size in memory.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.corpus import deduplicate_by_id
from weighbridge.llm.shingles import PACK_BYTES, SKETCH_WORDS, build_shingle_profiles
from weighbridge.operators.graph import connected_components
from weighbridge.operators.joins import salted_join
from weighbridge.sources.scratch import Stage, stage, workspace

# Approximate number of groups per slice when a shingle's posting list is partitioned for comparison.
_GROUPS_PER_SLICE = 500


def jaccard_clusters(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Cluster documents by Jaccard similarity, returning `n_shingles` and `component_id` per document.

    `component_id` is the minimum id reachable through edges with a similarity of at least `threshold`. Each task holds
    the shingles of about `pack_bytes` of text in memory at a time.
    """
    return _compute_clusters(
        deduplicate_by_id(documents), shingle_words, threshold, pack_bytes
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the document with the minimum id in each cluster, preserving all columns."""
    documents = deduplicate_by_id(documents)
    clusters = _compute_clusters(documents, shingle_words, threshold, PACK_BYTES)
    duplicates = stage(
        clusters.filter("doc_id != component_id").select("doc_id"), "copies"
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "anti"
    )


def _compute_clusters(
    documents: DataFrame, shingle_words: int, threshold: float, pack_bytes: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold lies above 0 and at most at 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with workspace(documents.sparkSession) as keep:
        profiles = keep(
            build_shingle_profiles(
                documents, shingle_words, exact_threshold, pack_bytes
            ),
            "profiles",
        )
        components = keep(
            _GroupedPrefixJoin(profiles, exact_threshold, keep).components(),
            "components",
        )
        doc_keys = profiles.select(
            "doc_id", F.col("size").alias("n_shingles"), "set_key"
        )
        singletons = doc_keys.filter(F.isnull("set_key")).withColumn(
            "component_id", F.col("doc_id")
        )
        clustered = salted_join(
            doc_keys.filter(F.isnotnull("set_key")), components, ["set_key"], "doc_id"
        )
        return stage(singletons.unionByName(clustered).drop("set_key"), "clusters")


class _GroupedPrefixJoin:
    """Self-join of candidate documents. Identical sets collapse into one member, identified by their minimum id."""

    def __init__(self, profiles: DataFrame, threshold: Fraction, keep: Stage) -> None:
        self._threshold, self._keep = threshold, keep
        self._candidates = profiles.filter(F.isnotnull("set_key"))
        sets = self._candidates.groupBy("group_key", "set_key")
        self._members = keep(sets.agg(F.min("doc_id").alias("member")), "members")
        self._postings = keep(
            self._contested(keep(self._all_postings(), "postings")), "postings"
        )

    def components(self) -> DataFrame:
        """Return the `component_id` of each `set_key`."""
        initial_components = connected_components(
            self._verified(self._pairs_with_leaders())
        )
        members = self._keep(
            _with_component_ids(self._members, initial_components), "members"
        )
        edges = self._verified(self._pairs_across_components(members)).union(
            initial_components
        )
        return _with_component_ids(self._members, connected_components(edges)).select(
            "set_key", "component_id"
        )

    def _all_postings(self) -> DataFrame:
        """Build the inverted index, with one posting per group and prefix shingle.

        `rest` counts the set's shingles from this one onwards, and `previous` is the preceding shingle, if any.
        `sketch` is null for mixed groups, which contain more than one distinct set.
        """
        groups = self._candidates.groupBy("group_key").agg(
            *[F.first(name).alias(name) for name in ("size", "n_shared", "prefix")],
            F.when(F.min("set_key") == F.max("set_key"), F.first("sketch")).alias(
                "sketch"
            ),
        )
        exploded = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
        n_remaining = (F.col("n_shared") - F.col("place")).alias("rest")
        previous = F.get("prefix", F.col("place") - 1).alias("previous")
        return exploded.select(
            "shingle", "group_key", "size", "n_shared", "sketch", n_remaining, previous
        )

    def _contested(self, postings: DataFrame) -> DataFrame:
        """Keep postings whose shingle is in several sets' prefixes and that could still match the smallest such set.

        Each shingle's `leaders` are a group with the fewest rarer shingles and a group chosen pseudo-randomly by hash.
        """
        random_rank = F.xxhash64("shingle", "group_key")
        central_group = F.min_by(
            "group_key", F.struct(F.col("size") - F.col("rest"), random_rank)
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("n_groups"),
            F.bool_or(F.isnull("sketch")).alias("has_mixed_group"),
            F.min("size").alias("least_size"),
            F.array(central_group, F.min_by("group_key", random_rank)).alias("leaders"),
        )
        return (
            postings.join(
                self._keep(
                    shingle_stats.filter("n_groups > 1 OR has_mixed_group"), "shingles"
                ),
                "shingle",
            )
            .filter(self._suffices(F.col("rest"), F.col("size") + F.col("least_size")))
            .select(
                *postings.columns,
                "n_groups",
                F.array_contains("leaders", F.col("group_key")).alias("leads"),
            )
        )

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each member with the minimum-id member of its group, its nearest leader and its minimum-key leader."""
        group_leaders = (
            self._group_pairs(
                self._postings, self._postings.filter("leads"), ["shingle"]
            )
            .filter("a.group_key != b.group_key")
            .groupBy("a.group_key")
            .agg(
                F.array(
                    F.min_by("b.group_key", _min_symmetric_difference()),
                    F.min("b.group_key"),
                ).alias("leaders")
            )
        )
        leaders = F.array_distinct(
            F.array_append(F.coalesce("leaders", F.array()), F.col("group_key"))
        )
        min_ids = self._keep(
            self._members.groupBy("group_key")
            .agg(F.min("member"))
            .toDF("leader", "right"),
            "firsts",
        )
        return (
            self._members.join(group_leaders, "group_key", "left")
            .select(F.col("member").alias("left"), F.explode(leaders).alias("leader"))
            .join(min_ids, "leader")
        )

    def _pairs_across_components(self, members: DataFrame) -> DataFrame:
        """Generate all candidate pairs whose members are in different components.

        Within a shingle's posting list, `camp` identifies a subset of groups that need not be compared on that shingle:
        they are already in the same component, or they have the same previous shingle, so this is not their rarest
        common one. Only groups outside the largest subset probe the list, so pairs within it are never generated.
        """
        group_components = members.select("group_key", "component_id").distinct()
        postings = self._keep(
            self._postings.join(group_components, "group_key"), "postings"
        )
        subset_key = F.when(F.col("is_component"), F.col("component_id")).otherwise(
            F.col("previous")
        )
        joined = postings.join(
            self._keep(_find_largest_posting_groups(postings), "largest"), "shingle"
        )
        flagged = joined.select(
            *postings.drop("previous").columns,
            subset_key.eqNullSafe(F.col("camp")).alias("is_inside"),
        )
        flagged = self._keep(flagged, "postings")
        n_slices = F.ceil(F.col("n_groups") / _GROUPS_PER_SLICE)
        all_slices = F.explode(F.sequence(F.lit(0), n_slices - 1))
        probes = flagged.filter("NOT is_inside").withColumn("slice", all_slices)
        indexed = flagged.withColumn("slice", F.pmod(F.xxhash64("group_key"), n_slices))
        pairs = (
            self._group_pairs(indexed, probes, ["shingle", "slice"])
            .filter(
                "a.component_id < b.component_id OR (a.is_inside AND a.component_id > b.component_id)"
            )
            .select(
                *[
                    F.struct(f"{side}.group_key", f"{side}.component_id").alias(
                        f"{side}_part"
                    )
                    for side in "ab"
                ]
            )
            .distinct()
        )
        lookup = members.select(F.struct("group_key", "component_id"), "member")
        return pairs.join(lookup.toDF("a_part", "left"), "a_part").join(
            lookup.toDF("b_part", "right"), "b_part"
        )

    def _group_pairs(
        self, first: DataFrame, second: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Join postings as `a` and `b`, keeping the pairs that pass the length, position and sketch filters.

        If the join shingle is their rarest common one, the smaller `rest` is an upper bound on their overlap.
        """
        total_size = F.col("a.size") + F.col("b.size")
        return (
            first.alias("a")
            .join(second.alias("b"), keys)
            .filter(self._suffices(F.least("a.rest", "b.rest"), total_size))
            .filter(
                self._suffices(total_size - _min_symmetric_difference(), 2 * total_size)
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the (`left`, `right`) pairs that meet the threshold. Leaders are in many pairs, so joins are salted."""
        sets = self._candidates.select("doc_id", "size", "shared")
        joined = distinct_pairs = self._keep(
            pairs.filter("left != right").select("left", "right").distinct(), "pairs"
        )
        for side in ("left", "right"):
            side_sets = sets.toDF(side, f"{side}_size", f"{side}_shared")
            joined = salted_join(
                joined,
                side_sets,
                [side],
                F.xxhash64("left", "right"),
                counted=distinct_pairs,
            )
        overlap = F.size(F.array_intersect("left_shared", "right_shared")).cast(
            "bigint"
        )
        return joined.filter(
            self._suffices(overlap, F.col("left_size") + F.col("right_size"))
        ).select("left", "right")

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap and total size meet the threshold, in exact integer arithmetic."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator


def _find_largest_posting_groups(postings: DataFrame) -> DataFrame:
    """Find each shingle's largest subset of postings (`camp`) with the same component or the same previous shingle.

    Shingles whose largest subset contains all their postings are omitted.
    """
    subset_keys = F.expr(
        "stack(2, true, component_id, false, previous) AS (is_component, camp)"
    )
    # Drop nulls so that groups without a previous shingle don't count as sharing one.
    sizes = (
        postings.select("shingle", subset_keys)
        .dropna()
        .groupBy("shingle", "is_component", "camp")
        .count()
    )
    largest = F.max(F.struct("count", "is_component", "camp")).alias("largest")
    return (
        sizes.groupBy("shingle")
        .agg(
            largest,
            F.sum(F.when(F.col("is_component"), F.col("count"))).alias("n_postings"),
        )
        .filter("largest.count < n_postings")
        .select("shingle", "largest.is_component", "largest.camp")
    )


def _min_symmetric_difference() -> Column:
    """Return a lower bound on the size of the symmetric difference between the shingle sets of groups `a` and `b`.

    Each bit that differs between their sketches implies at least one shingle found in only one of them.
    """
    a_sketch = F.col("a.sketch")
    b_sketch = F.col("b.sketch")
    differing_bits = sum(
        F.bit_count(a_sketch[word].bitwiseXOR(b_sketch[word]))
        for word in range(SKETCH_WORDS)
    )
    n_unshared = (
        F.col("a.size") - F.col("a.n_shared") + F.col("b.size") - F.col("b.n_shared")
    )
    return n_unshared + F.coalesce(differing_bits, F.lit(0))


def _with_component_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.join(
        components.withColumnRenamed("node", "member"), "member", "left"
    )
    return joined.select(
        *members.columns, F.coalesce("component", "member").alias("component_id")
    )
