"""Resolve spelling variants to a master entity, and find the rows that a variant causes to be misclassified.

Processing starts from *profiles*: the distinct combinations of the values that rules can test, each with its
`row_count`. This avoids skew: an entity with a third of all rows has no more profiles than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.columns import ColumnOrName
from weighbridge.functions.measures import zero_if_null, sum_where
from weighbridge.functions.text import fold
from weighbridge.operators.rule_matching import CONDITION_COLUMNS
from weighbridge.operators.rules import RuleSet

# Tabs, line breaks, spaces and non-breaking spaces.
_WHITE_SPACE = r"\t-\r \u00A0"

_ROW_COUNT_COLUMNS = {"deliveries": "delivery_rows", "fees": "fee_rows"}
_PROFILE_COLUMNS = ("source_table", *CONDITION_COLUMNS)


def has_name(entity: ColumnOrName) -> Column:
    """Check whether the entity name contains a non-whitespace character."""
    return F.rlike(entity, F.lit(f"[^{_WHITE_SPACE}]")).eqNullSafe(True)


def normalise_name(entity: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim the name."""
    return F.trim(F.regexp_replace(entity, f"[{_WHITE_SPACE}]+", " "))


def master_key(entity: ColumnOrName) -> Column:
    """Return the entity's match key: its normalised name in lower case. Accents and punctuation are preserved."""
    return F.lower(normalise_name(entity))


def build_row_profiles(source_rows: DataFrame) -> DataFrame:
    """Aggregate the source rows that have an entity name into profiles, and add their `master_key`."""
    profiles = (
        source_rows.filter(has_name("entity"))
        .groupBy(*_PROFILE_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )
    return profiles.withColumn("master_key", master_key("entity"))


def build_spelling_table(profiles: DataFrame) -> DataFrame:
    """Return one row per raw `entity` spelling, with its `master_key` and its row count in each source."""
    source = F.col("source_table")
    counts = [
        zero_if_null(sum_where(source == table, "row_count")).alias(name)
        for table, name in _ROW_COUNT_COLUMNS.items()
    ]
    return profiles.groupBy("entity", "master_key").agg(*counts)


def build_master_table(spellings: DataFrame) -> DataFrame:
    """Return one row per `master_key`. `entity_name` is its most frequent normalised name; sort order breaks ties."""
    counts = [
        F.sum(name).alias(name)
        for name in ("spelling_count", *_ROW_COUNT_COLUMNS.values())
    ]
    by_name = spellings.withColumn("spelling_count", F.lit(1)).groupBy(
        "master_key", normalise_name("entity").alias("name")
    )
    most_frequent = F.min_by(
        "name", F.struct(-sum(map(F.col, _ROW_COUNT_COLUMNS.values())), "name")
    )
    return (
        by_name.agg(*counts)
        .groupBy("master_key")
        .agg(most_frequent.alias("entity_name"), *counts)
    )


def with_misclassified_rows(
    masters: DataFrame, profiles: DataFrame, rules: RuleSet
) -> DataFrame:
    """Add `misfiled_rows`: those that would be kept by other accounts, or get another id, under the master's name."""
    joined = profiles.join(masters.select("master_key", "entity_name"), "master_key")
    variants = joined.filter(fold("entity") != fold("entity_name")).withColumn(
        "profile", F.struct(*_PROFILE_COLUMNS)
    )
    classified = rules.classify(
        variants.withColumn("entity", F.explode(F.array("entity", "entity_name")))
    )
    profile_keys = ["master_key", "profile", "row_count"]
    mismatches = (
        classified.groupBy(*profile_keys, "account", "series_id")
        .count()
        .filter("count = 1")
    )
    misclassified = mismatches.select(*profile_keys).distinct().groupBy("master_key")
    counts = misclassified.agg(F.sum("row_count").alias("misfiled_rows"))
    return masters.join(counts, "master_key", "left").fillna(0, "misfiled_rows")
