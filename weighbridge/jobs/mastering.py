"""Build a master list of reporting entities from both source systems, which spell names inconsistently."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weighbridge.inputs import read_rules
from weighbridge.operators import names
from weighbridge.operators.actuals import ACTUAL_SOURCES, source_rows
from weighbridge.session import run_concurrently
from weighbridge.sources.scratch import stage
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Sources, read_table


def publish_entity_master(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Publish a conformed entity dimension for deliveries and fees, and link the source rows to it.

    Names that differ only in case or whitespace resolve to the same entity. Returns the `entities` table, with one row
    per `master_key`; `misfiled_rows` counts the rows that would be classified differently under the entity's most
    frequent name. The same commit publishes `spellings`, which maps each raw name to its key, and two tables per
    source: `NAME` (rows with their key) and `NAME_quarantine` (rows without a name). The key is derived from the name,
    so assigning it needs no join.
    """
    store = Store(spark, target)
    rules = read_rules(spark, sources)
    tables = {table: read_table(spark, sources, table) for table in ACTUAL_SOURCES}

    def write_dimension() -> None:
        profiles = stage(names.build_row_profiles(source_rows(tables)), "profiles")
        store.write("spellings", names.build_spelling_table(profiles))
        store.write(
            "entities",
            names.with_misclassified_rows(
                names.build_master_table(store.read("spellings")), profiles, rules
            ),
        )

    writes = [write_dimension]
    key = names.master_key("entity")
    for table, df in tables.items():
        writes.append(
            partial(
                store.write,
                table,
                df.filter(names.has_name("entity")).withColumn("master_key", key),
            )
        )
        quarantine_df = df.filter(~names.has_name("entity")).hint("rebalance")
        writes.append(partial(store.write, f"{table}_quarantine", quarantine_df))
    run_concurrently(spark, *writes)
    store.commit(rules=rules.fingerprint)
    return store.read("entities")
