"""Exchange ledgers with other systems as CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weighbridge.inputs import read_csv_rows, read_ledger
from weighbridge.sources.ledger_csv import read_export, write_export
from weighbridge.sources.schemas import LEDGER_COLUMNS
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Sources


def export_ledger_csv(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Export the ledger as Windows-1252 CSV files for downstream systems.

    Each export is written to a new folder, which replaces the store's previous `ledger_csv` once it is complete.
    Returns the data read back from the files, so it reflects the loss of line breaks, empty strings and unsupported
    characters.
    """
    store = Store(spark, target)
    folder = store.write_files(
        "ledger_csv", partial(write_export, read_ledger(spark, sources))
    )
    store.commit()
    return read_export(spark, folder)


def import_ledger_csv(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Import CSV exports into the typed `ledger` table, one row per data line.

    Reads from `csv_folder` if given, otherwise from `ledger_lines`. Unparseable dates and amounts become null and
    their rows are kept; `ledger_csv_faults` reports the affected lines.
    """
    store = Store(spark, target)
    store.write(
        "ledger",
        read_csv_rows(spark, sources, csv_folder).select("file_id", *LEDGER_COLUMNS),
    )
    store.commit()
    return store.read("ledger")
