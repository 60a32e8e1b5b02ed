"""CLI for reports, jobs and streams. Each is a subcommand whose options are its function's keyword parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from weighbridge.catalog import Query, discover_queries
from weighbridge.period import DEFAULT_PERIOD, Period
from weighbridge.session import build_session
from weighbridge.sources.schemas import SCHEMAS
from weighbridge.sources.store import Store
from weighbridge.sources.tables import (
    CatalogTable,
    DatabaseTable,
    Location,
    locate,
    write_table,
)
from weighbridge.streaming.sinks import AVAILABLE_NOW, TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("weighbridge").setLevel(logging.INFO)
    result_df = run(build_session(), arguments)
    if arguments.output:
        write_table(result_df, _parse_location(arguments.output))
    elif arguments.show:
        result_df.show(arguments.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query."""
    parser = argparse.ArgumentParser(
        "weighbridge", description="Weigh actuals against forecasts and the prior year."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, query in sorted(discover_queries().items()):
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--sources", metavar="FOLDER", help="holds each input table as NAME.parquet"
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            type=_parse_table_location,
            metavar="NAME=LOCATION",
            help="one table's own location: a Parquet path, catalog:TABLE, jdbc:URL#TABLE or store:ROOT#TABLE",
        )
        subparser.add_argument(
            "--output", metavar="LOCATION", help="save the result as a new table there"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        for parameter, kind in _get_option_types(query).items():
            _add_option(
                subparser,
                parameter,
                kind,
                inspect.signature(query).parameters[parameter].default,
            )
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the selected query with the parsed options."""
    sources = (
        {table: locate(arguments.sources, table) for table in SCHEMAS}
        if arguments.sources
        else {}
    )
    sources |= {
        table: _resolve_source(spark, location) for table, location in arguments.table
    }
    options = {
        name: _get_option_value(arguments, name, kind)
        for name, kind in _get_option_types(arguments.query).items()
    }
    return arguments.query(spark, sources, **options)


def _get_option_types(query: Query) -> dict[str, Any]:
    return {
        name: kind
        for name, kind in get_type_hints(query).items()
        if name not in ("spark", "sources", "return")
    }


def _add_option(
    subparser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if kind is Period:
        date_kwargs = {"type": date.fromisoformat, "metavar": "DATE"}
        subparser.add_argument(
            "--today",
            default=date.today(),
            help="the day to report on (default: today)",
            **date_kwargs,
        )
        subparser.add_argument(
            "--first-actual",
            default=DEFAULT_PERIOD.first_actual,
            help="first trusted date",
            **date_kwargs,
        )
    elif kind is TriggerConfig:
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            default=AVAILABLE_NOW.files_per_batch,
            metavar="FILES",
        )
        subparser.add_argument(
            "--interval",
            help="keep running, with a batch every '5 minutes' or the like",
        )
        subparser.add_argument(
            "--keep-versions",
            type=int,
            default=AVAILABLE_NOW.keep_versions,
            metavar="VERSIONS",
        )
    elif name == "target":
        subparser.add_argument(
            flag, required=True, metavar="FOLDER", help="where the tables are published"
        )
    elif kind is bool:
        subparser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help=f"default: {default}",
        )
    elif get_origin(kind) is Sequence:
        subparser.add_argument(
            flag, nargs="+", type=_get_type_parser(get_args(kind)[0]), default=default
        )
    else:
        [scalar_type] = [
            type_arg
            for type_arg in get_args(kind) or [kind]
            if type_arg is not NoneType
        ]
        subparser.add_argument(
            flag,
            type=_get_type_parser(scalar_type),
            default=default,
            help=default and f"default: {default}",
        )


def _get_type_parser(kind: type) -> Callable[[str], Any]:
    return kind.fromisoformat if issubclass(kind, date) else kind


def _get_option_value(arguments: argparse.Namespace, name: str, kind: Any) -> Any:
    if kind is Period:
        return Period(arguments.today, arguments.first_actual)
    if kind is TriggerConfig:
        return TriggerConfig(
            arguments.files_per_batch, arguments.interval, arguments.keep_versions
        )
    return getattr(arguments, name)


def _parse_table_location(text: str) -> tuple[str, str]:
    table, _, location = text.partition("=")
    if table not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION with a name among {', '.join(SCHEMAS)}"
        )
    return table, location


def _resolve_source(spark: SparkSession, text: str) -> Location:
    if text.startswith("store:"):
        root, _, table = text.removeprefix("store:").rpartition("#")
        return Store(spark, root).read(table)
    return _parse_location(text)


def _parse_location(text: str) -> str | CatalogTable | DatabaseTable:
    if text.startswith("catalog:"):
        return CatalogTable(text.removeprefix("catalog:"))
    if text.startswith("jdbc:"):
        url, _, table = text.rpartition("#")
        return DatabaseTable(url, table)
    return text
