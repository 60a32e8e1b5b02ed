"""Declared schemas for all input tables. Schemas are never inferred from the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import StructType

_RULES_SCHEMA = {
    "rule_id": "bigint",
    "account": "string",
    "source_table": "string",
    "decides": "string",
    "material": "string",
    "entity": "string",
    "origin": "string",
    "revenue_type": "string",
    "rate_type": "string",
    "outcome": "string",
}

SCHEMAS = {
    "deliveries": {
        "delivery_id": "bigint",
        "report_year": "int",
        "report_month": "int",
        "material": "string",
        "entity": "string",
        "origin": "string",
        "tons": "double",
        "received_at": "timestamp_ntz",
    },
    "fees": {
        "fee_id": "bigint",
        "submission_date": "date",
        "entity": "string",
        "revenue_type": "string",
        "rate_type": "string",
        "units": "double",
        "received_at": "timestamp_ntz",
    },
    "vintages": {
        "vintage_id": "bigint",
        "vintage_name": "string",
        "start_date": "date",
    },
    "forecasts": {
        "vintage_id": "bigint",
        "source_code": "bigint",
        "forecast_date": "date",
        "series_value": "double",
    },
    "series_rules": _RULES_SCHEMA,
    "proposed_rules": _RULES_SCHEMA,
    "code_map": {
        "source_code": "bigint",
        "series_id": "string",
        "account": "string",
        "group_name": "string",
        "series": "string",
    },
    "ledger_entries": {
        "scenario": "string",
        "entry_date": "date",
        "series_id": "string",
        "account": "string",
        "group_name": "string",
        "series": "string",
        "amount": "double",
    },
    "ledger_lines": {"file_id": "bigint", "line_no": "bigint", "raw_line": "binary"},
    "holidays": {"holiday_date": "date", "holiday_name": "string"},
    "report_filters": {
        "filter_id": "bigint",
        "year_type": "string",
        "year_list": "array<int>",
        "account_list": "array<string>",
        "group_list": "array<string>",
        "series_list": "array<string>",
        "scenario": "string",
    },
    "refresh_runs": {
        "run_id": "bigint",
        "model_name": "string",
        "refreshed_utc": "timestamp_ntz",
    },
}

LEDGER_COLUMNS = tuple(SCHEMAS["ledger_entries"])

# Group and series labels repeat across accounts, so only the full path uniquely identifies a series.
PATH_COLUMNS = ("account", "group_name", "series")
MEMBER_COLUMNS = ("series_id", *PATH_COLUMNS)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def date_column(table: str) -> str | None:
    """Return the name of the table's date column, or None if it has none."""
    return next(
        (name for name, dtype in SCHEMAS[table].items() if dtype == "date"), None
    )


def check_schema(table: str, found: StructType) -> None:
    """Raise `SchemaMismatch` listing any declared columns missing or mistyped in `found`. Extra columns are allowed."""
    if errors := schema_faults(
        SCHEMAS[table],
        {field.name.lower(): field.dataType.simpleString() for field in found},
    ):
        raise SchemaMismatch(f"{table}: {errors}")


def schema_faults(declared: Mapping[str, str], found: Mapping[str, str]) -> str:
    """Return a message describing the missing or mistyped columns, or an empty string if there are none."""
    invalid = {
        name: dtype for name, dtype in declared.items() if found.get(name) != dtype
    }
    return "; ".join(
        f"{name} is {found.get(name, 'missing')}, expected {dtype}"
        for name, dtype in invalid.items()
    )
