"""String helpers that match the warehouse's collation, which ignores case and trailing spaces."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from weighbridge.functions.columns import ColumnOrName


def fold(text: ColumnOrName) -> Column:
    """Lowercase text and trim trailing spaces. Leading and non-breaking spaces are preserved."""
    return F.lower(F.rtrim(text))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.rtrim(text), F.lit("")) == ""


def sql_string_literal(value: str | None) -> str:
    """Build a SQL string literal. Hex encoding prevents quotes, backslashes and `${...}` from being interpreted."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w ]*", value)
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )


def sql_array_literal(values: list, data_type: str) -> str:
    """Build a SQL array literal. It is a single plan node regardless of size, decoded once by the optimiser."""
    return f"from_json({sql_string_literal(json.dumps(values, separators=(',', ':')))}, '{data_type}')"
