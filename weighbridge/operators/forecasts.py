"""Select the forecast vintage that governs each fiscal year, and map its values to leaf series."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.period import FISCAL_START_MONTH

# A vintage is governing if its name contains one of these keywords (case-insensitive).
GOVERNING_WORDS = ("annual", "fall")


def with_effective_windows(
    vintages: DataFrame, keywords: Sequence[str] = GOVERNING_WORDS
) -> DataFrame:
    """Add `window_start` and `window_end`, which are null for non-governing vintages.

    A governing vintage that starts in year Y is effective from 1 July Y+1 through 1 June Y+2. The window ends on
    1 June because forecasts are dated the first of their month.
    """
    is_governing = F.lower("vintage_name").rlike("|".join(map(re.escape, keywords)))
    next_july = F.add_months(F.trunc("start_date", "year"), 11 + FISCAL_START_MONTH)
    start = F.when(is_governing, next_july)
    return vintages.withColumns(
        {"window_start": start, "window_end": F.add_months(start, 11)}
    )


def get_governing_vintages(
    vintages: DataFrame, keywords: Sequence[str] = GOVERNING_WORDS
) -> DataFrame:
    """Return the governing vintages with their effective window and the `fiscal_year` it covers."""
    governing = with_effective_windows(vintages, keywords).filter(
        F.isnotnull("window_start")
    )
    return governing.withColumn("fiscal_year", F.year("window_end"))


def is_in_window() -> Column:
    """Check whether a forecast row, joined to its vintage, is dated within that vintage's effective window."""
    return F.col("forecast_date").between(F.col("window_start"), F.col("window_end"))


def filter_effective_forecasts(forecasts: DataFrame, vintages: DataFrame) -> DataFrame:
    """Keep forecast rows dated within their vintage's effective window. Vintages that share a window are all kept."""
    return (
        forecasts.join(get_governing_vintages(vintages), "vintage_id")
        .filter(is_in_window())
        .select(*forecasts.columns)
    )


def map_codes(forecasts: DataFrame, code_map: DataFrame) -> DataFrame:
    """Join each row to every leaf its source code maps to, adding the leaf's id and path. Drops unmapped codes."""
    return forecasts.join(code_map, "source_code")


def filter_mapped_forecasts(forecasts: DataFrame, code_map: DataFrame) -> DataFrame:
    """Keep rows whose source code maps to a leaf, without fan-out, so they can be aggregated before `map_codes`."""
    return forecasts.join(code_map, "source_code", "left_semi")
