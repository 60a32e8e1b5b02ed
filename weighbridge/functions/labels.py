"""Display order, captions and subtitles for reports. Null parts of a caption render as empty strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from weighbridge.functions.clock import format_us_timestamp
from weighbridge.functions.columns import ColumnOrName, column
from weighbridge.period import CALENDAR

# Business-defined display order for accounts, groups and series.
ACCOUNT_ORDER = (
    "Waste Generation",
    "Fee and Tax",
    "Metro Tonnage",
    "Metro Loads",
    "Wet Allocation",
    "Com Enhancement",
)
GROUP_ORDER = ("Wet", "Dry", "Central", "South", "Metro", "Private")
SERIES_ORDER = (
    "Central",
    "South",
    "Metro",
    "Private",
    "MSW",
    "Res Organics",
    "Com Organics",
    "Clean wood",
    "Yard debris",
    "Staffed",
    "Automated",
    "Minimum",
    "Ashgrel",
    "Brindlemoor",
    "Corvath",
    "Dunmarrow",
    "Elsworn",
    "Farrowdeen",
    "Glimmet",
    "Special",
)
UNLISTED_RANK = 99

# Subtitle suffixes appended to the year label in single-year views.
OVERVIEW_SUBTITLE = " Actuals (AC) vs Prev Yr (PY) & Forecasts (FC)"
COMPONENTS_SUBTITLE = " Components: (PY, AC and FC)"
TREND_SUBTITLE = " X month: (AC, FC)"


def rank_by_list(
    label: ColumnOrName, order: Sequence[str], default: int | None = UNLISTED_RANK
) -> Column:
    """Return the label's 1-based position in `order`, or `default` if it is unlisted or null."""
    position = F.array_position(F.lit(list(order)), column(label))
    return F.when(position > 0, position).otherwise(default)


def year_label(year_type: ColumnOrName, year: ColumnOrName) -> Column:
    """Format a year label, e.g. 'FY2021'."""
    return F.concat(year_type, year)


def month_label(day: ColumnOrName) -> Column:
    """Format a month label, e.g. 'Jul 2015'."""
    return F.date_format(day, "MMM yyyy")


def subtitle(year: ColumnOrName, suffix: str) -> Column:
    """Build a single-year view's subtitle from the year label, if any, and `suffix`."""
    return F.concat_ws("", year, F.lit(suffix))


def history_subtitle(year_type: ColumnOrName) -> Column:
    """Build the completed-years view's subtitle, defaulting to fiscal unless calendar years are selected."""
    year_type_name = F.when(column(year_type) == CALENDAR, "Calendar").otherwise(
        "Fiscal"
    )
    return F.concat(F.lit("Previous "), year_type_name, F.lit(" Years: (AC, FC)"))


def drill_path(depth: ColumnOrName, *levels: ColumnOrName) -> Column:
    """Join the first `depth` hierarchy levels into a drill-down path, e.g. 'Account>Group>Series'."""
    segments = F.array(*[F.coalesce(level, F.lit("")) for level in levels])
    return F.array_join(F.slice(segments, 1, column(depth)), ">")


def date_range_caption(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Format the date range of actuals, e.g. 'Actuals: Jul 2015 - Oct 2021'."""
    return F.concat_ws(
        "",
        F.lit("Actuals: "),
        month_label(start_date),
        F.lit(" - "),
        month_label(end_date),
    )


def refresh_caption(timestamp: Column) -> Column:
    """A refresh time in the form 'Last refresh: 3/7/2021 1:05:09 PM'."""
    return F.concat_ws("", F.lit("Last refresh: "), format_us_timestamp(timestamp))
