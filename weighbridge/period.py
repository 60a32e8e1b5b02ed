"""The reporting date and the date ranges derived from it.

Transformations take a `Period` instead of reading the system clock, so all stages of a run use the same open month
and any past nightly run can be reproduced.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

FISCAL_START_MONTH = 7

# Year types and their start months. A year is labelled by the calendar year in which it ends.
CALENDAR = "CY"
FISCAL = "FY"
START_MONTHS = {CALENDAR: 1, FISCAL: FISCAL_START_MONTH}

ONE_DAY = timedelta(days=1)


class DateRange(NamedTuple):
    """A date range, inclusive at both ends."""

    first: date
    last: date

    def overlap(self, other: DateRange) -> DateRange:
        """Return the intersection of the two ranges. If they are disjoint, `last` precedes `first`."""
        return DateRange(max(self.first, other.first), min(self.last, other.last))


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is `months` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def months_to_new_year(start_month: int) -> int:
    """Return the month offset that aligns a year starting in `start_month` with its calendar year."""
    return (13 - start_month) % 12


def year_span(year: int, year_type: str = FISCAL) -> DateRange:
    """Return the date range of a calendar or fiscal year."""
    year_start = shift_month(
        date(year, 1, 1), -months_to_new_year(START_MONTHS[year_type])
    )
    return DateRange(year_start, shift_month(year_start, 12) - ONE_DAY)


@dataclass(frozen=True)
class Period:
    """The reporting date of a run and the earliest date with reliable actuals."""

    today: date
    first_actual: date = date(2015, 7, 1)

    @property
    def open_month(self) -> date:
        """First day of the current reporting month, whose actuals are still incomplete."""
        return shift_month(self.today, 0)

    @property
    def last_closed_month(self) -> date:
        """First day of the month before the open month."""
        return shift_month(self.today, -1)

    @property
    def closed(self) -> DateRange:
        """Date range of the actuals included in the ledger."""
        return DateRange(self.first_actual, self.open_month - ONE_DAY)

    def year(self, year_type: str = FISCAL) -> int:
        """Return the calendar or fiscal year of the reporting date."""
        return shift_month(self.today, months_to_new_year(START_MONTHS[year_type])).year

    def open_year(self, year_type: str = FISCAL) -> DateRange:
        """Return the date range of the calendar or fiscal year containing the reporting date."""
        return year_span(self.year(year_type), year_type)

    def prior_year(self, year_type: str = FISCAL) -> DateRange:
        """Return the date range of the latest completed calendar or fiscal year."""
        return year_span(self.year(year_type) - 1, year_type)

    def year_to_date(self, year_type: str = FISCAL) -> DateRange:
        """Return the range from the start of the open year through the reporting date."""
        return DateRange(self.open_year(year_type).first, self.today)

    def prior_year_to_date(self, year_type: str = FISCAL) -> DateRange:
        """Return the prior-year range with the same number of elapsed days. A leap day shifts the end date."""
        prior_range = self.prior_year(year_type)
        elapsed = self.today - self.open_year(year_type).first
        return DateRange(
            prior_range.first, min(prior_range.first + elapsed, prior_range.last)
        )

    def as_note(self) -> dict[str, str]:
        """Serialize the period to the metadata stored with published tables."""
        return {
            "today": self.today.isoformat(),
            "first_actual": self.first_actual.isoformat(),
        }

    @classmethod
    def from_note(cls, metadata: dict[str, str]) -> Period:
        """Deserialize a period from the metadata produced by `as_note`."""
        return cls(
            date.fromisoformat(metadata["today"]),
            date.fromisoformat(metadata["first_actual"]),
        )


# Reporting date of the standard warehouse extract. Scheduled runs pass their own period.
DEFAULT_PERIOD = Period(date(2021, 11, 3))
