"""Refresh timestamp helpers. All values are timezone-naive, so results don't depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_TIMEZONE = "America/Los_Angeles"


def local_time(utc: Column, zone: str = REPORT_TIMEZONE) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def legacy_local_time(utc: Column) -> Column:
    """Convert UTC to Pacific time using the legacy rule, which switches at 01:00 UTC and ends DST a month early."""
    is_dst = utc.between(
        _legacy_dst_transition(utc, month=3), _legacy_dst_transition(utc, month=10)
    )
    return utc - F.when(is_dst, F.expr("INTERVAL 7 HOURS")).otherwise(
        F.expr("INTERVAL 8 HOURS")
    )


def time_of_day(timestamp: Column) -> Column:
    """Format the time as 24-hour HH:mm:ss. `date_format` would shift times in the session time zone's DST gap."""
    return F.substring(F.substring_index(timestamp.cast("string"), " ", -1), 1, 8)


def refresh_timestamp_columns(timestamp: Column) -> list[Column]:
    """Return the `refreshed_at`, `refresh_date` and `refresh_time` columns for a refresh timestamp."""
    return [
        timestamp.alias("refreshed_at"),
        timestamp.cast("date").alias("refresh_date"),
        time_of_day(timestamp).alias("refresh_time"),
    ]


def format_us_timestamp(timestamp: Column) -> Column:
    """The date and time in the form '3/7/2021 1:05:09 PM'."""
    hour = F.hour(timestamp)
    return F.concat(
        F.date_format(timestamp.cast("date"), "M/d/yyyy "),
        (hour + 11) % 12 + 1,
        F.substring(time_of_day(timestamp), 3, 6),
        F.when(hour < 12, " AM").otherwise(" PM"),
    )


def _legacy_dst_transition(utc: Column, month: int) -> Column:
    second_sunday = F.next_day(
        F.make_date(F.year(utc), F.lit(month), F.lit(7)), "Sunday"
    )
    return second_sunday.cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
