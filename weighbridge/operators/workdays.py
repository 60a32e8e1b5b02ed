"""Business day calculations. A business day is a weekday (Monday to Friday) that is not a holiday."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.text import sql_array_literal

_EPOCH_WEEKDAY = date(1970, 1, 1).weekday()

# Days per BIGINT bitmask. 63 days is exactly nine weeks, so the same weekday mask applies to every block.
_BLOCK_DAYS = 63
_WEEKDAY_BITS = sum(
    1 << day for day in range(_BLOCK_DAYS) if (day + _EPOCH_WEEKDAY) % 7 < 5
)


class WorkCalendar:
    """Business day calendar built from a table with a `holiday_date` column. Duplicate and null dates are ignored.

    Holidays are encoded as a bitmap with one bit per day from the first holiday to the last, plus a cumulative count
    per block of days. This takes six blocks per year and at most 58,000 for years 1 to 9999, regardless of the number
    of holidays. Both arrays are embedded in the query plan as literals, so fact tables of any size need no join.
    """

    def __init__(self, holidays: DataFrame) -> None:
        valid_holidays = holidays.filter(
            F.year("holiday_date").between(date.min.year, date.max.year)
        )
        day_bit = F.expr(f"shiftleft(1L, pmod(unix_date(holiday_date), {_BLOCK_DAYS}))")
        mask_by_block = dict(
            valid_holidays.groupBy(F.floor(F.unix_date("holiday_date") / _BLOCK_DAYS))
            .agg(F.bit_or(day_bit))
            .collect()
        )
        # Pad each end with an empty block; out-of-range dates are clamped to these.
        self._blocks = range(
            min(mask_by_block, default=0) - 1, max(mask_by_block, default=0) + 2
        )
        masks = [mask_by_block.get(block, 0) for block in self._blocks]
        cumulative_holidays = list(
            accumulate(
                [(mask & _WEEKDAY_BITS).bit_count() for mask in masks], initial=0
            )
        )
        self._words, self._lost_before = (
            F.expr(sql_array_literal(values, "ARRAY<BIGINT>"))
            for values in (masks, cumulative_holidays)
        )

    def with_holiday_flag(self, df: DataFrame, day: Column) -> DataFrame:
        """Add an `is_holiday` column, which is also true for holidays that fall on a weekend."""
        block_index, bit_offset = self._locate(day)
        return df.withColumn(
            "is_holiday", F.bit_get(self._words[block_index], bit_offset) == 1
        )

    def with_business_days(
        self, df: DataFrame, output_col: str, start: Column, end: Column
    ) -> DataFrame:
        """Add `output_col` with the business day count from `start` to `end` inclusive, or 0 if `end` is earlier."""
        business_days = self._business_days_through(end) - self._business_days_through(
            start - 1
        )
        return df.withColumn(
            output_col, F.when(end < start, 0).otherwise(business_days)
        )

    def _business_days_through(self, day: Column) -> Column:
        block_index, bit_offset = self._locate(day)
        elapsed_holiday_bits = F.call_function(
            "shiftleft",
            self._words[block_index].bitwiseAND(_WEEKDAY_BITS),
            _BLOCK_DAYS - bit_offset,
        )
        return (
            count_weekdays_through(day)
            - self._lost_before[block_index]
            - F.bit_count(elapsed_holiday_bits)
        )

    def _locate(self, day: Column) -> tuple[Column, Column]:
        day_offset = F.unix_date(day) - self._blocks.start * _BLOCK_DAYS
        clamped_offset = F.least(
            F.greatest(day_offset, F.lit(0)), F.lit(len(self._blocks) * _BLOCK_DAYS - 1)
        )
        return (clamped_offset / _BLOCK_DAYS).cast("int"), clamped_offset % _BLOCK_DAYS


def count_weekdays_through(day: Column) -> Column:
    """Count weekdays (Monday to Friday) from an arbitrary origin up to and including `day`."""
    days_since_origin = F.unix_date(day) + _EPOCH_WEEKDAY + 1
    return F.floor(days_since_origin / 7) * 5 + F.least(
        F.pmod(days_since_origin, 7), F.lit(5)
    )
