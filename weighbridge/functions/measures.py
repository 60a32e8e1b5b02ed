"""Aggregates and variances over ledger rows.

Nulls are not treated as zero: a sum over no values is null, as is a ratio with a null or zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weighbridge.functions.columns import ColumnOrName, column

ACTUAL = "AC"
FORECAST = "FC"

# Differences that round to zero at this precision are floating-point noise and count as neither over nor under.
AMOUNT_DECIMALS = 4


def is_actual() -> Column:
    """Check whether a ledger row is an actual."""
    return F.col("scenario") == ACTUAL


def is_forecast() -> Column:
    """Check whether a ledger row is a forecast."""
    return F.col("scenario") == FORECAST


def is_compared() -> Column:
    """Check whether a ledger row is an actual or a forecast, rather than another scenario such as a budget."""
    return F.col("scenario").isin(ACTUAL, FORECAST)


def sum_where(condition: ColumnOrName, value: ColumnOrName = "amount") -> Column:
    """Sum `value` over the rows that match `condition`."""
    return F.sum(F.when(column(condition), column(value)))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def scenario_values() -> dict[str, Column]:
    """Return row-level expressions for `ac`, `fc` and `any_actuals`."""
    amount = F.col("amount")
    return {
        "ac": F.when(is_actual(), amount),
        "fc": F.when(is_forecast(), amount),
        "any_actuals": is_actual(),
    }


def scenario_aggregates() -> list[Column]:
    """Return the `ac`, `fc` and `any_actuals` aggregates. Actual rows with a null amount still set `any_actuals`."""
    is_actual_row = is_actual()
    return [
        sum_where(is_actual_row).alias("ac"),
        sum_where(is_forecast()).alias("fc"),
        F.max(is_actual_row).alias("any_actuals"),
    ]


def actual_date() -> Column:
    """Return `entry_date` for actuals and null for other scenarios."""
    return F.when(is_actual(), F.col("entry_date"))


def single_value_or_default(value: ColumnOrName, default: str | None = None) -> Column:
    """Aggregate a group to its only distinct value (including null), or `default` if there are several or none."""
    value_struct = F.struct(value)
    return F.when(F.min(value_struct) == F.max(value_struct), F.min(value)).otherwise(
        default
    )


def growth(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the relative change from `base` to `value`."""
    return F.try_divide(column(value) - column(base), base)


def variances() -> dict[str, Column]:
    """Return the absolute and relative variances of `ac` against `fc` and `py`."""
    return {
        "var_fc": F.col("ac") - F.col("fc"),
        "ratio_fc": growth("ac", "fc"),
        "var_py": F.col("ac") - F.col("py"),
        "ratio_py": growth("ac", "py"),
    }


def forecast_variance() -> Column:
    """Return `ac` minus `fc`, rounded to remove floating-point noise."""
    return F.round(F.col("ac") - F.col("fc"), AMOUNT_DECIMALS)


def direction(variance: Column) -> Column:
    """Return 'over' for a positive variance, 'under' for a negative one, and null otherwise."""
    return F.when(variance > 0, "over").when(variance < 0, "under")
