"""Example-based tests for report edge cases that random data rarely covers."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import make_source_dfs, rows_of
from weighbridge.period import shift_month
from weighbridge.plans import (
    entities,
    families,
    forecasting,
    intake,
    monitoring,
    variance,
)

JANUARY = date(2021, 1, 1)


def make_entry(scenario, entry_date, amount, series="S", group="G", series_id="A1a"):
    return scenario, entry_date, series_id, "Account", group, series, float(amount)


def months(actuals, forecast=100, first=JANUARY):
    """Build consecutive monthly actual and forecast entries for one series; None omits that month's actual."""
    dates = [shift_month(first, offset) for offset in range(len(actuals))]
    actual_rows = [
        make_entry("AC", day, amount)
        for day, amount in zip(dates, actuals, strict=True)
        if amount is not None
    ]
    return actual_rows + [make_entry("FC", day, forecast) for day in dates]


def make_delivery(entity, tons=1.0):
    return 1, 2021, 1, "Wet MSW", entity, None, tons, datetime(2021, 2, 1)


def test_tied_variances_are_ranked_by_name_with_share_of_total_variance(spark):
    names = [("b", "x"), ("a", "y"), ("a", None), ("B", "z")]
    amounts = {"AC": 15, "FC": 10}
    entries = [
        make_entry(scenario, JANUARY, amounts[scenario], series, group)
        for group, series in names
        for scenario in amounts
    ]
    drivers_df = variance.top_variance_drivers(
        spark, make_source_dfs(spark, ledger_entries=entries), top=3
    )
    assert rows_of(drivers_df, "driver_rank", "group_name", "series", "share") == [
        (1, "B", "z", 0.25),
        (2, "a", None, 0.25),
        (3, "a", "y", 0.25),
    ]


def test_variance_ignores_floating_point_error(spark):
    entries = [
        make_entry("AC", JANUARY, 0.1),
        make_entry("AC", JANUARY, 0.2),
        make_entry("FC", JANUARY, 0.3),
    ]
    assert variance.top_variance_drivers(
        spark, make_source_dfs(spark, ledger_entries=entries)
    ).isEmpty()


def test_prior_year_bridge_distinguishes_zero_from_missing(spark):
    prior_year = {"grew": 10, "fell to zero": 7, "lost": 5}
    current_year = {"grew": 14, "fell to zero": 0, "new": 3}
    entries = [
        make_entry("AC", date(2020, 1, 1), amount, series)
        for series, amount in prior_year.items()
    ]
    entries += [
        make_entry("AC", JANUARY, amount, series)
        for series, amount in current_year.items()
    ]
    bridge_df = variance.prior_year_bridge(
        spark, make_source_dfs(spark, ledger_entries=entries)
    ).filter("fiscal_year = 2021")
    bridge_columns = (
        "py",
        "new_amount",
        "growth_amount",
        "decline_amount",
        "lost_amount",
        "ac",
    )
    assert rows_of(bridge_df, *bridge_columns) == [(22, 3, 4, -7, -5, 17)]


def test_missing_or_zero_variance_month_ends_streak(spark):
    sources = make_source_dfs(
        spark, ledger_entries=months([101, 101, None, 101, 101, 100, 101, 99, 98, 97])
    )
    assert rows_of(monitoring.variance_streaks(spark, sources)) == [
        ("A1a", date(2021, 8, 1), date(2021, 10, 1), "under", 3, -6, True)
    ]


def test_gaps_start_after_first_actual_and_zero_counts_as_reported(spark):
    sources = make_source_dfs(
        spark, ledger_entries=months([None, 5, None, None, 0, None])
    )
    assert rows_of(
        monitoring.actuals_gaps(spark, sources),
        "first_month",
        "month_count",
        "still_open",
        "fc",
    ) == [
        (date(2021, 3, 1), 2, False, 200),
        (date(2021, 6, 1), 5, True, 100),
    ]


def test_drift_alarm_triggers_only_above_threshold_and_then_resets(spark):
    sources = make_source_dfs(spark, ledger_entries=months([115] * 7 + [40]))
    assert rows_of(monitoring.forecast_drift_alarms(spark, sources)) == [
        ("A1a", date(2021, 6, 1), 1, "over", pytest.approx(0.6)),
        ("A1a", date(2021, 8, 1), 2, "under", pytest.approx(0.55)),
    ]


def test_baseline_extrapolates_exact_trend_despite_missing_months(spark):
    true_values = [50 + 2 * offset + 9 * (offset % 12 == 5) for offset in range(48)]
    history = [
        None if offset % 7 == 3 else amount
        for offset, amount in enumerate(true_values[:36])
    ]
    sources = make_source_dfs(
        spark, ledger_entries=months(history + [0] * 12, first=date(2017, 7, 1))
    )
    predicted = rows_of(
        forecasting.baseline_forecast(spark, sources), "month_start", "baseline"
    )
    assert [baseline for _, baseline in predicted] == pytest.approx(true_values[36:])


def test_null_series_name_does_not_link_ids(spark):
    names = [
        ("c", "old"),
        ("b", "old"),
        ("b", "new"),
        ("a", "new"),
        ("a", None),
        ("z", None),
        ("y", "New"),
    ]
    entries = [
        make_entry("AC", JANUARY, 1, series, series_id=series_id)
        for series_id, series in names
    ]
    assert rows_of(
        families.series_lineage(spark, make_source_dfs(spark, ledger_entries=entries))
    ) == [
        *[(series_id, "a", 3, 5) for series_id in "abc"],
        ("y", "y", 1, 1),
        ("z", "z", 1, 1),
    ]


def test_entities_with_equal_tons_are_ranked_by_name(spark):
    deliveries = [
        make_delivery("b"),
        make_delivery("Ä"),
        make_delivery("A "),
        make_delivery("big", 5.0),
        make_delivery("refund", -1.0),
    ]
    ranked_df = entities.waste_generation_concentration(
        spark, make_source_dfs(spark, deliveries=deliveries)
    )
    assert rows_of(ranked_df, "entity_rank", "entity_key", "cumulative_share") == [
        (1, "big", 5 / 8),
        (2, "a", 6 / 8),
        (3, "b", 7 / 8),
        (4, "ä", 1),
    ]


def test_frequent_reporters_threshold_includes_exactly_one_percent(spark):
    deliveries = (
        [make_delivery("most")] * 197
        + [make_delivery("two")] * 2
        + [make_delivery("one"), make_delivery(None)]
    )
    reporters_df = intake.frequent_reporters(
        spark, make_source_dfs(spark, deliveries=deliveries)
    )
    assert rows_of(reporters_df) == [(2021, "most", 200, 197), (2021, "two", 200, 2)]
