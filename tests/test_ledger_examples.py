"""Example-based tests for reports and jobs that read a stored ledger."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import assert_rows, make_source_dfs
from weighbridge import Store
from weighbridge.jobs import consolidation, publishing, serving
from weighbridge.operators.pages import build_viewer_pages
from weighbridge.operators.star import StarModel
from weighbridge.period import DEFAULT_PERIOD, shift_month
from weighbridge.plans import calendars, dashboard, model, monitoring, variance, viewers

JULY = date(2020, 7, 1)


def make_entry(
    scenario, day, amount, series="Central", series_id="C", group="Wet", account="Waste"
):
    return scenario, day, series_id, account, group, series, amount


def months(actuals, first=JULY):
    """Build consecutive monthly entries for one series, pairing each actual with a forecast of 100."""
    days = [shift_month(first, offset) for offset in range(len(actuals))]
    actual_entries = [
        make_entry("AC", day, amount) for day, amount in zip(days, actuals, strict=True)
    ]
    return actual_entries + [make_entry("FC", day, 100.0) for day in days]


LEDGER = [
    make_entry("AC", date(2019, 7, 1), 1.0),
    make_entry("AC", JULY, 2.0),
    make_entry("FC", JULY, 5.0),
    make_entry("AC", date(2021, 1, 15), 4.0),
    make_entry("FC", date(2021, 1, 1), 3.0),
    make_entry("FC", JULY, 16.0, None, "U"),
    make_entry("BU", JULY, 32.0, "South", "S", "Dry"),
]
FILTERS = [
    (1, "FY", [2021, 2021], None, [], None, None),
    (2, "CY", [2021, 2022], ["Waste"], ["Wet"], ["Central"], "FC"),
    (3, None, None, None, ["Wet", "Wet"], [None], None),
    (4, "FY", None, ["Unknown"], None, ["Central"], None),
]


@pytest.fixture
def ledger(spark):
    """Return a factory that builds sources from ledger entries (default LEDGER), FILTERS and any extra tables."""
    return lambda entries=LEDGER, **tables: make_source_dfs(
        spark, ledger_entries=entries, report_filters=FILTERS, **tables
    )


def test_measures_are_computed_per_viewer_filter(spark, ledger):
    assert_rows(
        viewers.filter_measures(spark, ledger()),
        "filter_id total ac fc py ac_completed fc_completed any_actuals",
        (1, 62.0, 6.0, 24.0, 1.0, 6.0, 24.0, 1),
        (2, 3.0, 4.0, 3.0, 2.0, None, None, 0),
        (3, 16.0, None, 16.0, None, None, None, 0),
        (4, None, None, None, None, None, None, 0),
    )


def test_titles_are_generated_per_viewer_filter(spark, ledger):
    assert_rows(
        viewers.filter_titles(spark, ledger()),
        "filter_id drill_path trend_title history_title",
        (1, "Waste", "FY2021 X month: (AC, FC)", "Previous Fiscal Years: (AC, FC)"),
        (
            2,
            "Waste>Wet>Central",
            " X month: (AC, FC)",
            "Previous Calendar Years: (AC, FC)",
        ),
        (3, "Waste>Wet>", " X month: (AC, FC)", "Previous Fiscal Years: (AC, FC)"),
        (4, "All", " X month: (AC, FC)", "Previous Fiscal Years: (AC, FC)"),
    )


def test_pages_are_served_from_published_model(spark, ledger, target):
    sources = ledger(
        [*LEDGER, make_entry("AC", date(2030, 1, 1), 64.0, series_id=None)]
    )
    assert_rows(
        serving.serve_viewer_report_pages(
            spark, sources, target, refreshed_at=datetime(2021, 10, 20, 12), compat=True
        ),
        "filter_id page period_no ac fc py",
        (1, "overview", 0, 6.0, 24.0, 1.0),
        (1, "trend", 1, 2.0, 21.0, None),
        (1, "trend", 7, 4.0, 3.0, None),
        (1, "history", 2021, 6.0, 24.0, None),
        (2, "overview", 0, 4.0, 3.0, 2.0),
        (2, "trend", 1, 4.0, 3.0, None),
        (3, "overview", 0, None, 16.0, None),
        (3, "trend", 1, None, 16.0, None),
    )
    assert_rows(Store(spark, target).read("refresh"), "refresh_time", ("04:00:00",))
    assert_rows(
        Store(spark, target).read("quarantine"), "amount reason", (64.0, "null_id")
    )
    assert_rows(
        serving.serve_selection_pages(
            spark, {}, target, year_type="CY", years=[2020], series=["Central", None]
        ),
        "page series period_no ac fc py",
        ("components", None, 0, None, 16.0, None),
        ("components", "Central", 0, 2.0, 5.0, 1.0),
        ("overview", None, 0, 2.0, 21.0, 1.0),
        ("trend", None, 7, 2.0, 21.0, None),
        ("history", None, 2020, 2.0, 21.0, None),
    )


def test_unset_account_filter_returns_each_matching_account_once(spark):
    day = date(2021, 3, 1)
    entries = [
        *[("AC", day, "twice", "A", "Wet", None, 1.0)] * 2,
        ("AC", day, "same path", "A", "Wet", None, 4.0),
        ("AC", day, "other account", "B", "Wet", "Central", 8.0),
        ("AC", day, "no amount", "C", "Dry", "Central", None),
        ("AC", day, None, "A", "Wet", None, 16.0),
    ]
    filters = [
        {"filter_id": 1},
        {"filter_id": 2, "group_list": ["Wet", "Wet"]},
        {"filter_id": 3, "series_list": [None]},
        {
            "filter_id": 4,
            "account_list": ["B", "C", None],
            "series_list": ["Central", None],
        },
        {"filter_id": 5, "account_list": [], "group_list": ["Dry"]},
    ]
    sources = make_source_dfs(spark, ledger_entries=entries, report_filters=filters)
    # This model keeps the row with a null ID in the fact table, mapped to the blank dimension member.
    star_model = StarModel.from_ledger(sources["ledger_entries"], DEFAULT_PERIOD)
    assert_rows(
        build_viewer_pages(
            star_model, sources["report_filters"], DEFAULT_PERIOD
        ).filter("page = 'overview'"),
        "filter_id account ac",
        (1, None, 16.0),
        (1, "A", 6.0),
        (1, "B", 8.0),
        (2, "A", 6.0),
        (2, "B", 8.0),
        (3, None, 16.0),
        (3, "A", 6.0),
        (4, "B", 8.0),
    )


def test_selection_prunes_partitions_to_selected_and_prior_year(
    spark, ledger, tmp_path
):
    entries = [
        make_entry("AC", date(year, 1, 1), float(year)) for year in range(2017, 2022)
    ]
    serving.serve_selection_pages(spark, ledger(entries), str(tmp_path))
    pruned_files = [
        path
        for year in (2017, 2020, 2021)
        for path in tmp_path.glob(f"fact/*/fiscal_year={year}/*.parquet")
    ]
    for path in pruned_files:
        path.write_bytes(b"unreadable")
    pages_df = serving.serve_selection_pages(spark, {}, str(tmp_path), years=[2019])
    assert len(pruned_files) == 3
    assert_rows(pages_df.filter("page = 'overview'"), "ac py", (2019.0, 2018.0))


def test_label_history_adds_version_for_reverted_labels_but_not_gaps(
    spark, ledger, target
):
    labels = {1: ["Old"], 3: ["Old", "Old", "New"], 4: ["New", None], 5: ["Old"]}
    entries = [
        make_entry("AC", date(2021, month, 9), 1.0, series)
        for month in labels
        for series in labels[month]
    ]
    assert_rows(
        consolidation.publish_series_label_history(
            spark,
            ledger([*entries, make_entry("AC", JULY, 7.0, series_id=None)]),
            target,
        ),
        "version_no series valid_from valid_to fact_rows overruled_rows",
        (1, "Old", date(2021, 1, 1), date(2021, 4, 1), 4, 1),
        (2, None, date(2021, 4, 1), date(2021, 5, 1), 2, 1),
        (3, "Old", date(2021, 5, 1), None, 1, 0),
    )
    store = Store(spark, target)
    assert_rows(
        store.read("fact").groupBy("version_no").count(),
        "version_no count",
        (1, 4),
        (2, 2),
        (3, 1),
    )
    assert_rows(store.read("quarantine"), "amount", (7.0,))


def test_business_sort_order_takes_precedence_over_alphabetical(spark, ledger):
    expected = [("C", 1, 1, 1), ("U", 1, 99, 2), ("S", 2, 2, 3)]
    assert_rows(
        model.series_dimension(spark, ledger()),
        "series_id group_sort series_sort display_order",
        *expected,
    )


def test_date_dimension_spans_full_years_and_flags_dates_through_last_actual(
    spark, ledger
):
    dates_df = model.date_dimension(spark, ledger())
    assert dates_df.count() == 365 + 366 + 365
    assert_rows(
        dates_df.filter("calendar_date BETWEEN '2021-01-15' AND '2021-01-16'"),
        "has_actuals cy cy_completed fy fy_offset fy_completed month_fy_sort",
        *[
            (has_actuals, "CY2021", False, "FY2021", -1, True, 7)
            for has_actuals in (True, False)
        ],
    )


def test_fiscal_keys_depend_on_start_month(spark, ledger):
    df = calendars.calendar_fiscal(spark, ledger()).filter(
        "calendar_date = '2020-10-05' AND start_month IN (1, 7, 10)"
    )
    expected = [
        (1, 20204, 202010, 202041),
        (7, 20212, 202104, 202115),
        (10, 20211, 202101, 202102),
    ]
    assert_rows(df, "start_month quarter_key period_key week_key", *expected)


def test_calendar_with_explicit_date_range_does_not_require_ledger(spark):
    sources = make_source_dfs(spark, holidays=[(date(2024, 3, 1), "Friday")])
    calendar_df = publishing.calendar_table(
        spark, sources, first_day=date(2024, 2, 29), last_day=date(2024, 3, 4)
    )
    expected = [
        ("Weekday", 1),
        ("Holiday", 1),
        ("Weekend", 1),
        ("Weekend", 1),
        ("Weekday", 2),
    ]
    assert_rows(calendar_df, "day_type running_workdays", *expected)


def test_facts_with_ambiguous_id_map_to_blank_member(spark, ledger):
    sources = ledger(
        [
            *LEDGER[1:3],
            make_entry("AC", JULY, 10.0, "One", "X"),
            make_entry("AC", JULY, 20.0, "Other", "X"),
        ]
    )
    assert_rows(
        model.star_totals(spark, sources),
        "account scenario is_blank fact_rows series_count total",
        (None, "AC", True, 2, 1, 30.0),
        ("Waste", "AC", False, 1, 1, 2.0),
        ("Waste", "FC", False, 1, 1, 5.0),
    )
    assert_rows(
        dashboard.star_measures(spark, sources),
        "account fy month_fy total ac fc py fc_completed any_actuals",
        (None, "FY2021", "Jul", 30.0, 30.0, None, None, None, 1),
        ("Waste", "FY2021", "Jul", 7.0, 2.0, 5.0, None, 5.0, 1),
    )


def test_forecast_is_hidden_for_series_without_actuals(spark, ledger):
    visibility_df = model.series_with_actuals(spark, ledger()).filter(
        "fiscal_year = 2021"
    )
    expected = [("Dry", 0, 1, None, None), ("Wet", 1, 1, 8.0, 16.0)]
    assert_rows(
        visibility_df,
        "group_name shown_series hidden_series shown_fc hidden_fc",
        *expected,
    )

    span_df = model.data_span(spark, ledger())
    assert_rows(
        span_df.filter("depth = 0"),
        "last_actual caption",
        (date(2021, 1, 15), "Actuals: Jul 2019 - Jan 2021"),
    )
    assert_rows(
        span_df.filter("depth = 2"),
        "group_name first_actual",
        ("Dry", None),
        ("Wet", date(2019, 7, 1)),
    )


def test_refresh_times_are_reported_in_pacific_time(spark):
    runs = [
        (1, "A", datetime(2021, 1, 1, 12)),
        (2, "A", datetime(2021, 11, 1, 6, 30)),
        (3, "A", None),
        (4, "B", None),
    ]
    sources = make_source_dfs(spark, refresh_runs=runs)
    expected = [
        (1, "04:00:00", False),
        (2, "23:30:00", True),
        (3, None, None),
        (4, None, None),
    ]
    assert_rows(
        model.refresh_local_times(spark, sources),
        "run_id refresh_time differs",
        *expected,
    )
    last_refresh_df = model.last_refresh(spark, sources)
    assert_rows(
        last_refresh_df,
        "model_name finished_runs unfinished_runs age_days",
        ("A", 2, 1, 3),
        ("B", 0, 1, None),
    )
    assert_rows(
        last_refresh_df.filter("model_name = 'A'"),
        "caption",
        ("Last refresh: 10/31/2021 11:30:00 PM",),
    )


def test_fiscal_month_matrix_spans_july_to_june(spark, ledger):
    matrix_df = dashboard.fiscal_month_matrix(spark, ledger()).filter(
        "fiscal_year = 2021 AND scenario != 'FC'"
    )
    expected = [("AC", 2.0, None, 4.0, 6.0, 2), ("BU", 32.0, None, None, 32.0, 1)]
    assert_rows(
        matrix_df, "scenario m_jul m_aug m_jan year_total months_filled", *expected
    )


def test_daily_rates_use_business_days_of_respective_year(spark, ledger):
    sources = ledger(
        [*months([44.0]), make_entry("AC", date(2019, 7, 1), 69.0)],
        holidays=[(date(2020, 7, 3), None)],
    )
    rates_df = calendars.business_day_rates(spark, sources).filter(
        f"month_start = '{JULY}'"
    )
    assert_rows(
        rates_df,
        "business_days py_business_days ac_per_day fc_per_day py_per_day",
        (22, 23, 2.0, 100 / 22, 3.0),
    )


def test_forecast_accuracy_against_seasonal_naive_baseline(spark, ledger):
    accuracy_df = monitoring.forecast_accuracy(spark, ledger())
    assert_rows(
        accuracy_df,
        "point_count mae rmse wape bias relative_mae",
        (2, 2.0, 5**0.5, 4 / 6, -2 / 6, 3.0),
    )


def test_outlier_month_is_flagged_and_excluded_from_control_limits(spark, ledger):
    sources = ledger(months([*[99.0, 101.0] * 5, 100.0, 100.0, 400.0]))
    assert_rows(
        monitoring.variance_outliers(spark, sources),
        "var_fc median_var mad score",
        (300.0, 0.0, 1.0, 300.0),
    )
    limits_df = monitoring.variance_control_limits(spark, sources)
    upper_limit = 0.03 * (10 / 12) ** 0.5
    assert_rows(
        limits_df,
        "point_count kept_count round_count centre upper_limit",
        (13, 12, 1, 0.0, upper_limit),
    )


def test_year_to_date_variance_and_year_end_outlook(spark, ledger):
    sources = ledger(
        months([7.0, 90.0, 50.0, 80.0, 100.0, 1.0], first=date(2021, 6, 1))
    )
    assert_rows(
        variance.cumulative_variance(spark, sources).filter(
            "month(month_start) IN (6, 8, 11)"
        ),
        "fiscal_year ac_ytd fc_ytd var_ytd fc_year attainment",
        (2021, 7.0, 100.0, -93.0, 100.0, 0.07),
        (2022, 140.0, 200.0, -60.0, 500.0, 0.28),
    )
    outlook_df = variance.year_end_outlook(spark, sources)
    assert_rows(
        outlook_df,
        "ac_closed fc_remaining outlook var_fc paced_outlook",
        (320.0, 100.0, 420.0, -80.0, 400.0),
    )


def test_rolling_growth_requires_two_full_years(spark, ledger):
    rolling_df = variance.rolling_year(
        spark, ledger(months([2.0] * 12 + [3.0] * 12))
    ).filter("py_months > 10")
    expected = [(11, 35.0, 1200.0, 22.0, None), (12, 36.0, 1200.0, 24.0, 0.5)]
    assert_rows(rolling_df, "py_months ac_12m fc_12m py_12m growth", *expected)


def test_volume_and_mix_effects_sum_to_total_variance(spark, ledger):
    expected = [(None, 0.0, 16.0, -12.0, -4.0), ("Central", 6.0, 8.0, -6.0, 4.0)]
    assert_rows(
        variance.volume_mix_variance(spark, ledger()),
        "series ac fc volume_effect mix_effect",
        *expected,
    )
