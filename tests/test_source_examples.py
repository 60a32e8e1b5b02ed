"""Example-based tests for the reports on raw deliveries, fees and forecasts. All names are fictional."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import assert_rows, make_source_dfs, stopped_at_commit
from weighbridge import Period, Store
from weighbridge.jobs.consolidation import consolidate_ledgers
from weighbridge.plans import (
    audit,
    calendars,
    dashboard,
    editions,
    entities,
    intake,
    proposals,
)

JULY = date(2020, 7, 1)
AUGUST = date(2020, 8, 1)
SEPTEMBER = date(2020, 9, 1)
NEXT_JULY = date(2021, 7, 1)
OPEN_MONTH = date(2021, 11, 1)
RECEIVED = datetime(2020, 8, 10)


def make_fee(
    units, fee_date=JULY, entity="North", rate="Full ET", received=RECEIVED, number=1
):
    return number, fee_date, entity, "MSW", rate, units, received


def make_delivery(
    tons, month=JULY, entity="North", received=RECEIVED, material="Wet MSW"
):
    return 1, month.year, month.month, material, entity, None, tons, received


def rule(rule_id, decides, outcome=None, account="Tax", table="fees", **conditions):
    return dict(
        rule_id=rule_id,
        account=account,
        source_table=table,
        decides=decides,
        outcome=outcome,
        **conditions,
    )


RULES = [
    rule(1, "keep", rate_type="Full ET"),
    rule(2, "series_id", "N", entity="North"),
    rule(3, "series_id", "S", entity="%th"),
    rule(4, "series_id", "W", entity="West"),
    rule(5, "group_name", "Stations"),
    rule(6, "series", "MSW"),
]
CODES = [
    (1, "N", "Tax", "Stations", "MSW"),
    (2, "N", "Tax", "Stations", "MSW"),
    (2, "S", "Tax", "Stations", "Other"),
]
# Vintages 1 and 2 are both effective for fiscal 2021, vintage 3 is never effective, and vintage 4 covers fiscal 2022.
VINTAGES = [
    (1, "Annual", date(2019, 3, 1)),
    (2, "Fall", date(2019, 10, 1)),
    (3, "Spring", date(2020, 4, 1)),
    (4, "Fall", date(2020, 10, 1)),
]
FORECASTS = [
    *[(1, 1, JULY, 5.0)] * 2,
    (2, 1, JULY, 12.0),
    (3, 1, JULY, 18.0),
    (2, 2, AUGUST, 7.0),
    (2, 9, JULY, 1.0),
    (2, 1, date(2021, 6, 2), 100.0),
    (4, 1, NEXT_JULY, 40.0),
    (4, 2, OPEN_MONTH, 8.0),
]


@pytest.fixture
def warehouse(spark):
    """Return a source DataFrame factory that defaults to the tables above and no actuals, with per-table overrides."""
    defaults = dict(
        series_rules=RULES,
        code_map=CODES,
        vintages=VINTAGES,
        forecasts=FORECASTS,
        deliveries=[],
        fees=[],
    )
    return lambda **overrides: make_source_dfs(spark, **defaults | overrides)


def test_rule_coverage_counts_matched_and_won_rows_separately(spark, warehouse):
    fees = [
        make_fee(1.0),
        make_fee(2.0, entity="SOUTH "),
        make_fee(4.0, entity="West", rate="Exempt"),
    ]
    coverage_df = audit.rule_coverage(spark, warehouse(fees=fees)).filter(
        "decides = 'series_id'"
    )
    assert_rows(
        coverage_df,
        "rule_id matched_rows won_rows won_quantity",
        (2, 1, 1, 1.0),
        (3, 2, 1, 2.0),
        (4, 0, 0, None),
    )


def test_classification_conflicts_reports_each_reason(spark, warehouse):
    fees = [
        make_fee(1.0, entity=name) for name in ("North", "South", "West", "East")
    ] + [make_fee(2.0, AUGUST, "east")]
    assert_rows(
        audit.classification_conflicts(spark, warehouse(fees=fees)),
        "entity_key reason source_rows quantity last_date",
        ("east", "no_id", 2, 3.0, AUGUST),
        ("south", "label_mismatch", 1, 1.0, JULY),
        ("west", "unknown_id", 1, 1.0, JULY),
    )


def test_reconciliation_assigns_one_outcome_per_source_row(spark, warehouse):
    fees = [
        make_fee(1.0),
        make_fee(2.0, None),
        make_fee(3.0, date(2015, 6, 30)),
        make_fee(4.0, OPEN_MONTH),
        make_fee(5.0, rate="Exempt"),
    ]
    forecasts = [*FORECASTS, (7, 1, JULY, 2.0), (1, 1, None, 3.0)]
    assert_rows(
        audit.ledger_reconciliation(spark, warehouse(fees=fees, forecasts=forecasts)),
        "source_table fate source_rows quantity ledger_amount",
        ("fees", "posted", 1, 1.0, 1.0),
        ("fees", "undated", 1, 2.0, None),
        ("fees", "before_floor", 1, 3.0, None),
        ("fees", "not_closed", 1, 4.0, None),
        ("fees", "no_account", 1, 5.0, None),
        ("forecasts", "posted", 6, 77.0, 92.0),
        ("forecasts", "no_window", 1, 18.0, None),
        ("forecasts", "unmapped", 1, 1.0, None),
        ("forecasts", "outside_window", 1, 100.0, None),
        ("forecasts", "unknown_vintage", 1, 2.0, None),
        ("forecasts", "undated", 1, 3.0, None),
    )


def test_superseded_and_duplicate_rows_count_as_surplus(spark, warehouse):
    resent_at = datetime(2020, 9, 1)
    duplicates = [make_fee(1.0)] * 3
    corrected = [make_fee(10.0, number=2), make_fee(20.0, number=2, received=resent_at)]
    tied = [make_fee(100.0, number=3), make_fee(200.0, number=3)]
    date_cleared = [
        make_fee(5.0, number=4),
        make_fee(5.0, None, received=resent_at, number=4),
    ]
    impact_df = audit.resent_rows_impact(
        spark, warehouse(fees=duplicates + corrected + tied + date_cleared)
    )
    assert_rows(
        impact_df,
        "source_rows surplus_rows ledger_amount surplus_amount net_amount",
        (8, 4, 338.0, 17.0, 321.0),
    )


def test_late_arriving_row_restates_month_effective_next_day(spark, warehouse):
    fees = [
        make_fee(1.0, received=datetime(2020, 7, 5)),
        make_fee(2.0, received=datetime(2020, 7, 31, 23)),
        make_fee(4.0),
    ]
    assert_rows(
        audit.ledger_restatement_history(spark, warehouse(fees=fees)),
        "version_no valid_from valid_to new_rows amount",
        (1, AUGUST, date(2020, 8, 11), 2, 3.0),
        (2, date(2020, 8, 11), None, 1, 7.0),
    )


def test_csv_faults_reports_malformed_lines(spark):
    # Intentionally malformed CSV lines.
    lines = [
        b"header",
        b"AC,7/1/2020,N,a,b,c,1",
        b"AC,2/30/2020,N,a,b,c,",
        b"AC,,N,a,b,c,one,more",
        b"",
        b"AC",
    ]
    faults_df = audit.ledger_csv_faults(
        spark,
        make_source_dfs(
            spark, ledger_lines=[(1, *line) for line in enumerate(lines, 1)]
        ),
    )
    expected = [(3, 7, True, False), (4, 8, False, True), (6, 1, False, False)]
    assert_rows(faults_df, "line_no field_count bad_date bad_amount", *expected)


def test_vintage_windows_end_on_june_first(spark, warehouse):
    assert_rows(
        editions.vintage_windows(spark, warehouse()),
        "vintage_id window_start fiscal_year rival_count rows_inside rows_outside",
        (1, JULY, 2021, 1, 2, 0),
        (2, JULY, 2021, 1, 3, 1),
        (4, NEXT_JULY, 2022, 0, 2, 0),
    )


def test_overlapping_vintages_are_summed(spark, warehouse):
    effective_df = editions.forecasts_in_force(spark, warehouse()).filter(
        "year(forecast_date) = 2020"
    )
    expected = [(1, 22.0, 2, 1), (2, 7.0, 1, 2), (9, 1.0, 1, 0)]
    assert_rows(effective_df, "source_code amount vintage_count leaf_count", *expected)

    lineage_df = editions.forecast_lineage(spark, warehouse()).filter(
        "year(entry_date) = 2020"
    )
    expected = [
        ("N", 1, 1, 2, 10.0),
        ("N", 2, 1, 1, 12.0),
        ("N", 2, 2, 1, 7.0),
        ("S", 2, 2, 1, 7.0),
    ]
    assert_rows(
        lineage_df, "series_id vintage_id source_code source_rows amount", *expected
    )

    impact_df = editions.vintage_overlap_impact(spark, warehouse())
    expected = [(2021, 36.0, 26.0, 10.0), (2022, 56.0, 56.0, None)]
    assert_rows(impact_df, "fiscal_year ledger_fc latest_fc surplus_fc", *expected)


def test_forecast_coverage_reports_each_status(spark, warehouse):
    assert_rows(
        editions.forecast_coverage(spark, warehouse()).filter(
            f"month_start BETWEEN '{JULY}' AND '{AUGUST}'"
        ),
        "series_id month_start codes_needed codes_missing codes_doubled status",
        ("N", JULY, 2, 1, 1, "doubled"),
        ("N", AUGUST, 2, 1, 0, "partial"),
        ("S", JULY, 1, 1, 0, "missing"),
        ("S", AUGUST, 1, 0, 0, "ok"),
    )


def test_revisions_include_vintages_not_in_effect(spark, warehouse):
    revisions_df = editions.vintage_revisions(spark, warehouse()).filter(
        f"source_code = 1 AND month_start = '{JULY}'"
    )
    expected = [
        (1, 10.0, None, None, None),
        (2, 12.0, 1, 2.0, 0.2),
        (3, 18.0, 2, 6.0, 0.5),
    ]
    assert_rows(
        revisions_df,
        "edition_no amount previous_vintage_id revision revision_ratio",
        *expected,
    )

    sources = warehouse(
        forecasts=[*FORECASTS, (4, 1, JULY, 99.0)], fees=[make_fee(20.0)]
    )
    latest_df = editions.latest_edition_forecast(spark, sources).filter(
        f"month_start = '{JULY}'"
    )
    assert_rows(
        latest_df, "series_id latest_fc governing_fc drift", ("N", 18.0, 22.0, -4.0)
    )
    expected = [(16, 1, 0.5, 0.5), (9, 1, 0.4, 0.4), (3, 1, 0.1, 0.1)]
    assert_rows(
        editions.accuracy_by_horizon(spark, sources),
        "lead_months point_count wape bias",
        *expected,
    )


def test_scorecard_truncates_open_year_at_last_closed_month(spark, warehouse):
    fees = [make_fee(20.0), make_fee(9.0, date(2020, 11, 1)), make_fee(30.0, NEXT_JULY)]
    assert_rows(
        dashboard.leaf_scorecard(spark, warehouse(fees=fees)),
        "series_id fiscal_year ac fc py ratio_fc ratio_py",
        ("N", 2021, 29.0, 29.0, None, 0.0, None),
        ("N", 2022, 30.0, 40.0, 20.0, -0.25, 0.5),
        ("S", 2021, None, 7.0, None, None, None),
    )


def test_drill_through_computes_entity_share_of_leaf(spark, warehouse):
    fees = [
        make_fee(3.0, entity="South"),
        make_fee(1.0, entity="Perth"),
        make_fee(5.0, NEXT_JULY, "SOUTH"),
    ]
    assert_rows(
        entities.entity_drill_through(spark, warehouse(fees=fees)),
        "entity_key fiscal_year ac py var_py leaf_share",
        ("perth", 2021, 1.0, None, None, 0.25),
        ("south", 2021, 3.0, None, None, 0.75),
        ("south", 2022, 5.0, 3.0, 2.0, 1.0),
    )


def test_forecast_is_allocated_by_positive_prior_year_actuals(spark, warehouse):
    rules = [*RULES, rule(0, "series_id", "N", entity="%n")]
    prior_year_fees = [
        make_fee(3.0, entity="Ann"),
        make_fee(1.0, entity="Ben"),
        make_fee(-2.0, entity="Con"),
        make_fee(0.00004, entity="South"),
    ]
    current_year_fees = [
        make_fee(25.0, NEXT_JULY, "ANN"),
        make_fee(6.0, date(2021, 8, 9), "Con"),
        make_fee(1.0, OPEN_MONTH, "Ann"),
    ]
    assert_rows(
        proposals.entity_forecast_allocation(
            spark,
            warehouse(series_rules=rules, fees=prior_year_fees + current_year_fees),
        ),
        "series_id month_start entity_key unallocated share fc ac",
        ("N", NEXT_JULY, "ann", False, 0.75, 30.0, 25.0),
        ("N", NEXT_JULY, "ben", False, 0.25, 10.0, None),
        ("N", date(2021, 8, 1), "con", False, None, None, 6.0),
        ("N", OPEN_MONTH, "ann", False, 0.75, 6.0, None),
        ("N", OPEN_MONTH, "ben", False, 0.25, 2.0, None),
        ("S", OPEN_MONTH, None, True, None, 8.0, None),
    )


def test_rule_change_impact_reports_each_change_type(spark, warehouse):
    proposed_rules = [
        *RULES[1:],
        rule(1, "keep", entity="%th"),
        rule(-1, "series_id", "P", entity="Perth"),
        rule(-2, "series", "msw", entity="South"),
    ]
    fees = [
        make_fee(1.0, entity=name)
        for name in ("North", "South", "South", "Perth", "East")
    ] + [make_fee(None, rate="Exempt")]
    assert_rows(
        proposals.rule_change_impact(
            spark, warehouse(fees=fees, proposed_rules=proposed_rules)
        ),
        "change_type account old_series_id old_series new_series_id new_series source_rows amount",
        ("added", "Tax", None, None, "N", "MSW", 1, None),
        ("dropped", "Tax", None, "MSW", None, None, 1, 1.0),
        ("moved", "Tax", "S", "MSW", "P", "MSW", 1, 1.0),
        ("relabelled", "Tax", "S", "MSW", "S", "msw", 2, 2.0),
    )
    assert proposals.rule_change_impact(
        spark, warehouse(fees=fees, proposed_rules=RULES)
    ).isEmpty()


def test_consolidates_three_feeds_into_one_ledger(spark, warehouse, target):
    stored_entries = [
        ("AC", entry_date, "X", "Tax", "Stations", None, None)
        for entry_date in (date(2020, 7, 15), OPEN_MONTH)
    ]
    lines = [
        b"header",
        b"AC,7/1/2020,Y,Tax,Stations,,4",
        b"BU,11/1/2021,Y,Tax,,,8",
        b"AC,never,Y,,,,1",
        b",7/1/2020",
    ]
    feeds = dict(
        fees=[make_fee(1.0)],
        ledger_entries=stored_entries,
        ledger_lines=[(1, *line) for line in enumerate(lines, 1)],
    )
    assert_rows(
        consolidate_ledgers(spark, warehouse(forecasts=[], **feeds), target),
        "scenario group_name month_start own_amount stored_amount csv_amount amount feed_count",
        ("AC", "Stations", JULY, 1.0, None, 4.0, 5.0, 3),
        ("BU", None, OPEN_MONTH, None, None, 8.0, 8.0, 1),
    )
    with stopped_at_commit(1):
        consolidate_ledgers(
            spark, warehouse(ledger_entries=[], ledger_lines=[]), target
        )
    assert_rows(
        Store(spark, target).read("quarantine"),
        "feed reason",
        ("csv", "no_date"),
        ("csv", "no_scenario"),
    )
    assert Store(spark, target).read("ledger").count() == 4


def test_later_fees_offset_untaxed_tonnage(spark, warehouse):
    deliveries = [
        make_delivery(10.0),
        make_delivery(5.0, AUGUST),
        make_delivery(99.0, material="Glass"),
    ]
    sources = warehouse(
        deliveries=deliveries, fees=[make_fee(8.0, AUGUST), make_fee(7.0, SEPTEMBER)]
    )
    assert_rows(
        entities.taxed_tonnage_reconciliation(spark, sources),
        "month_start presence gap_tons running_gap",
        (JULY, "deliveries_only", 10.0, 10.0),
        (AUGUST, "both", -3.0, 7.0),
        (SEPTEMBER, "fees_only", -7.0, 0.0),
    )


def test_tons_per_load_is_null_for_zero_loads(spark, warehouse):
    rate_by_account = {"Metro Tonnage": "ton", "Metro Loads": "load"}
    rules = [
        rule(rule_id, "keep", account=name, rate_type=rate)
        for rule_id, (name, rate) in enumerate(rate_by_account.items())
    ]
    fees = [
        make_fee(12.0, rate="ton"),
        make_fee(3.0, rate="load"),
        make_fee(1.0, AUGUST, rate="ton"),
        make_fee(0.0, AUGUST, rate="load"),
    ]
    ratios_df = entities.station_tons_per_load(
        spark, warehouse(series_rules=rules, fees=fees)
    )
    assert_rows(
        ratios_df,
        "month_start tons loads tons_per_load",
        (JULY, 12.0, 3.0, 4.0),
        (AUGUST, 1.0, 0.0, None),
    )


def test_ytd_metro_share_resets_in_january(spark, warehouse):
    wet_rule_kwargs = {"account": "Wet Allocation", "table": "deliveries"}
    rules = [
        rule(1, "keep", **wet_rule_kwargs),
        rule(2, "group_name", "Metro", entity="North", **wet_rule_kwargs),
    ]
    january = date(2021, 1, 1)
    deliveries = [
        make_delivery(2.0),
        make_delivery(6.0, AUGUST, "West"),
        make_delivery(5.0, january, "West"),
    ]
    shares_df = entities.wet_allocation_share(
        spark, warehouse(series_rules=rules, deliveries=deliveries)
    )
    expected = [(JULY, 2.0, 1.0), (AUGUST, 8.0, 0.25), (january, 5.0, None)]
    assert_rows(shares_df, "month_start ac_ytd ac_metro_share", *expected)


def test_missing_reports_flags_only_regular_reporters(spark, warehouse):
    december = date(2020, 12, 1)
    deliveries = [
        make_delivery(1.0),
        make_delivery(2.0, AUGUST),
        make_delivery(6.0, SEPTEMBER),
        make_delivery(1.0, december),
    ]
    deliveries += [make_delivery(1.0, month, "West") for month in (JULY, SEPTEMBER)]
    missing_df = entities.missing_entity_reports(
        spark, warehouse(deliveries=deliveries)
    )
    expected = ("north", date(2020, 10, 1), 3.0, december)
    assert_rows(
        missing_df, "entity_key month_start expected_tons resumed_month", expected
    )


def test_nowcast_scales_recent_months_by_historical_completeness(spark, warehouse):
    receipts = {(8, 2): 2.0, (8, 3): 6.0, (12, 1): 2.0}
    historical = [
        make_delivery(tons, received=datetime(2020, *day))
        for day, tons in receipts.items()
    ]
    recent = [
        make_delivery(4.0, date(2021, month, 1), received=datetime(2021, 11, 2))
        for month in (9, 10)
    ]
    after_cutoff = make_delivery(
        50.0, date(2021, 10, 1), received=datetime(2021, 11, 3)
    )
    nowcast_df = intake.late_tonnage_nowcast(
        spark, warehouse(deliveries=[*historical, *recent, after_cutoff])
    )
    assert_rows(
        nowcast_df,
        "age_days reported_tons completeness nowcast_tons",
        (2, 4.0, 0.2, 20.0),
        (33, 4.0, 0.8, 5.0),
    )


def test_prior_ytd_ends_one_day_earlier_in_leap_year(spark, warehouse):
    receipts = {
        1.0: (2020, 11, 2),
        2.0: (2020, 11, 3),
        4.0: (2021, 6, 30),
        6.0: (2021, 11, 3),
        16.0: (2021, 11, 4),
    }
    sources = warehouse(
        deliveries=[
            make_delivery(tons, received=datetime(*day))
            for tons, day in receipts.items()
        ]
    )
    totals_df = calendars.intake_to_date(spark, sources, Period(date(2021, 11, 3)))
    assert_rows(
        totals_df,
        "ytd pytd fytd pfytd ytd_growth fytd_growth",
        (10.0, 1.0, 6.0, 3.0, 9.0, 1.0),
    )


def test_first_fiscal_week_is_partial(spark, warehouse):
    receipts = {
        1.0: (2020, 7, 5),
        2.0: (2020, 7, 6),
        4.0: (2021, 6, 30),
        8.0: (2021, 7, 1),
    }
    fees = [make_fee(units, received=datetime(*day)) for units, day in receipts.items()]
    assert_rows(
        calendars.fees_by_fiscal_week(spark, warehouse(fees=fees)),
        "fiscal_year fiscal_week week_days units py_units",
        (2021, 1, 5, 1.0, None),
        (2021, 2, 7, 2.0, None),
        (2021, 53, 3, 4.0, None),
        (2022, 1, 4, 8.0, 1.0),
    )


def test_reporting_lag_excludes_holidays(spark, warehouse):
    receipts = {(7, 9): 1.0, (8, 17): 2.0, (8, 18): 4.0}
    deliveries = [
        make_delivery(tons, received=datetime(2020, *day))
        for day, tons in receipts.items()
    ]
    holidays = [
        (date(2020, 8, 5), "Wednesday"),
        (date(2020, 8, 5), "Again"),
        (date(2020, 8, 8), "Saturday"),
    ]
    lags_df = calendars.reporting_lag_workdays(
        spark, warehouse(deliveries=deliveries, holidays=holidays)
    )
    assert_rows(
        lags_df,
        "line_count mean_lag max_lag late_lines late_tons",
        (3, 7.0, 11, 1, 4.0),
    )
