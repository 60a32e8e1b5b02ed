"""Tests for classifying source rows into accounts and building the ledger from them."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same,
    make_source_dfs,
    override_sources,
    rows_of,
    run_sql,
)
from weighbridge.catalog import discover_queries, load_reference_sql
from weighbridge.inputs import (
    build_ledger,
    read_forecast_entries,
    read_rules,
    read_source_rows,
)
from weighbridge.operators import rules as rule_books
from weighbridge.operators.actuals import dated_deliveries
from weighbridge.period import DEFAULT_PERIOD, DateRange
from weighbridge.plans.audit import actuals_lineage
from weighbridge.sources.schemas import MEMBER_COLUMNS
from weighbridge.sources.tables import read_table

RECEIVED_AT = datetime(2021, 1, 5)


@pytest.fixture(params=["compiled", "indexed"])
def either_way(request, monkeypatch):
    """Run the test with both compiled and indexed rule matching, regardless of the rule count."""
    monkeypatch.setattr(
        rule_books,
        "MAX_COMPILED_RULES",
        {"compiled": 10**6, "indexed": -1}[request.param],
    )


def make_delivery(number, material, entity, year=2020, month=12):
    return number, year, month, material, entity, "In-district", 1.0, RECEIVED_AT


def make_fee(number, rate_type, entity, revenue_type):
    return number, date(2020, 12, 1), entity, revenue_type, rate_type, 1.0, RECEIVED_AT


def rule(rule_id, decides, outcome=None, **conditions):
    return dict(
        rule_id=rule_id,
        account="A",
        source_table="fees",
        decides=decides,
        outcome=outcome,
        **conditions,
    )


def get_series_assignments(spark, sample_dir, deliveries=(), fees=()):
    sources = make_source_dfs(spark, deliveries=deliveries, fees=fees) | {
        "series_rules": f"{sample_dir}/series_rules.parquet"
    }
    return rows_of(
        actuals_lineage(spark, sources), "row_id", "series_id", "group_name", "series"
    )


@pytest.mark.usefixtures("either_way")
def test_delivery_is_assigned_to_every_matching_account(spark, sample):
    deliveries = [
        make_delivery(1, "wet msw", "METRO SOUTH "),
        make_delivery(2, "Wet MSW", None),
        make_delivery(3, "Dry residual", "Other Hauler"),
        make_delivery(4, "Glass", "Metro Central"),
        make_delivery(5, " Wet MSW", "Metro Central"),
    ]
    assert get_series_assignments(spark, sample, deliveries=deliveries) == [
        (1, "A1b", "Wet", "South"),
        (1, "E1b", "Metro", "South"),
        (2, "A2c", "Wet", "Private"),
        (2, "E2a", "Private", "Total"),
        (3, "A2c", "Dry", "Private"),
    ]


@pytest.mark.usefixtures("either_way")
def test_series_id_and_labels_are_assigned_independently(spark, sample):
    fees = [
        make_fee(1, "Full ET", "Metro Central", "Other Revenue Wastes"),
        make_fee(2, "Full ET", None, "Other Revenue Wastes"),
        make_fee(3, "Tonnage Fee", "Metro Central", "Tires  "),
        make_fee(4, "Minimum Fee", "Metro Central", "Scale Staff"),
        make_fee(5, "Transaction Fee", "Metro Central", "MSW"),
        make_fee(6, "EF", "Other Hauler", "MSW"),
    ]
    assert get_series_assignments(spark, sample, fees=fees) == [
        (1, "B1a", "Central", "Special"),
        (2, "B3a", "Private", "Special"),
        (3, "C2e", "Central", "Tires"),
        (4, "D1a", "Central", "Staffed"),
        (5, "D2c", "Central", "Minimum"),
        (6, None, "Private", None),
    ]


@pytest.mark.usefixtures("either_way")
def test_rule_text_is_treated_as_literal(spark):
    texts = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "{0}",
        "a%b_",
        "ΟΔΟΣ",
        "İ",
        "') OR true --",
    ]
    rules = [
        rule(-1, "keep"),
        *[
            rule(rule_id, "series", text, entity=text)
            for rule_id, text in enumerate(texts)
        ],
    ]
    fees = [
        make_fee(fee_id, "any", text, None)
        for fee_id, text in enumerate([*texts, "axbx"])
    ]
    lineage_df = actuals_lineage(
        spark, make_source_dfs(spark, series_rules=rules, fees=fees, deliveries=[])
    )
    assert rows_of(lineage_df, "row_id", "series") == list(enumerate([*texts, None]))


@pytest.mark.usefixtures("either_way")
def test_lowest_matching_id_takes_precedence_among_hundreds_of_rules(spark):
    rules = [
        rule(500, "keep"),
        *[
            rule(n, "series_id", f"S{n}", entity=f"%{'x' * (200 - n)}")
            for n in range(200)
        ],
    ]
    fees = [make_fee(length, "any", "x" * length, None) for length in range(201)]
    lineage_df = actuals_lineage(
        spark,
        make_source_dfs(spark, series_rules=rules[::-1], fees=fees, deliveries=[]),
    )
    assert rows_of(lineage_df, "row_id", "id_rule") == [
        (0, None),
        *[(n, 200 - n) for n in range(1, 201)],
    ]


def test_supports_more_than_ten_thousand_rules(spark):
    rules = [
        rule(-1, "keep"),
        *[rule(n, "series_id", f"S{n}", entity=f"hauler {n}") for n in range(10_000)],
    ]
    fees = [
        make_fee(fee_id, "any", f"Hauler {fee_id}", None)
        for fee_id in (0, 6_300, 9_999, 10_000)
    ]
    lineage_df = actuals_lineage(
        spark, make_source_dfs(spark, series_rules=rules, fees=fees, deliveries=[])
    )
    assert rows_of(lineage_df, "row_id", "series_id") == [
        (0, "S0"),
        (6_300, "S6300"),
        (9_999, "S9999"),
        (10_000, None),
    ]


@pytest.mark.usefixtures("either_way")
def test_multi_column_conditions_respect_column_boundaries(spark):
    conditions = [("a:1:b", "c"), ("a", "b:1:c"), ("%😀", "%"), ("", "%%"), ("%xy", "")]
    rules = [
        rule(n, "series_id", f"S{n}", entity=entity, revenue_type=revenue_type)
        for n, (entity, revenue_type) in enumerate(conditions)
    ]
    values = [
        ("a:1:b", "c"),
        ("a", "b:1:c"),
        ("é😀", ""),
        (" ", "5%"),
        ("XY", ""),
        ("😀", None),
        ("y", ""),
        ("", ""),
    ]
    fees = [make_fee(fee_id, "any", *pair) for fee_id, pair in enumerate(values)]
    lineage_df = actuals_lineage(
        spark,
        make_source_dfs(
            spark, series_rules=[rule(-1, "keep"), *rules], fees=fees, deliveries=[]
        ),
    )
    assert rows_of(lineage_df, "row_id", "id_rule") == list(
        enumerate([0, 1, 2, 3, 4, None, None, None])
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize(
    "name",
    [
        "actuals_lineage",
        "ledger_nightly",
        "ledger_reconciliation",
        "rule_change_impact",
        "rule_coverage",
    ],
)
def test_indexed_rules_match_reference_sql(request, spark, monkeypatch, name, tables):
    monkeypatch.setattr(rule_books, "MAX_COMPILED_RULES", -1)
    query = discover_queries()[name]
    source_dir = request.getfixturevalue(tables)
    assert_same(
        query(spark, source_dir), run_sql(source_dir, load_reference_sql(query))
    )


def test_plan_size_is_independent_of_indexed_rule_count(spark, awkward):
    def count_calls_in_plan(n_accounts):
        rule_pairs = [
            (rule(-1 - n, "keep", entity=f"hauler {n}"), rule(n, "series_id", "S"))
            for n in range(n_accounts)
        ]
        rules = [
            base_rule | {"account": f"A{n}"}
            for n, pair in enumerate(rule_pairs)
            for base_rule in pair
        ]
        lineage_df = actuals_lineage(
            spark,
            override_sources(awkward, **make_source_dfs(spark, series_rules=rules)),
        )
        return lineage_df._jdf.queryExecution().optimizedPlan().toString().count("(")

    assert count_calls_in_plan(200) == count_calls_in_plan(5_000)


def test_index_lookup_runs_per_signature_not_per_row(spark, awkward, monkeypatch):
    monkeypatch.setattr(rule_books, "MAX_COMPILED_RULES", -1)
    original_place = rule_books.RuleSet.place
    lookup_counts = []

    def record_lookup_count(rule_set, totals_df):
        lookup_counts.append(totals_df.count())
        return original_place(rule_set, totals_df)

    monkeypatch.setattr(rule_books.RuleSet, "place", record_lookup_count)
    rules = read_rules(spark, awkward)
    source_df = read_source_rows(spark, awkward)
    assert (
        2 * rules.classify(source_df).count()
        == rules.classify(source_df.union(source_df)).count()
    )
    assert lookup_counts[0] == lookup_counts[1]


@pytest.mark.parametrize(
    ("span", "expected"),
    [
        (
            DateRange(date(2020, 11, 1), date(2021, 2, 28)),
            [(2020, 11), (2020, 12), (2021, 1), (2021, 2)],
        ),
        (DateRange(date(2020, 12, 2), date(2021, 1, 1)), [(2021, 1)]),
        (DateRange(date(2021, 5, 1), date(2021, 4, 30)), []),
    ],
)
def test_deliveries_are_filtered_by_month_start_date(spark, span, expected):
    rows = [
        make_delivery(1, "", "", year, month)
        for year in (None, 0, 2020, 2021)
        for month in (None, *range(14))
    ]
    filtered_df = dated_deliveries(
        make_source_dfs(spark, deliveries=rows)["deliveries"], span
    )
    assert rows_of(filtered_df, "report_year", "report_month") == expected


def test_forecasts_are_limited_to_vintage_window_and_overlaps_are_summed(spark):
    sources = make_source_dfs(
        spark,
        vintages=[
            (1, "Annual 2018", date(2018, 10, 1)),
            (2, "Spring 2019", date(2019, 4, 1)),
            (3, "FALL 2019", date(2019, 10, 1)),
            (4, "Semiannual 2019", date(2019, 1, 1)),
        ],
        code_map=[
            (7, "D1a", "Loads", "Central", "Staffed"),
            (7, "F1a", "Enhancement", "Metro", "Central"),
        ],
        forecasts=[
            (1, 7, date(2019, 6, 1), 5.0),
            (1, 7, date(2020, 6, 1), 20.0),
            (1, 7, date(2020, 6, 15), 30.0),
            (2, 7, date(2020, 7, 1), 40.0),
            (3, 7, date(2020, 7, 1), 50.0),
            (3, 42, date(2020, 7, 1), 60.0),
            (4, 7, date(2020, 7, 1), 7.0),
        ],
    )
    assert rows_of(
        read_forecast_entries(spark, sources), "series_id", "entry_date", "amount"
    ) == [
        (leaf, *month)
        for leaf in ("D1a", "F1a")
        for month in [(date(2020, 6, 1), 20.0), (date(2020, 7, 1), 57.0)]
    ]


def test_lineage_totals_match_ledger_actuals(spark, awkward):
    grouped_lineage = (
        actuals_lineage(spark, awkward)
        .filter("in_ledger")
        .groupBy("entry_date", *MEMBER_COLUMNS)
    )
    actuals_df = (
        build_ledger(spark, awkward, DEFAULT_PERIOD)
        .filter("scenario = 'AC'")
        .drop("scenario")
    )
    assert_same(grouped_lineage.agg(F.sum("quantity").alias("amount")), actuals_df)


def test_every_code_map_leaf_has_actuals(spark, sample):
    classified_df = read_rules(spark, sample).classify(read_source_rows(spark, sample))
    leaves = set(rows_of(read_table(spark, sample, "code_map"), *MEMBER_COLUMNS))
    assert len(leaves) == 38
    assert leaves <= set(rows_of(classified_df.select(*MEMBER_COLUMNS).distinct()))
