"""Check approximate queries and models for error bounds, performance against baselines and data leakage."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, make_source_dfs, rows_of, run_sql
from weighbridge.catalog import expand_sql
from weighbridge.period import shift_month
from weighbridge.plans import families, forecasting, intake
from weighbridge.sources.schemas import PATH_COLUMNS
from weighbridge.sources.tables import read_table

HOLDOUT_START = date(2020, 7, 1)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(source_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(source_dir, expand_sql(sql)).to_pandas()


def join_with_expected(df, expected: pd.DataFrame, *keys: str) -> pd.DataFrame:
    """Join the result to the expected rows and assert that the join keys match one-to-one."""
    joined = df.toPandas().merge(
        expected,
        "outer",
        list(keys),
        suffixes=("", "_true"),
        indicator=True,
        validate="1:1",
    )
    assert len(joined) and (joined["_merge"] == "both").all()
    return joined


def with_altered_actuals(spark, source_dir: str, start_date: date):
    is_altered = (F.col("scenario") == "AC") & (F.col("entry_date") >= start_date)
    amount = F.when(is_altered, F.col("amount") * 3 + 1).otherwise(F.col("amount"))
    return {
        "ledger_entries": read_table(spark, source_dir, "ledger_entries").withColumn(
            "amount", amount
        )
    }


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    sql = """
        SELECT material_key, grain, count(*) AS line_count, count(DISTINCT entity_key) AS entity_count,
               CASE grain WHEN 'month' THEN month_start WHEN 'year' THEN make_date(fiscal_year - 1, 7, 1)
                          ELSE DATE '2015-07-01' END AS period_start
        FROM {{delivery_lines}}, (VALUES ('month'), ('year'), ('all')) grains(grain)
        WHERE is_closed AND entity_key IS NOT NULL GROUP BY ALL"""
    keys = ("material_key", "grain", "period_start", "line_count")
    joined = join_with_expected(
        intake.active_entities_approx(spark, folder),
        run_reference_sql(folder, sql),
        *keys,
    )
    np.testing.assert_allclose(joined.entity_count, joined.entity_count_true, rtol=0.05)


def test_approx_distinct_counts_are_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    base_df = make_source_dfs(
        spark, deliveries=[(1, 2020, 1, "Glass", "", None, 1.0, datetime(2020, 1, 1))]
    )["deliveries"]
    deliveries_df = base_df.withColumn(
        "entity", F.explode(F.expr("CAST(sequence(1, 200000) AS ARRAY<STRING>)"))
    )
    counts = rows_of(
        intake.active_entities_approx(spark, {"deliveries": deliveries_df}),
        "entity_count",
    )
    np.testing.assert_allclose(counts, [[200_000]] * 3, rtol=0.03)


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    sql = """
        SELECT material_key, fiscal_year, count(*) AS line_count, max(tons) AS max_tons, list(tons) AS tons
        FROM {{delivery_lines}} WHERE is_closed AND tons > 0 GROUP BY ALL"""
    keys = ("material_key", "fiscal_year", "line_count", "max_tons")
    for group in join_with_expected(
        intake.delivery_size_percentiles(spark, folder),
        run_reference_sql(folder, sql),
        *keys,
    ).itertuples():
        for estimate, quantile in [
            (group.p50, 0.5),
            (group.p90, 0.9),
            (group.p99, 0.99),
        ]:
            assert estimate in group.tons
            assert (group.tons < estimate).sum() <= (
                quantile + 0.005
            ) * group.line_count + 1
            assert (group.tons <= estimate).sum() >= (
                quantile - 0.005
            ) * group.line_count - 1


def test_forecast_ranges_match_historical_ratio_quantiles_per_account(spark, folder):
    sql = """
        WITH history AS (
            SELECT account, count(*) AS history_points, list(ac / fc ORDER BY ac / fc) AS ratios
            FROM {{path_months}} WHERE month_start < '2021-11-01' AND ac IS NOT NULL AND fc > 0 GROUP BY ALL)
        FROM {{path_months}} JOIN history USING (account) WHERE month_start >= '2021-11-01' AND fc > 0"""
    keys = (*PATH_COLUMNS, "month_start", "fc", "history_points")
    for row in join_with_expected(
        forecasting.forecast_ranges(spark, folder),
        run_reference_sql(folder, sql),
        *keys,
    ).itertuples():
        size = row.history_points
        for bound, quantile in [(row.low, 0.1), (row.middle, 0.5), (row.high, 0.9)]:
            ranks = np.clip(
                [
                    math.floor((quantile - 0.01) * size),
                    math.ceil((quantile + 0.01) * size) + 1,
                ],
                1,
                size,
            )
            lower, upper = row.fc * row.ratios[ranks - 1]
            assert lower <= bound <= upper


def test_rephasing_matches_marginal_totals_using_row_and_column_factors(spark, folder):
    sql = """
        WITH patterns AS (
            SELECT account, (month_start + INTERVAL 1 YEAR)::DATE AS month_start,
                   sum(ac) / sum(sum(ac)) OVER (PARTITION BY account) AS share
            FROM {{path_months}} m WHERE fiscal_year = 2021 GROUP BY account, m.month_start HAVING sum(ac) > 0
            QUALIFY count(*) OVER (PARTITION BY account) = 12)
        FROM {{path_months}} JOIN patterns USING (account, month_start) WHERE fc > 0
        QUALIFY count(*) OVER (PARTITION BY account, group_name, series) = 12"""
    joined = join_with_expected(
        forecasting.forecast_rephasing(spark, folder),
        run_reference_sql(folder, sql),
        *PATH_COLUMNS,
        "month_start",
        "fc",
    )
    for _, account in joined.sort_values([*PATH_COLUMNS, "month_start"]).groupby(
        "account"
    ):
        before, after, shares = (
            account[name].to_numpy().reshape(-1, 12)
            for name in ("fc", "rephased_fc", "share")
        )
        np.testing.assert_allclose(after.sum(axis=1), before.sum(axis=1), rtol=1e-10)
        np.testing.assert_allclose(
            after.sum(axis=0) / after.sum(), shares[0], rtol=1e-10
        )
        factors = after / before
        np.testing.assert_allclose(
            factors, np.outer(factors[:, 0], factors[0]) / factors[0, 0], rtol=1e-10
        )


def test_bias_correction_outperforms_original_forecast_and_matches_median_baseline(
    spark, sample
):
    sql = """
        SELECT *, fc * coalesce(median(ac / fc) FILTER (month_start < '2020-07-01') OVER (PARTITION BY series_id), 1)
            AS yardstick
        FROM {{id_months}} WHERE fc > 0 QUALIFY month_start BETWEEN '2020-07-01' AND '2021-06-01'"""
    keys = ("series_id", "month_start", "ac", "fc")
    joined = join_with_expected(
        forecasting.forecast_bias_correction(spark, sample),
        run_reference_sql(sample, sql),
        *keys,
    )
    errors = (
        joined[["corrected_fc", "yardstick", "fc"]].sub(joined.ac, axis=0).abs().sum()
    )
    assert errors.corrected_fc < min(1.02 * errors.yardstick, 0.9 * errors.fc)


def make_steady_series(history: int, ratios: np.ndarray) -> list[tuple]:
    """Build one series per row of ratios, spanning `history` training months and the holdout year, forecast at 100."""
    return [
        (
            scenario,
            shift_month(HOLDOUT_START, month - history),
            f"{history} {index}",
            "Account",
            "Group",
            None,
            amount,
        )
        for (index, month), ratio in np.ndenumerate(ratios)
        for scenario, amount in [("AC", 100 * ratio), ("FC", 100.0)]
    ]


@pytest.mark.parametrize(("history", "noise"), [(12, 0.02), (24, 0.02), (60, 0.01)])
def test_bias_correction_matches_median_baseline_for_constant_bias(
    spark, history, noise
):
    ratios = np.resize([0.7, 1.3], (100, 1)) * np.random.default_rng(1).normal(
        1, noise, (100, history + 12)
    )
    sources = make_source_dfs(spark, ledger_entries=make_steady_series(history, ratios))
    corrected = rows_of(
        forecasting.forecast_bias_correction(spark, sources), "ac", "corrected_fc"
    )
    baseline_error = (
        100
        * np.abs(
            ratios[:, history:] - np.median(ratios[:, :history], axis=1, keepdims=True)
        ).sum()
    )
    assert sum(abs(ac - forecast) for ac, forecast in corrected) <= 1.1 * baseline_error


@pytest.mark.parametrize("history", [3, 24])
@pytest.mark.parametrize("miss_rates", [[0, 1], [0.05, 0.5, 0.9], [0.5]])
def test_miss_risk_matches_training_rate_baseline_for_stationary_series(
    spark, history, miss_rates
):
    missed = np.random.default_rng(2).random((100, history + 12)) < np.resize(
        miss_rates, (100, 1)
    )
    sources = make_source_dfs(
        spark, ledger_entries=make_steady_series(history, 1 + missed / 2)
    )
    risks = rows_of(forecasting.forecast_miss_risk(spark, sources), "missed", "risk")
    baseline = (missed[:, :history].sum(axis=1, keepdims=True) + 1) / (history + 2)
    assert (
        sum((label - risk) ** 2 for label, risk in risks)
        <= 1.1 * ((missed[:, history:] - baseline) ** 2).sum()
    )


@pytest.mark.parametrize("inside_rates", [[0, 1], [0.5], [0.02, 0.9, 1]])
def test_origin_imputation_matches_entity_rate_baseline_on_skewed_data(
    spark, inside_rates
):
    in_district = np.random.default_rng(3).random((300, 8)) < np.resize(
        inside_rates, (300, 1)
    )
    origins = ["Out-of-district", "In-district"]
    rows = [
        (f"hauler {n}", origins[int(label)], 2020 + i // 4)
        for (n, i), label in np.ndenumerate(in_district)
    ]
    rows += [("station", "In-district", 2020)] * 20_000
    deliveries = [
        (1, year, 1, None, entity, origin, 1.0, datetime(year, 2, 1))
        for entity, origin, year in rows
    ]
    predictions = rows_of(
        intake.origin_imputation(spark, make_source_dfs(spark, deliveries=deliveries)),
        "in_district",
        "probability",
    )
    baseline = (in_district[:, :4].sum(axis=1, keepdims=True) + 1) / 6
    assert (
        sum((label - prob) ** 2 for label, prob in predictions)
        <= 1.1 * ((in_district[:, 4:] - baseline) ** 2).sum()
    )


def test_bias_correction_does_not_leak_holdout_actuals(spark, awkward):
    corrected = (
        forecasting.forecast_bias_correction(spark, awkward).drop("ac").toArrow()
    )
    altered_df = forecasting.forecast_bias_correction(
        spark, with_altered_actuals(spark, awkward, HOLDOUT_START)
    )
    assert_same(altered_df.drop("ac"), corrected)
    assert np.isfinite(corrected["corrected_fc"].to_numpy()).all()


def test_miss_risk_outperforms_training_rate_baseline(spark, sample):
    sql = """
        SELECT *, (count(*) FILTER (missed AND is_training) OVER series + 1)
                  / (count(*) FILTER (is_training) OVER series + 2) AS yardstick
        FROM (SELECT *, 10 * abs(ac - fc) > fc AS missed, month_start < '2020-07-01' AS is_training FROM {{id_months}})
        WHERE ac IS NOT NULL AND fc > 0 WINDOW series AS (PARTITION BY series_id)
        QUALIFY month_start BETWEEN '2020-07-01' AND '2021-06-01'"""
    keys = ("series_id", "month_start", "fc", "missed")
    joined = join_with_expected(
        forecasting.forecast_miss_risk(spark, sample),
        run_reference_sql(sample, sql),
        *keys,
    )
    assert ((joined.risk - joined.missed) ** 2).mean() < (
        (joined.yardstick - joined.missed) ** 2
    ).mean()


def test_miss_risk_does_not_leak_current_or_future_actuals(spark, awkward):
    month = date(2020, 11, 1)
    risks, altered_risks = (
        forecasting.forecast_miss_risk(spark, sources)
        .where(F.col("month_start") <= month)
        .drop("missed")
        .toArrow()
        for sources in (awkward, with_altered_actuals(spark, awkward, month))
    )
    assert_same(altered_risks, risks)
    assert all(0 <= risk <= 1 for risk in risks["risk"].to_pylist())


def test_origin_imputation_outperforms_entity_rate_baseline(spark, sample):
    sql = """
        SELECT delivery_id, received_at, in_district,
               (count(*) FILTER (in_district AND received_at < '2021-01-01') OVER entities + 1)
               / (count(in_district) FILTER (received_at < '2021-01-01') OVER entities + 2) AS probability
        FROM deliveries LEFT JOIN (VALUES ('in-district', true), ('out-of-district', false)) known(name, in_district)
          ON lower(rtrim(origin, ' ')) = name
        WINDOW entities AS (PARTITION BY lower(rtrim(entity, ' '))) QUALIFY received_at >= '2021-01-01'"""
    predictions = intake.origin_imputation(spark, sample).toArrow()
    baseline = run_sql(sample, sql)
    assert_same(
        predictions.drop_columns("probability"), baseline.drop_columns("probability")
    )
    labeled_dfs = [table.drop_null().to_pandas() for table in (predictions, baseline)]
    model_error, baseline_error = (
        ((df.probability - df.in_district) ** 2).mean() for df in labeled_dfs
    )
    assert model_error < baseline_error


def test_origin_imputation_does_not_leak_holdout_labels(spark, awkward):
    training_origin = F.when(F.col("received_at") < date(2021, 1, 1), F.col("origin"))
    masked_sources = {
        "deliveries": read_table(spark, awkward, "deliveries").withColumn(
            "origin", training_origin
        )
    }
    predictions = intake.origin_imputation(spark, awkward).drop("in_district").toArrow()
    assert_same(
        intake.origin_imputation(spark, masked_sources).drop("in_district"), predictions
    )
    assert all(
        0 < probability < 1 for probability in predictions["probability"].to_pylist()
    )


def test_models_fall_back_to_priors_without_training_data(spark):
    entries = [
        (scenario, HOLDOUT_START, "A", "Account", "Group", None, 8.0)
        for scenario in ("AC", "FC")
    ]
    deliveries = [{"delivery_id": 1, "received_at": datetime(2021, 1, 1)}]
    sources = make_source_dfs(spark, ledger_entries=entries, deliveries=deliveries)
    assert rows_of(
        forecasting.forecast_bias_correction(spark, sources), "corrected_fc"
    ) == [(8.0,)]
    assert rows_of(forecasting.forecast_miss_risk(spark, sources), "risk") == [(0.5,)]
    assert rows_of(intake.origin_imputation(spark, sources), "probability") == [(0.5,)]


def test_profiles_are_assigned_to_nearest_centroid(spark, folder):
    sql = """
        WITH seasons AS (
            SELECT series_id, month(month_start) AS month, avg(ac) AS mean FROM {{id_months}} WHERE ac > 0 GROUP BY ALL)
        SELECT series_id, list(mean ORDER BY month) AS means FROM seasons GROUP BY series_id HAVING count(*) = 12"""
    joined = join_with_expected(
        families.seasonal_clusters(spark, folder),
        run_reference_sql(folder, sql),
        "series_id",
    )
    profiles = np.stack(joined.profile)
    means = np.stack(joined.means)
    np.testing.assert_allclose(profiles, means / means.sum(axis=1, keepdims=True))

    assert set(joined.cluster_no) == {0, 1, 2, 3}
    centroids = np.array(
        [
            profiles[joined.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        joined.distance, distances[joined.index, joined.cluster_no], atol=1e-12
    )
    assert (distances.argmin(axis=1) != joined.cluster_no).mean() <= 0.01
