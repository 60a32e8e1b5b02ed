"""Biproportional scaling: match each group's target monthly shares while preserving its row totals.

Row factors are determined by the month factors, so each group has only twelve unknowns, which minimise a smooth convex
objective. Each iteration aggregates the objective's gradient and Hessian over the rows, without shuffling them, and
takes a Newton step. This converges in about three iterations, whereas iterative proportional fitting needs from ten to
thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.session import register_module_by_value
from weighbridge.sources.scratch import stage

register_module_by_value(__name__)

MONTHS = range(12)
TOLERANCE = 1e-11
MAX_PASSES = 200


def balance_amounts(df: DataFrame, patterns: DataFrame, group_key: str) -> DataFrame:
    """Add `balanced`: each row's twelve positive `amounts`, scaled to fit its group's twelve positive `weights`.

    Rows whose group is missing from `patterns` are dropped.
    """
    df = stage(df, "amounts")
    totals = df.groupBy(group_key).agg(
        F.expr(_monthly_array_sql("sum(amounts[{0}])")).alias("totals")
    )
    initial_factors = f"{_monthly_array_sql('weights[{0}] / totals[{0}]')} AS factors"
    factors = stage(
        totals.join(patterns, group_key).selectExpr(
            group_key, "weights", initial_factors
        ),
        "factors",
    )

    step_schema = f"{group_key} string, weights array<double>, factors array<double>, error double"
    for _ in range(MAX_PASSES):
        moments = _aggregate_moments(
            _with_shares(df, factors, group_key), group_key
        ).join(factors, group_key)
        inputs = moments.select(group_key, "weights", "factors", "totals", "overlaps")
        factors = stage(inputs.mapInPandas(_apply_newton_step, step_schema), "factors")
        if factors.where(F.col("error") > TOLERANCE).isEmpty():
            balanced = f"{_monthly_array_sql('row_total * share_{0}')} AS balanced"
            return _with_shares(df, factors, group_key).selectExpr(
                *df.columns, balanced
            )
    raise ArithmeticError(
        f"the month factors did not settle within {MAX_PASSES} passes"
    )


def _monthly_array_sql(template: str) -> str:
    return f"array({', '.join(map(template.format, MONTHS))})"


def _total(template: str) -> str:
    return f"({' + '.join(map(template.format, MONTHS))})"


def _with_shares(df: DataFrame, factors: DataFrame, group_key: str) -> DataFrame:
    """Add `row_total` and each month's share of it after applying the scaling factors."""
    scaled = "amounts[{0}] * factors[{0}]"
    return (
        df.join(factors.select(group_key, "factors"), group_key)
        .selectExpr(
            "*",
            f"{_total('amounts[{0}]')} AS row_total",
            f"{_total(scaled)} AS scaled_total",
        )
        .selectExpr(
            "*",
            *[
                f"{scaled.format(month)} / scaled_total AS share_{month}"
                for month in MONTHS
            ],
        )
    )


def _aggregate_moments(shares: DataFrame, group_key: str) -> DataFrame:
    cross_moments = ", ".join(
        f"sum(row_total * share_{i} * share_{j})" for i, j in combinations(MONTHS, 2)
    )
    return shares.groupBy(group_key).agg(
        F.expr(_monthly_array_sql("sum(row_total * share_{0})")).alias("totals"),
        F.expr(f"array({cross_moments})").alias("overlaps"),
    )


def _apply_newton_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        steps = [
            _update_factors(group.weights, group.factors, group.totals, group.overlaps)
            for group in batch.itertuples()
        ]
        updated = pd.DataFrame(steps, columns=["factors", "error"])
        yield pd.concat(
            [batch.drop(columns=["factors", "totals", "overlaps"]), updated], axis=1
        )


def _update_factors(
    weights: np.ndarray,
    factors: np.ndarray,
    totals: np.ndarray,
    cross_moments: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return the updated factors and a bound on the relative error of the resulting monthly totals."""
    targets = weights * (totals.sum() / weights.sum())
    error = np.abs(totals / targets - 1).max()
    if error <= TOLERANCE:
        return factors, error

    coupling = np.zeros((len(MONTHS), len(MONTHS)))
    coupling[np.triu_indices(len(MONTHS), 1)] = cross_moments
    coupling += coupling.T
    # Scaling all factors uniformly has no effect; the last term removes that null direction from the Hessian.
    hessian = (
        np.diag(coupling.sum(axis=0))
        - coupling
        + np.outer(totals, totals / totals.sum())
    )
    step = np.linalg.solve(hessian, targets - totals)

    # This damping guarantees descent (Sun and Tran-Dinh, "Generalized self-concordant functions", 2019).
    step_range = np.ptp(step)
    return (
        factors * np.exp((step - step.mean()) * np.log1p(step_range) / step_range),
        step_range**2,
    )
