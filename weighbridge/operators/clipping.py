"""Sigma clipping: iteratively remove outliers far from their group's mean until none remain.

One pass aggregates each group into a fine-grained histogram whose bins store exact moments, minima and maxima. While
the limits fall between bins, clipping runs on the histogram alone. When a limit falls inside a bin, the points must
be read again, but only the tails: the histogram gives an estimate of the final limits, and the bins well inside them
are merged into one exact *core* bin. If a limit does reach the core, its points are binned again.
The result is exact, usually takes two full scans, and a task never holds more than one histogram.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.session import register_module_by_value
from weighbridge.sources.scratch import stage

register_module_by_value(__name__)

CLIP_SIGMAS = 3

# Bins have equal width in asinh(value). Values beyond +/- `_UNITS` on that scale fall into the outermost bins.
BINS_PER_UNIT = 2**15
_UNITS = 8

# Fraction of the distance from the mean to the estimated final limits that the core covers.
CORE_SHARE = 0.95

# Keeps a point that lies exactly on a limit despite floating-point error in the standard deviation.
_LIMIT_TOLERANCE_FACTOR = 1 + 1e-12

_COUNTER_COLUMNS = ("group", "point_count", "round_count")
_BIN_COLUMNS = ("points", "centre", "variance", "low", "high")
_PROGRESS_SCHEMA = """group string, point_count bigint, kept_count bigint, round_count int, centre double, lower_limit double,
    upper_limit double, is_stable boolean, keep_from double, keep_to double, core array<double>, new_core boolean"""


def compute_clipping_limits(
    points: DataFrame,
    group_column: str,
    bins_per_unit: int = BINS_PER_UNIT,
    core_share: float = CORE_SHARE,
) -> DataFrame:
    """Compute sigma-clipping limits for `value`, grouped by the string column `group_column`.

    Returns each group's `point_count`, `kept_count`, `round_count` (iterations that removed points), the final mean
    `centre`, and `lower_limit` and `upper_limit`, three population standard deviations either side of it.
    """
    points = tails = stage(
        points.select(F.col(group_column).alias("group"), "value"), "points"
    )
    bins = _build_histograms(
        points.withColumns({"point_count": F.lit(0), "round_count": F.lit(0)}),
        bins_per_unit,
    )
    converged = []
    while True:
        progress = stage(
            bins.groupBy("group").applyInPandas(
                lambda pdf: _clip_bins(pdf, core_share), _PROGRESS_SCHEMA
            ),
            "limits",
        )
        converged.append(
            progress.where("is_stable").drop(
                "is_stable", "keep_from", "keep_to", "core", "new_core"
            )
        )
        unconverged = progress.where(~F.col("is_stable"))
        n_unconverged, n_new_cores = unconverged.agg(
            F.count("*"), F.count_if("new_core")
        ).first()
        if not n_unconverged:
            return reduce(DataFrame.union, converged).withColumnRenamed(
                "group", group_column
            )
        if n_new_cores:
            tails = stage(
                _filter_outside_cores(points, unconverged).select("group", "value"),
                "tails",
            )
        bins = _build_histograms(
            _filter_outside_cores(tails, unconverged), bins_per_unit
        ).unionByName(_get_core_bins(unconverged))


def _get_core_bins(progress: DataFrame) -> DataFrame:
    stats = [
        F.get("core", index).alias(name) for index, name in enumerate(_BIN_COLUMNS)
    ]
    return progress.where(F.isnotnull("core")).select(
        *_COUNTER_COLUMNS, *stats, F.lit(True).alias("is_core")
    )


def _filter_outside_cores(points: DataFrame, progress: DataFrame) -> DataFrame:
    value, (low, high) = F.col("value"), (
        F.get("core", _BIN_COLUMNS.index(bound)) for bound in ("low", "high")
    )
    remaining = points.join(progress, "group").where(
        value.between(F.col("keep_from"), F.col("keep_to"))
    )
    return remaining.where(F.isnull("core") | ~value.between(low, high))


def _build_histograms(points: DataFrame, bins_per_unit: int) -> DataFrame:
    scaled_value = F.greatest(F.least(F.asinh("value"), F.lit(_UNITS)), F.lit(-_UNITS))
    stats = [
        agg_func("value") for agg_func in (F.count, F.avg, F.var_pop, F.min, F.max)
    ]
    binned = points.groupBy(
        *_COUNTER_COLUMNS, F.floor(scaled_value * bins_per_unit)
    ).agg(*stats, F.lit(False))
    return binned.toDF(*_COUNTER_COLUMNS, "bin", *_BIN_COLUMNS, "is_core").drop("bin")


def _clip_bins(bins: pd.DataFrame, core_share: float) -> pd.DataFrame:
    progress = bins.iloc[0][list(_COUNTER_COLUMNS)].to_dict()
    progress["point_count"] = progress["point_count"] or bins.points.sum()
    while True:
        count, mean, variance, low, high = _merge_bins(bins)
        threshold = CLIP_SIGMAS * np.sqrt(variance)
        keep_from = max(mean - threshold * _LIMIT_TOLERANCE_FACTOR, low)
        keep_to = min(mean + threshold * _LIMIT_TOLERANCE_FACTOR, high)

        has_outliers = (bins.low < keep_from) | (bins.high > keep_to)
        only_outliers = (bins.high < keep_from) | (bins.low > keep_to)
        progress["round_count"] += int(has_outliers.any())
        if not has_outliers.any() or (has_outliers != only_outliers).any():
            break
        bins = bins[~only_outliers]

    had_core = bins.is_core.any()
    in_core = ~has_outliers & (
        bins.is_core if had_core else _is_within_final_limits(bins, core_share)
    )
    progress.update(
        kept_count=int(count),
        centre=mean,
        lower_limit=mean - threshold,
        upper_limit=mean + threshold,
    )
    progress.update(
        is_stable=not has_outliers.any(), keep_from=keep_from, keep_to=keep_to
    )
    progress.update(
        core=_merge_bins(bins[in_core]) if in_core.any() else None,
        new_core=in_core.any() != had_core,
    )
    return pd.DataFrame([progress])


def _merge_bins(bins: pd.DataFrame) -> list[float]:
    """Return the combined count, mean, variance, minimum and maximum of the bins."""
    bin_means = bins.centre.clip(bins.low, bins.high)
    mean = np.clip(
        np.average(bin_means, weights=bins.points), bin_means.min(), bin_means.max()
    )
    variance = np.average(bins.variance + (bin_means - mean) ** 2, weights=bins.points)
    return [
        float(stat)
        for stat in (bins.points.sum(), mean, variance, bins.low.min(), bins.high.max())
    ]


def _is_within_final_limits(bins: pd.DataFrame, share: float) -> pd.Series:
    """Return a mask of the bins within `share` of the final limits, estimated by clipping whole bins by their mean."""
    remaining = bins
    while True:
        _, mean, variance, _, _ = _merge_bins(remaining)
        threshold = CLIP_SIGMAS * np.sqrt(variance)
        is_inlier = (remaining.centre - mean).abs() <= threshold
        if is_inlier.all() or not is_inlier.any():
            return (bins.low >= mean - share * threshold) & (
                bins.high <= mean + share * threshold
            )
        remaining = remaining[is_inlier]
