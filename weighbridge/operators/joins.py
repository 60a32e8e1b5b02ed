"""Join helpers for nullable and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.columns import ColumnOrName, alias_columns
from weighbridge.session import get_shuffle_partitions
from weighbridge.sources.scratch import stage


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns of `df`.

    Spark broadcasts `lookup` if it is small enough, and otherwise shuffles and splits hot keys.
    """
    aliases = {key: f"lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


class KeySalter:
    """Salts hot join keys to spread them across tasks, given the workload (`count`) of each value of `keys`.

    Apply `deal` to the large side and `repeat` to the small side, then join on the keys and `salt`.
    """

    def __init__(self, key_counts: DataFrame, keys: Sequence[str]) -> None:
        n_salts = F.floor(
            F.col("count")
            * get_shuffle_partitions(key_counts.sparkSession)
            / key_counts.agg(F.sum("count")).scalar()
        )
        # Safe to broadcast: a hot key fills at least two tasks, so there are fewer hot keys than tasks.
        self._hot = F.broadcast(
            stage(
                key_counts.select(*keys, n_salts.alias("n_salts")).filter(
                    "n_salts > 1"
                ),
                "hot-keys",
            )
        )
        self._keys = list(keys)
        self._n_salts = F.coalesce("n_salts", F.lit(1))

    def deal(self, df: DataFrame, spread_by: ColumnOrName) -> DataFrame:
        """Assign each row one of its key's salts by hashing `spread_by`."""
        return self._salted(df, F.pmod(F.xxhash64(spread_by), self._n_salts))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every salt of its key."""
        return self._salted(df, F.explode(F.sequence(F.lit(0), self._n_salts - 1)))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._hot, self._keys, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner join on salted keys, so that skew in `df` doesn't overload a single task.

    Rows with a hot key are salted by a hash of the column `spread_by`, and the matching `lookup` rows are replicated.
    Unlike Spark's skew join optimisation, this doesn't depend on configuration or size thresholds. Finding hot keys
    takes an extra scan of `df`, or of `counted` if given: a cheaper table with the same keys.
    """
    salter = KeySalter((counted or df).groupBy(*keys).count(), keys)
    return (
        salter.deal(df, spread_by)
        .join(salter.repeat(lookup), [*keys, "salt"])
        .drop("salt")
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to every row. Unlike a window, this never moves a whole group into one task."""
    return null_safe_join(df, df.groupBy(*keys).agg(*alias_columns(totals)), keys)


def with_year_totals(df: DataFrame, **totals: Column) -> DataFrame:
    """Add `fiscal_year` aggregates to every row. Dates span at most 10,000 years, so totals are always broadcast."""
    return null_safe_join(
        df,
        F.broadcast(df.groupBy("fiscal_year").agg(*alias_columns(totals))),
        ["fiscal_year"],
    )
