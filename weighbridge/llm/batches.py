"""Apply Python functions to Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays use roughly 20 times the memory of the input text. A text above this limit gets its own batch.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow` in batches of about `BATCH_BYTES`."""
    _set_batch_size_limit(df.sparkSession)
    return df.mapInArrow(func, schema)


def batch_column(
    df: DataFrame, func: Callable[..., pa.Array], kind: str, *input_cols: str
) -> Column:
    """Apply `func` to columns of `df` as an Arrow UDF with return type `kind`, in batches of about `BATCH_BYTES`."""
    _set_batch_size_limit(df.sparkSession)
    # Mark as nondeterministic so that Spark doesn't inline the UDF into a downstream filter and evaluate it twice.
    return F.arrow_udf(lambda *arrays: func(*arrays), kind).asNondeterministic()(
        *input_cols
    )


def _set_batch_size_limit(spark: SparkSession) -> None:
    """Limit the Arrow batch size for the rest of the session.

    Spark reads the setting at execution time, so it is not restored. It does not affect results.
    """
    spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
