"""Write a stream to a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from weighbridge.sources.filesystem import FileSystem
from weighbridge.sources.store import Store
from weighbridge.sources.tables import empty_table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and retention settings for a streaming query.

    With an `interval` such as '5 minutes', the query runs until stopped. Without one, it processes all available data
    and returns, and the next call resumes from the checkpoint. Only the last `keep_versions` versions published by a
    run are retained, so readers must finish within that many micro-batches.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    keep_versions: int = 20


AVAILABLE_NOW = TriggerConfig()


def run(writer: DataStreamWriter, checkpoint: str, pace: TriggerConfig) -> None:
    """Start a streaming query and block until it terminates."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_stream_to_table(
    stream_df: DataFrame,
    store: Store,
    table: str,
    schema: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    pace: TriggerConfig,
    validate_input: Callable[[], None],
    output_mode: str = "append",
) -> DataFrame:
    """Replace the table with `merge_fn(batch_df, existing_df)` on each micro-batch and return it when the query ends.

    The batch id is committed with the table to make writes idempotent: if the query stops between that commit and
    Spark's checkpoint commit, the replayed batch is skipped. `validate_input` is called before each new batch; if it
    raises, the query stops and the table is left unchanged.
    """
    checkpoint = f"{store.root}/_checkpoints/{table}"
    if table in store and not FileSystem(store.spark, checkpoint).exists(checkpoint):
        raise FileNotFoundError(
            f"without {checkpoint} there is no telling which input {table} already holds"
        )

    def read_current_table() -> DataFrame:
        return (
            store.read(table)
            if table in store
            else empty_table(store.spark, StructType.fromDDL(schema))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(f"{table}_batch", -1):
            # Send the replayed batch to the noop sink: stateful operators save state only if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        validate_input()
        store.write(table, merge_fn(batch_df, read_current_table()))
        store.commit(**{f"{table}_batch": batch_id})
        store.expire(pace.keep_versions)

    run(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        pace,
    )
    return read_current_table()
