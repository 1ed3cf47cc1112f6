"""Helpers for writing streams to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketry.sources import filesystem
from docketry.sources.tables import IdempotencyKey, Table, TableNotBuiltError


def initialize_sink_table(
    table: Table, df: DataFrame, checkpoint: str, **fields
) -> None:
    """Create a stream's sink table with the schema of `df` before the first batch.

    Raise if the checkpoint has commits but the table is missing, since the stream would skip all
    previously processed input.
    """
    if not table.exists() and filesystem.exists(table.spark, f"{checkpoint}/commits"):
        raise TableNotBuiltError(
            f"{table.path} is gone; start again with a new checkpoint"
        )
    table.create(df.schema, **fields)


def prepare_state_table(df: DataFrame, checkpoint: str, name: str, *key: str) -> Table:
    """Create or open a state table in the checkpoint folder for lookups by key in later batches."""
    table = Table(df.sparkSession, f"{checkpoint}/{name}")
    initialize_sink_table(table, df, checkpoint, key=key)
    return table


def run_stream(
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, IdempotencyKey], None],
    table: Table,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Run a stream, calling `write_batch` with each micro-batch and its `IdempotencyKey`.

    On restart, Spark replays the last batch with the same key. The write is skipped if `table`,
    the last table that `write_batch` writes to, has already committed it. `checkpoint` is the
    folder for the stream's progress and state. If `every` is set to a trigger interval such as
    `5 minutes`, the stream keeps running in the background; otherwise the call blocks until all
    available input is written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        idempotency_key = IdempotencyKey(f"stream {query_id}", batch_id)
        if table.has_taken(idempotency_key):
            # The batch must still be executed so that Spark commits the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, idempotency_key)

    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if every:
        return writer.foreachBatch(process_batch).trigger(processingTime=every).start()
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
