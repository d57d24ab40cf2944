"""Helpers for reading the feeds as streams and writing streams to tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spendtrail.plans.inputs import Tables
from spendtrail.scratch import checkpoint
from spendtrail.sources.feeds import stream_raw
from spendtrail.sources.folders import Folder
from spendtrail.sources.incremental import MergedTable

BatchWriter = Callable[[int, DataFrame], None]


@dataclass(frozen=True)
class MicroBatchConfig:
    """Trigger interval and size limit for a stream's micro-batches.

    If ``every`` is set, e.g. to ``"5 minutes"``, the job runs indefinitely at that interval. Otherwise it processes the
    available data and stops.
    """

    every: str | None = None
    max_bytes_per_batch: int = 64 << 30


def open_streaming_tables(
    spark: SparkSession, source: str, pace: MicroBatchConfig
) -> Tables:
    """Return the cleaned feeds as streaming DataFrames."""
    return Tables.from_raw(
        lambda feed: stream_raw(spark, source, feed, pace.max_bytes_per_batch)
    )


def run_stream(
    writer: DataStreamWriter, table_folder: Folder, pace: MicroBatchConfig
) -> None:
    """Run a streaming query. Its checkpoint is stored next to the target table so the two stay in sync."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{table_folder.path}_stream")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    table: MergedTable,
    pace: MicroBatchConfig,
) -> None:
    """Pass each micro-batch to ``write_batch``. On restart, Spark replays an interrupted batch with the same ID."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_id, batch_df)
    )
    run_stream(writer, table.folder, pace)


def run_aggregation(
    totals_df: DataFrame,
    write_batch: BatchWriter,
    table: MergedTable,
    pace: MicroBatchConfig,
) -> None:
    """Like :func:`run_batches`, but for a streaming aggregation whose micro-batches contain the updated totals.

    Each batch is checkpointed because Spark only commits aggregation state if the batch is fully consumed, which
    ``write_batch`` may skip on a replay.
    """
    run_batches(
        totals_df,
        lambda batch_id, batch_df: write_batch(batch_id, checkpoint(batch_df)),
        table,
        pace,
    )
