"""Streaming event logs: exactly-once impression ingestion and click deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from spendtrail.functions.columns import all_not_null
from spendtrail.sources.folders import Folder
from spendtrail.sources.incremental import MergedTable, read_if_present
from spendtrail.sources.warehouse import Warehouse
from spendtrail.streaming.runner import (
    MicroBatchConfig,
    open_streaming_tables,
    run_stream,
    run_batches,
)

_EVENT_SCHEMA = (
    "user_id bigint, campaign_id bigint, device string, country string, placement string, "
    "event_ts timestamp, event_date date"
)
_CLICK_DEDUP_KEYS = (
    "user_id",
    "campaign_id",
    "device",
    "country",
    "placement",
    "event_ts",
)


def stream_impression_ingest(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Append cleaned impressions to ``impressions_live`` and return a summary per event date and load date.

    Spark's file sink records each committed file in a metadata log that readers use, making the append exactly-once.
    """
    table_folder = Folder(spark, Warehouse(spark, namespace).path("impressions_live"))
    # Without the rebalance, every task would write a small file for each date partition in which it has late rows.
    impressions_df = open_streaming_tables(spark, source, pace).impressions.hint(
        "rebalance", "event_date"
    )
    writer = (
        impressions_df.writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", table_folder.path)
    )
    run_stream(writer, table_folder, pace)
    return (
        read_if_present(table_folder, f"{_EVENT_SCHEMA}, load_date date")
        .groupBy("event_date", "load_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def stream_dedup_clicks(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Deduplicate clicks with a valid timestamp into ``clicks_distinct``, no matter how late duplicates arrive."""
    table = MergedTable(
        Warehouse(spark, namespace), "clicks_distinct", _EVENT_SCHEMA, "event_date"
    )
    clicks_df = (
        open_streaming_tables(spark, source, pace)
        .clicks.where(all_not_null("event_ts"))
        .drop("load_date")
    )
    run_batches(
        clicks_df,
        lambda batch_id, batch_df: table.append_unseen(
            batch_id, batch_df.distinct(), _CLICK_DEDUP_KEYS
        ),
        table,
        pace,
    )
    return table.read().select(*_CLICK_DEDUP_KEYS)
