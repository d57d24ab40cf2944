"""Sessionization of each user's impressions and clicks by inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, unix_seconds

from spendtrail.functions.columns import all_not_null, sum_columns
from spendtrail.functions.dates import DAY_SECONDS, time_bucket, utc_date
from spendtrail.operators.cleaning import where_dated
from spendtrail.operators.combine import repartition_by_keys, union_by_name
from spendtrail.operators.kpis import USER_DAY, union_event_logs
from spendtrail.sources.incremental import MergedTable
from spendtrail.sources.warehouse import Warehouse
from spendtrail.streaming.runner import (
    MicroBatchConfig,
    open_streaming_tables,
    run_batches,
)

GAP_SECONDS = 30 * 60

_SCHEMA = "user_id bigint, session_start timestamp, session_end timestamp, impressions bigint, clicks bigint, date date"


def merge_sessions(
    pieces: DataFrame,
    keys: Sequence[str] = ("user_id",),
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Merge a user's partial sessions, including single-event ones, that are at most ``gap_seconds`` apart.

    Rows that start in the same ``gap_seconds`` time bucket share a session and are pre-aggregated, so even the most
    active user contributes only one row per bucket to the window. More input means more tasks, not larger ones.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *sum_columns("impressions", "clicks"),
    ]

    def aggregate_by_bucket(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys, time_bucket("session_start", gap_seconds).alias("slot"))
            .agg(*session_aggs)
            .drop("slot")
        )

    window_spec = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max(unix_seconds("session_end")).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        aggregate_by_bucket(repartition_by_keys(pieces, keys, aggregate_by_bucket))
        .withColumn(
            "follows_gap",
            unix_seconds("session_start") - max_previous_end > gap_seconds,
        )
        .withColumn("session", count_if("follows_gap").over(window_spec))
        .groupBy(*keys, "session")
        .agg(*session_aggs)
        .drop("session")
    )


def _merge_sessions_within_days(pieces: DataFrame) -> DataFrame:
    return merge_sessions(
        pieces.withColumn("date", utc_date("session_start")), USER_DAY
    )


def _merge_sessions_across_days(pieces: DataFrame) -> DataFrame:
    """Merge per-day sessions across day boundaries. Only those within ``GAP_SECONDS`` of midnight need a shuffle."""
    start, end = (
        pmod(unix_seconds(name), lit(DAY_SECONDS))
        for name in ("session_start", "session_end")
    )
    near_midnight = (start < GAP_SECONDS) | (end >= DAY_SECONDS - GAP_SECONDS)
    return union_by_name(
        pieces.where(~near_midnight).drop("date"),
        merge_sessions(pieces.where(near_midnight)),
    )


def stream_user_sessions(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain each user's sessions in ``user_sessions``. A session ends after more than 30 minutes of inactivity.

    A late event may merge sessions that were written long ago. Stored sessions are split at midnight so that an event
    only affects its own day partition, and are merged across days on read.
    """
    table = MergedTable(
        Warehouse(spark, namespace),
        "user_sessions",
        _SCHEMA,
        "date",
        _merge_sessions_within_days,
    )
    streams = open_streaming_tables(spark, source, pace)
    events_df = (
        where_dated(union_event_logs(streams.impressions, streams.clicks), "event_ts")
        .where(all_not_null("user_id"))
        .withColumns({"session_start": col("event_ts"), "session_end": col("event_ts")})
        .select("user_id", "session_start", "session_end", "impressions", "clicks")
    )
    run_batches(events_df, table.merge, table, pace)
    return _merge_sessions_across_days(table.read())
