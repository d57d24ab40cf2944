"""Streaming dashboard metrics: hourly CTR, trailing channel spend and budget alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, timestamp_seconds, window

from spendtrail.functions.columns import sum_columns, fill_nulls_with_zero
from spendtrail.functions.dates import HOUR_SECONDS, time_bucket, utc_date, utc_midnight
from spendtrail.functions.numeric import cents, safe_divide
from spendtrail.operators.audience import with_channel
from spendtrail.operators.cleaning import where_dated
from spendtrail.operators.combine import union_by_name
from spendtrail.operators.kpis import union_event_logs
from spendtrail.plans.inputs import open_raw_tables
from spendtrail.scratch import checkpoint
from spendtrail.sources.incremental import MergedTable
from spendtrail.sources.warehouse import Warehouse
from spendtrail.streaming.runner import (
    MicroBatchConfig,
    open_streaming_tables,
    run_batches,
    run_aggregation,
)


def stream_hourly_ctr(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain impressions, clicks and CTR per campaign and UTC hour in ``campaign_hours``."""
    group_keys = ["hour_start", "campaign_id"]

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        hourly_df = df.groupBy(group_keys).agg(*sum_columns("impressions", "clicks"))
        return hourly_df.withColumns(
            {
                "ctr": safe_divide("clicks", "impressions"),
                "date": utc_date("hour_start"),
            }
        )

    schema = "hour_start timestamp, campaign_id bigint, impressions bigint, clicks bigint, ctr double, date date"
    table = MergedTable(
        Warehouse(spark, namespace), "campaign_hours", schema, "date", aggregate_hourly
    )
    streams = open_streaming_tables(spark, source, pace)
    hour_start = timestamp_seconds(time_bucket("event_ts", HOUR_SECONDS) * HOUR_SECONDS)
    events_df = where_dated(
        union_event_logs(streams.impressions, streams.clicks), "event_ts"
    ).select(hour_start.alias("hour_start"), "campaign_id", "impressions", "clicks")
    run_batches(events_df, table.merge, table, pace)
    return table.read().drop("date")


def stream_trailing_channel_spend(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain spend, clicks and cost per click by channel over a 7-day sliding window in ``channel_trailing_week``.

    Channels are looked up from the campaigns as of job start.
    """
    group_keys = ["end_date", "channel"]

    def get_latest_totals(df: DataFrame) -> DataFrame:
        # The stream emits cumulative totals that never decrease, so the maximum is the latest value.
        totals_df = df.groupBy(group_keys).agg(
            *(F.max(name).alias(name) for name in ("spend_usd", "clicks"))
        )
        return totals_df.withColumn(
            "cpc_estimate", safe_divide("spend_usd", "clicks", None)
        )

    schema = "end_date date, channel string, spend_usd double, clicks bigint, cpc_estimate double"
    table = MergedTable(
        Warehouse(spark, namespace),
        "channel_trailing_week",
        schema,
        combine=get_latest_totals,
    )
    streams = open_streaming_tables(spark, source, pace)
    activity_df = union_by_name(
        streams.spend.select("campaign_id", "date", "spend_usd"),
        streams.clicks.select(
            "campaign_id", col("event_date").alias("date"), lit(1).alias("clicks")
        ),
    )
    windowed_df = (
        with_channel(activity_df, open_raw_tables(spark, source).current_campaigns)
        .groupBy(window(utc_midnight("date"), "7 days", "1 day"), "channel")
        .agg(*sum_columns("spend_usd", "clicks"))
        .select(
            date_sub(utc_date("window.end"), 1).alias("end_date"),
            "channel",
            *fill_nulls_with_zero("spend_usd", "clicks"),
        )
    )
    run_aggregation(windowed_df, table.merge, table, pace)
    return table.read()


def stream_budget_alerts(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    thresholds_pct: Sequence[int] = (50, 80, 100),
) -> DataFrame:
    """Append one alert to ``budget_alerts`` for each budget percentage threshold that a campaign's spend reaches.

    Budgets are snapshotted at job start, so a budget that is added or reduced between runs takes effect with the
    campaign's next spend record. Amounts are compared in whole cents.
    """
    schema = "campaign_id bigint, threshold_pct int, channel string, budget_usd double, threshold_usd double"
    table = MergedTable(Warehouse(spark, namespace), "budget_alerts", schema)
    campaigns_df = open_raw_tables(spark, source).current_campaigns
    budgets_df = checkpoint(
        campaigns_df.where(col("budget_usd") > 0).select(
            "campaign_id", "channel", "budget_usd"
        )
    )

    def write_alerts(batch_id: int, totals_df: DataFrame) -> None:
        alerts_df = (
            totals_df.join(budgets_df, "campaign_id")
            .withColumn("threshold_pct", explode(lit(list(thresholds_pct))))
            .where(
                100 * col("spent_cents") >= col("threshold_pct") * cents("budget_usd")
            )
            .withColumn("threshold_usd", col("budget_usd") * col("threshold_pct") / 100)
        )
        table.append_unseen(batch_id, alerts_df, ["campaign_id", "threshold_pct"])

    spend_df = open_streaming_tables(spark, source, pace).spend
    totals_df = spend_df.groupBy("campaign_id").agg(
        F.sum(cents("spend_usd")).alias("spent_cents")
    )
    run_aggregation(totals_df, write_alerts, table, pace)
    return table.read()
