"""Streaming jobs at user-day grain: same-day order attribution and conversion propensity scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from spendtrail.functions.columns import all_not_null, sum_columns
from spendtrail.models.propensity import score_propensity
from spendtrail.operators.cleaning import where_dated
from spendtrail.operators.combine import union_by_name
from spendtrail.operators.kpis import USER_DAY, union_event_logs
from spendtrail.plans.propensity import get_or_train_propensity_model
from spendtrail.sources.incremental import MergedTable
from spendtrail.sources.warehouse import Warehouse
from spendtrail.streaming.runner import (
    MicroBatchConfig,
    open_streaming_tables,
    run_batches,
)


def _match_orders(rows: DataFrame) -> DataFrame:
    """Sum each user-day's orders on a row with a null campaign, and copy the totals to each clicked campaign."""
    metric_cols = ("order_count", "revenue_usd")
    order_aggs = (
        F.sum(when(isnull("campaign_id"), col(name))).alias(name)
        for name in metric_cols
    )
    user_day_totals = {
        name: F.max(name).over(Window.partitionBy(*USER_DAY)) for name in metric_cols
    }
    return (
        rows.groupBy(*USER_DAY, "campaign_id")
        .agg(*order_aggs)
        .withColumns(user_day_totals)
    )


def stream_same_day_attribution(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Match orders to the user's same-day clicks in ``same_day_matches``, regardless of which arrives first.

    Each clicked campaign is credited with all of the user's orders for that day. Unmatched clicks and orders are kept
    in the same table so they can be matched later.
    """
    schema = "date date, campaign_id bigint, user_id bigint, order_count bigint, revenue_usd double"
    table = MergedTable(
        Warehouse(spark, namespace), "same_day_matches", schema, "date", _match_orders
    )
    streams = open_streaming_tables(spark, source, pace)
    events_df = union_by_name(
        streams.clicks.where(all_not_null("campaign_id")).select(
            "user_id", col("event_date").alias("date"), "campaign_id"
        ),
        streams.orders.select(
            "user_id",
            col("order_date").alias("date"),
            lit(1).alias("order_count"),
            "revenue_usd",
        ),
    )
    run_batches(events_df.where(all_not_null(*USER_DAY)), table.merge, table, pace)
    return table.read().where(all_not_null("campaign_id", "order_count"))


def stream_propensity_scores(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain event counts and a conversion score per user-day in ``propensity_scores_live``.

    Only user-days with both impressions and clicks are returned.
    """
    model = get_or_train_propensity_model(spark, source, namespace).load()

    def aggregate_and_score(rows: DataFrame) -> DataFrame:
        return score_propensity(
            model, rows.groupBy(*USER_DAY).agg(*sum_columns("impressions", "clicks"))
        )

    schema = (
        "user_id bigint, date date, impressions bigint, clicks bigint, score double"
    )
    table = MergedTable(
        Warehouse(spark, namespace),
        "propensity_scores_live",
        schema,
        "date",
        aggregate_and_score,
    )
    streams = open_streaming_tables(spark, source, pace)
    events_df = union_event_logs(streams.impressions, streams.clicks).withColumnRenamed(
        "event_date", "date"
    )
    valid_df = where_dated(events_df, "date").where(all_not_null("user_id"))
    run_batches(
        valid_df.select(*USER_DAY, "impressions", "clicks"), table.merge, table, pace
    )
    return table.read().where((col("impressions") > 0) & (col("clicks") > 0))
