"""Convert raw feeds to typed tables without trimming, case folding or deduplication. Rows with invalid dates are kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, when

from spendtrail.functions.columns import evaluate_once, all_not_null
from spendtrail.functions.numeric import is_valid_amount
from spendtrail.functions.parsing import (
    parse_date,
    parse_timestamp,
    parse_timestamp_date,
)
from spendtrail.sources.feeds import (
    CAMPAIGNS,
    CUSTOMERS,
    HOLDOUTS,
    IMPRESSIONS,
    ORDERS,
    SPEND,
)


def clean_campaigns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the flight dates and replace NaN budgets with null. ``keep`` lists extra raw columns to pass through."""
    return CAMPAIGNS.conform(raw).select(
        "campaign_id",
        "campaign_name",
        "channel",
        parse_date("start_date").alias("start_date"),
        parse_date("end_date").alias("end_date"),
        when(~isnan("budget_usd"), col("budget_usd")).alias("budget_usd"),
        "objective",
        *keep,
    )


def clean_daily_spend(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the billing date and drop credits and rows with missing amounts."""
    valid_spend = SPEND.conform(raw).where(is_valid_amount("spend_usd"))
    return valid_spend.select(
        "campaign_id", parse_date("date").alias("date"), "spend_usd", *keep
    )


def clean_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse impression or click timestamps and add the UTC date as ``event_date``."""
    return IMPRESSIONS.conform(raw).select(
        "user_id",
        "campaign_id",
        "device",
        "country",
        "placement",
        parse_timestamp("event_ts").alias("event_ts"),
        parse_timestamp_date("event_ts").alias("event_date"),
        *keep,
    )


def clean_customers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the signup date."""
    signups = CUSTOMERS.conform(raw)
    return signups.select(
        "user_id",
        parse_date("signup_date").alias("signup_date"),
        "first_touch_channel",
        *keep,
    )


def clean_orders(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the order date and drop refunds and rows with missing amounts."""
    valid_orders = ORDERS.conform(raw).where(is_valid_amount("revenue_usd"))
    return valid_orders.select(
        "user_id", parse_date("order_date").alias("order_date"), "revenue_usd", *keep
    )


def clean_holdouts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the date each user was assigned to a campaign's lift test."""
    assigned_date = parse_date("assigned_date").alias("assigned_date")
    return HOLDOUTS.conform(raw).select(
        "user_id", "campaign_id", "arm", assigned_date, *keep
    )


def where_dated(rows: DataFrame, column: str) -> DataFrame:
    """Return rows where the given date or timestamp column is not null.

    With a plain filter, predicate pushdown to the raw log would parse each value twice: once in the filter and once in
    the projection.
    """
    return rows.withColumn(column, evaluate_once(col(column))).where(
        all_not_null(column)
    )
