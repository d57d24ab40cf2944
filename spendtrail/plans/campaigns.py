"""Campaign-level jobs: daily activity, pacing, rankings and budgets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators import budgets, campaigns, kpis
from spendtrail.plans.inputs import RUN_DATE, open_tables


def campaign_day_spend(spark: SparkSession, source: str) -> DataFrame:
    """Sum spend per campaign and day."""
    return kpis.campaign_day_spend(open_tables(spark, source).spend)


def campaign_day_impressions(spark: SparkSession, source: str) -> DataFrame:
    """Count impressions per campaign and day."""
    return kpis.campaign_day_impressions(open_tables(spark, source).impressions)


def campaign_day_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks per campaign and day."""
    return kpis.campaign_day_clicks(open_tables(spark, source).clicks)


def campaign_activity(spark: SparkSession, source: str) -> DataFrame:
    """Combine spend, impressions and clicks per campaign and day. Missing values stay null to expose feed gaps."""
    daily_metrics = (
        job(spark, source)
        for job in (campaign_day_spend, campaign_day_impressions, campaign_day_clicks)
    )
    activity = kpis.attach_channel(
        kpis.align_campaign_activity(*daily_metrics),
        open_tables(spark, source).campaigns,
    )
    return activity.select(
        *kpis.CAMPAIGN_DAY, "channel", "spend_usd", "impressions", "clicks"
    )


def budget_pacing(
    spark: SparkSession, source: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Track each campaign's spend against its budget and flight dates."""
    tables = open_tables(spark, source)
    return budgets.budget_pacing(tables.current_campaigns, tables.spend, run_date)


def top_campaigns_weekly(
    spark: SparkSession, source: str, top_n: int = 10
) -> DataFrame:
    """Rank the top campaigns by revenue per channel and week."""
    tables = open_tables(spark, source)
    return campaigns.top_campaigns_weekly(
        tables.current_campaigns, tables.spend, tables.attribution, top_n
    )


def campaign_rolling_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute rolling seven-calendar-day spend, revenue and ROAS over each campaign's gap-filled daily series."""
    tables = open_tables(spark, source)
    return campaigns.campaign_rolling_kpis(tables.spend, tables.attribution)


def budget_reallocation(spark: SparkSession, source: str) -> DataFrame:
    """Recommend an allocation of each channel's spend across its campaigns to maximize revenue."""
    tables = open_tables(spark, source)
    return budgets.budget_reallocation(
        tables.current_campaigns, tables.spend, tables.attribution
    )
