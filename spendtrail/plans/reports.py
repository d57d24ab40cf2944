"""Reports on channel KPIs and daily totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators import trends
from spendtrail.plans.inputs import RUN_DATE, open_tables


def channel_daily_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily channel KPIs sorted by date and spend, both descending."""
    return trends.channel_daily_report(open_tables(spark, source).channel_daily)


def completeness_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the completeness of the date, revenue and spend columns in the channel KPIs."""
    return trends.completeness_profile(
        open_tables(spark, source).channel_daily,
        non_null_dates="date",
        non_null_revenue="revenue_usd",
        non_null_spend="spend_usd",
    )


def channel_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each channel's all-time spend, attributed revenue, and mean daily CTR and ROAS."""
    return trends.channel_summary(open_tables(spark, source).channel_daily)


def recent_channel_days(
    spark: SparkSession, source: str, run_date: dt.date = RUN_DATE, days: int = 7
) -> DataFrame:
    """Return the daily channel KPIs within the lookback window (one week by default)."""
    tables = open_tables(spark, source, since=run_date - dt.timedelta(days))
    return trends.filter_recent_rows(tables.channel_daily, run_date, days)


def recent_channel_totals(
    spark: SparkSession, source: str, run_date: dt.date = RUN_DATE, days: int = 7
) -> DataFrame:
    """Sum revenue, spend and clicks per channel over the lookback window (one week by default)."""
    tables = open_tables(spark, source, since=run_date - dt.timedelta(days))
    return trends.recent_channel_totals(tables.channel_daily, run_date, days)


def daily_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the KPIs by day across all channels."""
    return open_tables(spark, source).daily_totals


def revenue_moving_average(spark: SparkSession, source: str) -> DataFrame:
    """Smooth daily attributed revenue with a seven-row moving average."""
    return trends.revenue_moving_average(open_tables(spark, source).daily_totals)


def weekday_seasonality(spark: SparkSession, source: str) -> DataFrame:
    """Show how revenue, spend and clicks vary by day of the week."""
    return trends.weekday_seasonality(open_tables(spark, source).daily_totals)


def spend_revenue_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation between daily spend and attributed revenue."""
    return trends.spend_revenue_correlation(open_tables(spark, source).daily_totals)


def channel_weekly_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute each channel's weekly share of spend and revenue, with the week-over-week change."""
    return trends.channel_weekly_share(open_tables(spark, source).channel_daily)


def channel_anomaly_days(spark: SparkSession, source: str) -> DataFrame:
    """Detect anomalies in each channel's spend and traffic, adjusting for weekly seasonality."""
    return trends.channel_anomaly_days(open_tables(spark, source).channel_daily)


def lagged_spend_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute lagged correlations between each channel's spend and booked revenue to estimate the delay in days."""
    tables = open_tables(spark, source)
    return trends.lagged_spend_correlation(
        tables.spend, tables.orders, tables.current_campaigns
    )
