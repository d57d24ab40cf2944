"""Forecasting jobs: revenue forecasts, backtesting and the marketing mix model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendtrail.models import forecast, mix
from spendtrail.plans.inputs import RUN_DATE, open_tables


def revenue_forecast(
    spark: SparkSession,
    source: str,
    run_date: dt.date = RUN_DATE,
    horizon_days: int = 14,
    interval_width: float = 0.9,
) -> DataFrame:
    """Forecast total daily attributed revenue after the run date, with a prediction interval."""
    return forecast.revenue_forecast(
        open_tables(spark, source).daily_revenue, run_date, horizon_days, interval_width
    )


def channel_revenue_forecast(
    spark: SparkSession,
    source: str,
    run_date: dt.date = RUN_DATE,
    horizon_days: int = 14,
    interval_width: float = 0.9,
) -> DataFrame:
    """Forecast daily attributed revenue after the run date for each channel with spend records."""
    tables = open_tables(spark, source)
    return forecast.channel_revenue_forecast(
        tables.spend,
        tables.attribution,
        tables.campaigns,
        run_date,
        horizon_days,
        interval_width,
    )


def forecast_backtest(
    spark: SparkSession,
    source: str,
    run_date: dt.date = RUN_DATE,
    horizon_days: int = 14,
    replays: int = 3,
) -> DataFrame:
    """Run a rolling-origin backtest of the revenue forecast against actuals and a naive baseline."""
    origins = [
        run_date - dt.timedelta(days=horizon_days * offset)
        for offset in range(replays, 0, -1)
    ]
    return forecast.forecast_backtest(
        open_tables(spark, source).daily_revenue, origins, horizon_days
    )


def campaign_revenue_forecast(
    spark: SparkSession,
    source: str,
    run_date: dt.date = RUN_DATE,
    horizon_days: int = 14,
    interval_width: float = 0.9,
) -> DataFrame:
    """Forecast attributed revenue for every active campaign in one job."""
    tables = open_tables(spark, source)
    return forecast.campaign_revenue_forecast(
        tables.spend, tables.attribution, run_date, horizon_days, interval_width
    )


def marketing_mix_model(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the contribution of each channel's spend to booked revenue, including carryover effects."""
    tables = open_tables(spark, source)
    return mix.marketing_mix(tables.spend, tables.orders, tables.current_campaigns)
