"""Reports over the channel-day KPI table.

The table's size depends on the number of dates and channels, not on traffic volume, so unpartitioned windows are safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    collect_list,
    concat,
    count,
    date_add,
    desc_nulls_last,
    get,
    row_number,
    shiftright,
    sort_array,
    unix_date,
    weekday,
    when,
)

from spendtrail.functions.columns import all_not_null, sum_columns, fill_nulls_with_zero
from spendtrail.functions.dates import (
    explode_int_range,
    relative_date,
    week_start,
    weekday_parts,
)
from spendtrail.functions.numeric import cents, correlation, safe_divide
from spendtrail.operators.cleaning import where_dated
from spendtrail.operators.kpis import MEASURES, attach_channel, campaign_day_spend


def channel_daily_report(channel_daily: DataFrame) -> DataFrame:
    """Sort and number all rows by date descending, spend in cents descending, then channel."""
    report_window = Window.orderBy(
        desc_nulls_last("date"), cents("spend_usd").desc(), asc_nulls_first("channel")
    )
    return channel_daily.select(
        row_number().over(report_window).cast("bigint").alias("report_row"), "*"
    ).orderBy("report_row")


def completeness_profile(df: DataFrame, **columns: str) -> DataFrame:
    """Return one row with ``total_rows`` and the non-null count of each given column, aliased to its keyword."""
    return df.agg(
        count("*").alias("total_rows"),
        *(count(name).alias(label) for label, name in columns.items()),
    )


def _sort_by_revenue_desc(channels: DataFrame) -> DataFrame:
    return channels.orderBy(desc_nulls_last("revenue_usd"), "channel")


def channel_summary(channel_daily: DataFrame) -> DataFrame:
    """Aggregate each channel over all dates. Averages are unweighted means of daily ratios and ignore null ROAS."""
    return _sort_by_revenue_desc(
        channel_daily.groupBy("channel").agg(
            count("*").alias("days"),
            *sum_columns("spend_usd", "revenue_usd"),
            avg("ctr").alias("avg_ctr"),
            avg("roas").alias("avg_roas"),
        )
    )


def filter_recent_rows(
    df: DataFrame, as_of: dt.date | None = None, days: int = 7
) -> DataFrame:
    """Filter to rows dated on or after ``as_of`` minus ``days``. There is no upper bound."""
    return df.where(col("date") >= relative_date(-days, as_of))


def recent_channel_totals(
    channel_daily: DataFrame, as_of: dt.date | None = None, days: int = 7
) -> DataFrame:
    """Sum revenue, spend and clicks per channel over the rows selected by :func:`filter_recent_rows`."""
    recent = filter_recent_rows(channel_daily, as_of, days)
    return _sort_by_revenue_desc(
        recent.groupBy("channel").agg(
            *sum_columns("revenue_usd", "spend_usd", "clicks")
        )
    )


def daily_totals(channel_daily: DataFrame) -> DataFrame:
    """Aggregate daily KPIs across all channels. Missing dates are not filled."""
    totals = channel_daily.groupBy("date").agg(*sum_columns(*MEASURES))
    ctr = safe_divide("clicks", "impressions").alias("ctr")
    return totals.select(
        "date", "spend_usd", "impressions", "clicks", ctr, "revenue_usd"
    )


def revenue_moving_average(
    daily: DataFrame, window_size: int = 7, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a trailing moving average of revenue, ignoring nulls.

    The window frame is row-based, so it covers more calendar days when dates are missing.
    """
    trailing_window = (
        Window.partitionBy(*by)
        .orderBy("date")
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    moving_avg = (
        avg("revenue_usd").over(trailing_window).alias(f"revenue_usd_ma{window_size}")
    )
    return daily.select(*by, "date", "revenue_usd", moving_avg).orderBy(*by, "date")


def weekday_seasonality(daily: DataFrame) -> DataFrame:
    """Average daily revenue, spend and clicks by day of week, starting with Sunday."""
    return (
        daily.groupBy(*weekday_parts("date"))
        .agg(
            avg("revenue_usd").alias("avg_revenue"),
            avg("spend_usd").alias("avg_spend"),
            avg("clicks").alias("avg_clicks"),
        )
        .orderBy("dow")
    )


def spend_revenue_correlation(daily: DataFrame) -> DataFrame:
    """Return one row with the correlation between daily spend and revenue, which is null if undefined."""
    return daily.agg(
        correlation("spend_usd", "revenue_usd").alias("corr_spend_revenue")
    )


def channel_weekly_share(channel_daily: DataFrame) -> DataFrame:
    """Compute each channel's share of weekly spend and revenue, and its week-over-week revenue ratio."""
    weekly = (
        where_dated(channel_daily, "date")
        .groupBy(week_start("date").alias("week_start"), "channel")
        .agg(*sum_columns("spend_usd", "revenue_usd"))
        .select(
            "week_start", "channel", *fill_nulls_with_zero("spend_usd", "revenue_usd")
        )
    )
    week_window = Window.partitionBy("week_start")
    prior_week_window = (
        Window.partitionBy("channel")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly.select(
        "*",
        safe_divide("spend_usd", F.sum("spend_usd").over(week_window), None).alias(
            "spend_share"
        ),
        safe_divide("revenue_usd", F.sum("revenue_usd").over(week_window), None).alias(
            "revenue_share"
        ),
        safe_divide(
            "revenue_usd", F.sum("revenue_usd").over(prior_week_window), None
        ).alias("revenue_vs_prior_week"),
    )


def channel_anomaly_days(
    channel_daily: DataFrame,
    spike_ratio: float = 1.5,
    dip_ratio: float = 0.75,
    weeks: int = 3,
    min_samples: int = 3,
) -> DataFrame:
    """Detect anomalies in each channel's daily spend, impressions and clicks.

    The baseline is the median for the same weekday over up to ``weeks`` weeks on either side. Spend is compared in
    whole cents so that floating-point error does not misclassify a ratio exactly at a threshold.
    """
    metrics = (
        where_dated(channel_daily, "date")
        .withColumn("spend_usd", cents("spend_usd"))
        .unpivot(
            ["date", "channel"],
            ["spend_usd", "impressions", "clicks"],
            "metric",
            "observed",
        )
    )
    weekday_window = Window.partitionBy("channel", "metric", weekday("date")).orderBy(
        unix_date("date")
    )
    preceding_values = collect_list("observed").over(
        weekday_window.rangeBetween(-7 * weeks, -1)
    )
    following_values = collect_list("observed").over(
        weekday_window.rangeBetween(1, 7 * weeks)
    )
    size = F.size("neighbours")
    median = (
        get("neighbours", shiftright(size - 1, 1))
        + get("neighbours", shiftright(size, 1))
    ) / 2
    observed = col("observed")
    baseline = col("baseline")
    scale = when(col("metric") == "spend_usd", 100).otherwise(1)
    return (
        metrics.withColumn(
            "neighbours", sort_array(concat(preceding_values, following_values))
        )
        .where(size >= min_samples)
        .withColumn("baseline", median)
        .withColumn(
            "direction",
            when(observed >= spike_ratio * baseline, "spike").when(
                observed <= dip_ratio * baseline, "dip"
            ),
        )
        .where((baseline > 0) & all_not_null("direction"))
        .select(
            "date",
            "channel",
            "metric",
            (observed / scale).alias("observed"),
            (baseline / scale).alias("baseline"),
            (observed / baseline).alias("ratio"),
            "direction",
        )
    )


def channel_day_spend(spend: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sum spend per channel and day, excluding null dates. ``campaigns`` must have one row per campaign."""
    daily_spend = campaign_day_spend(spend).where(all_not_null("date"))
    return (
        attach_channel(daily_spend, campaigns)
        .groupBy("date", "channel")
        .agg(*sum_columns("spend_usd"))
    )


def booked_revenue(orders: DataFrame) -> DataFrame:
    """Sum order revenue per day regardless of click attribution, excluding null order dates."""
    return (
        orders.where(all_not_null("order_date"))
        .groupBy(col("order_date").alias("date"))
        .agg(*sum_columns("revenue_usd"))
    )


def lagged_spend_correlation(
    spend: DataFrame, orders: DataFrame, campaigns: DataFrame, max_lag: int = 7
) -> DataFrame:
    """Correlate each channel's daily spend with the revenue booked 0 to ``max_lag`` days later.

    Days missing either value are excluded rather than zero-filled.
    """
    return (
        channel_day_spend(spend, campaigns)
        .withColumn("lag_days", explode_int_range(0, max_lag))
        .withColumn("date", date_add("date", "lag_days"))
        .join(booked_revenue(orders), "date", "left")
        .groupBy("channel", "lag_days")
        .agg(
            count("revenue_usd").alias("day_pairs"),
            correlation("spend_usd", "revenue_usd").alias("correlation"),
        )
    )
