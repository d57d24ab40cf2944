"""Daily campaign and channel KPIs, with revenue attributed to same-day clicks.

Every log is pre-aggregated by its grouping keys before any join, so skew in a campaign or user only adds map-side
work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from spendtrail.functions.columns import all_not_null, sum_columns, fill_nulls_with_zero
from spendtrail.functions.numeric import safe_divide
from spendtrail.operators.combine import union_by_name

CAMPAIGN_DAY = ("date", "campaign_id")
USER_DAY = ("user_id", "date")
MEASURES = ("spend_usd", "impressions", "clicks", "revenue_usd")


def count_events(events: DataFrame, count_col: str, *keys: str) -> DataFrame:
    """Count impressions or clicks by ``keys``, including duplicates. ``event_date`` is renamed to ``date``."""
    return (
        events.withColumnRenamed("event_date", "date")
        .groupBy(*keys)
        .agg(count("*").alias(count_col))
    )


def union_event_logs(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Union both logs, adding 0/1 ``impressions`` and ``clicks`` indicator columns that sum to row counts."""
    flagged_impressions = impressions.selectExpr(
        "*", "1L AS impressions", "0L AS clicks"
    )
    return flagged_impressions.unionByName(
        clicks.selectExpr("*", "0L AS impressions", "1L AS clicks")
    )


def campaign_day_impressions(impressions: DataFrame) -> DataFrame:
    """Count impressions per campaign and day."""
    return count_events(impressions, "impressions", *CAMPAIGN_DAY)


def campaign_day_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks per campaign and day."""
    return count_events(clicks, "clicks", *CAMPAIGN_DAY)


def campaign_day_spend(spend: DataFrame) -> DataFrame:
    """Sum spend per campaign and day."""
    return spend.groupBy(*CAMPAIGN_DAY).agg(*sum_columns("spend_usd"))


def user_day_orders(orders: DataFrame) -> DataFrame:
    """Aggregate ``order_count`` and booked ``revenue_usd`` per user and day."""
    return orders.groupBy("user_id", col("order_date").alias("date")).agg(
        count("*").alias("order_count"), *sum_columns("revenue_usd")
    )


def click_touches(clicks: DataFrame) -> DataFrame:
    """Count ``clicks`` per day, campaign and user."""
    return count_events(clicks, "clicks", *CAMPAIGN_DAY, "user_id")


def attribute_touches(touches: DataFrame, order_days: DataFrame) -> DataFrame:
    """Compute :func:`attribute_same_day` from the output of :func:`click_touches` and :func:`user_day_orders`."""
    return (
        touches.join(
            order_days.select(*USER_DAY, "revenue_usd"), list(USER_DAY), "left"
        )
        .groupBy(*CAMPAIGN_DAY)
        .agg(
            *sum_columns("clicks"),
            count("user_id").alias("clickers"),
            count("revenue_usd").alias("buyers"),
            *sum_columns("revenue_usd"),
        )
    )


def attribute_same_day(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute ``clicks``, distinct ``clickers``, the ``buyers`` among them and their revenue per clicked campaign-day.

    Every campaign a user clicked is credited with that user's full revenue for the day, so an order may be counted
    several times. Orders without a same-day click are unattributed. Revenue is null when there are no buyers.
    """
    return attribute_touches(click_touches(clicks), user_day_orders(orders))


def align_campaign_activity(*dfs: DataFrame) -> DataFrame:
    """Combine campaign-day measures with full outer join semantics, using a single shuffle.

    A measure is null where its input has no row. Null dates and campaigns never match, so each input keeps a separate
    row for them.
    """
    has_null_key = ~all_not_null(*CAMPAIGN_DAY)
    combined = union_by_name(
        *(
            df.withColumn("part", when(has_null_key, index))
            for index, df in enumerate(dfs)
        )
    )
    measures = [
        name for name in combined.columns if name not in (*CAMPAIGN_DAY, "part")
    ]
    return (
        combined.groupBy(*CAMPAIGN_DAY, "part")
        .agg(*sum_columns(*measures))
        .drop("part")
    )


def attach_attribution(
    daily_spend: DataFrame, daily_impressions: DataFrame, attribution: DataFrame
) -> DataFrame:
    """Combine spend and impressions with attributed clicks. Buyers and revenue are null without a date or campaign."""
    activity = align_campaign_activity(
        daily_spend, daily_impressions, attribution.drop("clickers")
    )
    has_keys = all_not_null(*CAMPAIGN_DAY)
    return activity.withColumns(
        {name: when(has_keys, col(name)) for name in ("buyers", "revenue_usd")}
    )


def attach_channel(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Left join the channel to campaign aggregates. Unknown ids get null; duplicate ids in ``campaigns`` fan out."""
    return activity.join(
        campaigns.select("campaign_id", "channel"), "campaign_id", "left"
    )


def daily_revenue(attribution: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the daily revenue totals of the KPI tables, which do not depend on spend or impressions."""
    attributed = attribution.where(all_not_null("campaign_id", "revenue_usd"))
    return (
        attach_channel(attributed, campaigns)
        .groupBy("date")
        .agg(*sum_columns("revenue_usd"))
    )


def campaign_daily_metrics(
    spend: DataFrame,
    impressions: DataFrame,
    clicks: DataFrame,
    orders: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Compute spend, traffic, attributed revenue, CTR, CVR and ROAS per campaign and day.

    Missing spend and counts default to 0, as do ratios without a positive denominator. Revenue stays null without
    buyers, and CTR is null on a day with impressions but no clicks. CVR is distinct buyers divided by total clicks.
    """
    return campaign_day_kpis(
        campaign_day_spend(spend),
        campaign_day_impressions(impressions),
        attribute_same_day(clicks, orders),
        campaigns,
    )


def campaign_day_kpis(
    daily_spend: DataFrame,
    daily_impressions: DataFrame,
    attribution: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Compute :func:`campaign_daily_metrics` from inputs already aggregated per campaign and day."""
    activity = attach_attribution(daily_spend, daily_impressions, attribution)
    return attach_channel(activity, campaigns).select(
        *CAMPAIGN_DAY,
        "channel",
        *fill_nulls_with_zero("spend_usd", "impressions", "clicks"),
        safe_divide("clicks", "impressions").alias("ctr"),
        "revenue_usd",
        safe_divide("buyers", "clicks").alias("cvr"),
        safe_divide(coalesce("revenue_usd", lit(0)), "spend_usd").alias("roas"),
    )


def channel_daily_metrics(campaign_daily: DataFrame) -> DataFrame:
    """Roll campaign KPIs up to channel and day, recomputing ratios from the sums.

    Despite its name, ``cvr_estimate`` is campaign rows per click and does not count conversions. ROAS is null where
    there is spend but no attributed revenue.
    """
    totals = campaign_daily.groupBy("date", "channel").agg(
        *sum_columns(*MEASURES), count("*").alias("campaign_rows")
    )
    return totals.select(
        "date",
        "channel",
        "spend_usd",
        "impressions",
        "clicks",
        safe_divide("clicks", "impressions").alias("ctr"),
        "revenue_usd",
        safe_divide("campaign_rows", "clicks").alias("cvr_estimate"),
        safe_divide("revenue_usd", "spend_usd").alias("roas"),
    )
