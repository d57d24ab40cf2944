"""Audience reach and engagement metrics. ``campaigns`` must always have one row per campaign."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from spendtrail.functions.columns import all_not_null, sum_columns, fill_nulls_with_zero
from spendtrail.functions.dates import (
    HOUR_SECONDS,
    explode_int_range,
    time_bucket,
    utc_date,
    weekday_parts,
)
from spendtrail.functions.numeric import safe_divide
from spendtrail.operators.attribution import LOOKBACK_DAYS, join_lookback
from spendtrail.operators.cleaning import where_dated
from spendtrail.operators.combine import join_dimension, union_by_name
from spendtrail.operators.kpis import (
    USER_DAY,
    attach_channel,
    union_event_logs,
    count_events,
    user_day_orders,
)
from spendtrail.scratch import checkpoint

SEGMENT_COLUMNS = ("channel", "device", "country", "placement")

# Campaign reach uses theta sketches, which keep the 2^13 smallest user hashes: exact for the many small campaigns,
# within about 1.1% for large ones, and independent of row order.
THETA_LOG_SIZE = 13
# Stored daily audiences are always large, so they use HyperLogLog sketches: about 0.8% error in at most 16 KiB.
HLL_LOG_SIZE = 14


def with_channel(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the campaign's channel to each event, or null if the campaign is not in ``campaigns``."""
    return join_dimension(
        events, campaigns.select("campaign_id", "channel"), "campaign_id"
    )


def segment_ctr_cube(
    impressions: DataFrame, clicks: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute impressions, clicks and CTR for every subset of the segment columns.

    ``grouped_by`` identifies the grouping set, which distinguishes a null value from a rolled-up column.
    """
    events = union_event_logs(impressions, clicks).drop(
        "user_id", "event_ts", "event_date"
    )
    # Pre-aggregate to the finest grain so the cube's 16x row expansion applies to aggregates instead of raw events.
    segment_totals = (
        with_channel(events, campaigns)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(*sum_columns("impressions", "clicks"))
    )
    grouping_set = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in SEGMENT_COLUMNS)
    )
    return (
        segment_totals.cube(*SEGMENT_COLUMNS)
        .agg(grouping_set.alias("subset"), *sum_columns("impressions", "clicks"))
        .select(
            when(col("subset") == "", "all")
            .otherwise(col("subset"))
            .alias("grouped_by"),
            *SEGMENT_COLUMNS,
            "impressions",
            "clicks",
            safe_divide("clicks", "impressions").alias("ctr"),
        )
    )


def campaign_funnel(
    impressions: DataFrame,
    clicks: DataFrame,
    orders: DataFrame,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count the users who viewed each campaign, then clicked it, then ordered within ``days`` of such a click.

    A user clicked after their first impression if and only if their last click came after it. The funnel therefore
    needs only three timestamps per user and campaign, which avoids joining the raw event logs.
    """
    has_keys = all_not_null("user_id", "campaign_id")
    click_days = (
        clicks.where(has_keys & all_not_null("event_date"))
        .groupBy("user_id", "campaign_id", "event_date")
        .agg(F.max("event_ts").alias("clicked_at"))
    )
    converting_clicks = join_lookback(click_days, user_day_orders(orders), days, "semi")
    views = impressions.where(has_keys).select(
        "user_id", "campaign_id", col("event_ts").alias("seen_at")
    )
    return (
        union_by_name(
            views,
            click_days,
            converting_clicks.withColumnRenamed("clicked_at", "won_at"),
        )
        .groupBy("user_id", "campaign_id")
        .agg(
            F.min("seen_at").alias("seen_at"),
            *(F.max(name).alias(name) for name in ("clicked_at", "won_at")),
        )
        .where(all_not_null("seen_at"))
        .groupBy("campaign_id")
        .agg(
            count("*").alias("reached"),
            count_if(col("clicked_at") >= col("seen_at")).alias("clicked"),
            count_if(col("won_at") >= col("seen_at")).alias("bought"),
        )
        .withColumn("click_rate", safe_divide("clicked", "reached"))
        .withColumn("buy_rate", safe_divide("bought", "clicked"))
    )


def frequency_response(
    impressions: DataFrame,
    clicks: DataFrame,
    campaigns: DataFrame,
    max_frequency: int = 10,
) -> DataFrame:
    """Aggregate clicks by channel and ad frequency (impressions per user and campaign).

    The ``max_frequency`` bucket also includes all higher frequencies.
    """
    exposures = (
        union_event_logs(impressions, clicks)
        .where(all_not_null("user_id", "campaign_id"))
        .groupBy("user_id", "campaign_id")
        .agg(*sum_columns("impressions", "clicks"))
        .where(col("impressions") > 0)
        .withColumn("frequency", least("impressions", lit(max_frequency)).cast("int"))
    )
    per_campaign = exposures.groupBy("campaign_id", "frequency").agg(
        count("*").alias("exposures"),
        count_if(col("clicks") > 0).alias("clicked_exposures"),
        *sum_columns("impressions", "clicks"),
    )
    return (
        attach_channel(per_campaign, campaigns)
        .groupBy("channel", "frequency")
        .agg(*sum_columns("exposures", "impressions", "clicks", "clicked_exposures"))
        .withColumn("ctr", safe_divide("clicks", "impressions"))
    )


def daypart_performance(
    impressions: DataFrame, clicks: DataFrame, orders: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Aggregate traffic by channel, weekday and UTC hour, with the share of clicks from users who ordered that day."""
    hour = (
        pmod(time_bucket("event_ts", HOUR_SECONDS), lit(24)).cast("int").alias("hour")
    )
    impression_events = where_dated(impressions, "event_ts").select(
        "campaign_id",
        utc_date("event_ts").alias("date"),
        hour,
        lit(1).alias("impressions"),
    )
    hourly_clicks = (
        count_events(
            where_dated(clicks, "event_ts").select("*", hour),
            "clicks",
            *USER_DAY,
            "campaign_id",
            "hour",
        )
        .join(user_day_orders(orders), list(USER_DAY), "left")
        .withColumn("buyer_clicks", when(all_not_null("order_count"), col("clicks")))
        .select("campaign_id", "date", "hour", "clicks", "buyer_clicks")
    )
    count_cols = ("impressions", "clicks", "buyer_clicks")
    return (
        with_channel(union_by_name(impression_events, hourly_clicks), campaigns)
        .groupBy("channel", "date", "hour")
        .agg(*sum_columns(*count_cols))
        .groupBy("channel", *weekday_parts("date"), "hour")
        .agg(*sum_columns(*count_cols))
        .select("channel", "dow", "weekday", "hour", *fill_nulls_with_zero(*count_cols))
        .withColumn("ctr", safe_divide("clicks", "impressions"))
        .withColumn("buyer_click_share", safe_divide("buyer_clicks", "clicks"))
    )


def channel_audience_overlap(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the exact number of users shared by each pair of channels, including pairs with no overlap.

    Users are first counted per channel combination, so pairs are generated once per combination rather than per user.
    """
    channel_sets = checkpoint(
        with_channel(impressions.select("user_id", "campaign_id"), campaigns)
        .where(all_not_null("user_id", "channel"))
        .select("user_id", "channel")
        .distinct()
        .groupBy("user_id")
        .agg(sort_array(collect_list("channel")).alias("mix"))
        .groupBy("mix")
        .agg(count("*").alias("users"))
    )
    audiences = (
        channel_sets.select(explode("mix").alias("channel"), "users")
        .groupBy("channel")
        .agg(*sum_columns("users"))
    )
    all_channels = audiences.agg(
        sort_array(collect_list("channel")).alias("mix"), lit(0).alias("users")
    )
    overlaps = (
        union_by_name(channel_sets, all_channels)
        .select("*", posexplode("mix").alias("index", "channel_a"))
        .withColumn("channel_b", explode(F.slice("mix", col("index") + 2, size("mix"))))
        .groupBy("channel_a", "channel_b")
        .agg(F.sum("users").alias("shared_users"))
    )
    union_size = col("users_a") + col("users_b") - col("shared_users")
    return (
        overlaps.join(audiences.toDF("channel_a", "users_a"), "channel_a")
        .join(audiences.toDF("channel_b", "users_b"), "channel_b")
        .select("channel_a", "channel_b", "users_a", "users_b", "shared_users")
        .withColumn("jaccard", col("shared_users") / union_size)
    )


def campaign_reach(impressions: DataFrame) -> DataFrame:
    """Estimate each campaign's distinct users and average frequency, shuffling sketches instead of user ids."""
    reach = theta_sketch_estimate(theta_sketch_agg("user_id", THETA_LOG_SIZE))
    return (
        impressions.where(all_not_null("user_id", "campaign_id"))
        .groupBy("campaign_id")
        .agg(count("*").alias("impressions"), least(reach, count("*")).alias("reach"))
        .withColumn("frequency", col("impressions") / col("reach"))
    )


def daily_audiences(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the impression count and a mergeable ``audience`` sketch of known users per channel and day."""
    valid_impressions = where_dated(impressions, "event_date").where(
        all_not_null("user_id")
    )
    return (
        with_channel(
            valid_impressions.select("user_id", "campaign_id", "event_date"), campaigns
        )
        .groupBy(col("event_date").alias("date"), "channel")
        .agg(
            count("*").alias("impressions"),
            hll_sketch_agg("user_id", HLL_LOG_SIZE).alias("audience"),
        )
    )


def rolling_reach(
    audiences: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users over trailing windows of ``window_sizes`` days for each :func:`daily_audiences` row."""
    window_sizes = sorted(window_sizes)
    age = col("age")
    reach_cols = (
        hll_sketch_estimate(hll_union_agg(when(age < days, col("audience")))).alias(
            f"reach_{days}d"
        )
        for days in window_sizes
    )
    estimates = (
        audiences.withColumn("age", explode_int_range(0, window_sizes[-1] - 1))
        .groupBy(date_add("date", age).alias("date"), "channel")
        .agg(
            F.max(when(age == 0, col("impressions"))).alias("impressions"), *reach_cols
        )
        .where(all_not_null("impressions"))
    )
    # Enforce monotonicity: estimation error must not give a longer window a lower reach than a shorter one.
    for shorter, longer in zip(window_sizes, window_sizes[1:]):
        estimates = estimates.withColumn(
            f"reach_{longer}d", greatest(f"reach_{shorter}d", f"reach_{longer}d")
        )
    return estimates
