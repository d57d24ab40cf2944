"""Traffic quality checks: unmatched clicks, suspected bot clicks and heavy users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    explode,
    isnull,
    try_divide,
    unix_seconds,
    when,
)

from spendtrail.functions.columns import all_not_null, sum_columns, fill_nulls_with_zero
from spendtrail.functions.dates import DAY_SECONDS, time_bucket
from spendtrail.operators.cleaning import where_dated
from spendtrail.operators.combine import (
    find_hot_keys,
    prefilter_by_keys,
    repeat_rows,
    union_by_name,
)
from spendtrail.operators.kpis import USER_DAY, count_events
from spendtrail.scratch import checkpoint

_USER_CAMPAIGN_KEYS = ("user_id", "campaign_id")


def match_clicks_to_impressions(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """As-of join each click to the latest impression for its user and campaign within a 24-hour lookback, if any.

    Both logs are partitioned by user, campaign and day, and each click is replicated to the previous day's partition.
    The impression log is shuffled only for a semi join to the partitions that have clicks. The remaining impressions
    are deduplicated per second, which bounds each window partition to a few rows per second of the day.
    """
    partition_keys = [*_USER_CAMPAIGN_KEYS, "day"]
    day = time_bucket("event_ts", DAY_SECONDS)
    distinct_clicks = checkpoint(
        clicks.groupBy(*_USER_CAMPAIGN_KEYS, "event_ts").agg(count("*").alias("copies"))
    )
    replicated_clicks = distinct_clicks.withColumn("day", explode(array(day - 1, day)))
    candidate_impressions = (
        prefilter_by_keys(impressions, distinct_clicks.select(*_USER_CAMPAIGN_KEYS))
        .transform(where_dated, "event_ts")
        .select(*_USER_CAMPAIGN_KEYS, "event_ts", day.alias("day"))
        .join(replicated_clicks, partition_keys, "left_semi")
        .distinct()
    )
    # Impressions have a null ``copies``, so they sort before clicks with the same timestamp.
    running_window = Window.partitionBy(*partition_keys).orderBy(
        "event_ts", asc_nulls_first("copies")
    )
    delay = unix_seconds("click_ts") - unix_seconds("impression_ts")
    matched = (
        union_by_name(replicated_clicks, candidate_impressions)
        .withColumn(
            "impression_ts",
            F.max(when(isnull("copies"), col("event_ts"))).over(running_window),
        )
        .where(all_not_null("copies"))
        .withColumnRenamed("event_ts", "click_ts")
        .groupBy(*_USER_CAMPAIGN_KEYS, "click_ts", "copies")
        .agg(
            F.max(when(delay <= DAY_SECONDS, col("impression_ts"))).alias(
                "impression_ts"
            )
        )
    )
    return repeat_rows(matched, "copies").withColumn("delay_seconds", delay)


def suspicious_clickers(
    impressions: DataFrame,
    clicks: DataFrame,
    min_clicks: int = 5,
    burst_seconds: int = 60,
) -> DataFrame:
    """Return user-days with a click burst or with more clicks than impressions.

    Both checks require at least ``min_clicks`` clicks; for a burst, they must fall within ``burst_seconds``.
    Clicks are pre-aggregated per second, which bounds each window partition to one row per second of the day.
    """
    burst_window = (
        Window.partitionBy(*USER_DAY)
        .orderBy(unix_seconds("event_ts"))
        .rangeBetween(0, burst_seconds - 1)
    )
    candidate_days = checkpoint(
        count_events(
            clicks.where(all_not_null("user_id", "event_ts")),
            "clicks",
            *USER_DAY,
            "event_ts",
        )
        .withColumn("span_clicks", F.sum("clicks").over(burst_window))
        .groupBy(*USER_DAY)
        .agg(*sum_columns("clicks"), F.max("span_clicks").alias("peak_clicks"))
        .where(col("clicks") >= min_clicks)
    )
    impression_counts = count_events(
        prefilter_by_keys(impressions, candidate_days.select("user_id")),
        "impressions",
        *USER_DAY,
    )
    return (
        candidate_days.join(
            where_dated(impression_counts, "date"), list(USER_DAY), "left"
        )
        .select(
            *USER_DAY, "clicks", *fill_nulls_with_zero("impressions"), "peak_clicks"
        )
        .withColumn("is_burst", col("peak_clicks") >= min_clicks)
        .withColumn("is_excess", col("clicks") > col("impressions"))
        .where(col("is_burst") | col("is_excess"))
    )


def find_heavy_users(impressions: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Return users who account for at least ``min_share`` of the impressions with a non-null ``user_id``."""
    return find_hot_keys(
        impressions.where(all_not_null("user_id")), "user_id", min_share
    ).select(
        "user_id",
        col("rows").alias("impressions"),
        try_divide("rows", "total_rows").alias("impression_share"),
        col("total_rows").alias("total_impressions"),
    )
