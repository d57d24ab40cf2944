"""Audience and traffic jobs: response, reach, overlap and invalid click detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators import audience, overlap, traffic
from spendtrail.plans.inputs import open_tables
from spendtrail.sources.warehouse import Warehouse

DAILY_AUDIENCES_TABLE = "channel_daily_audiences"


def segment_ctr_cube(spark: SparkSession, source: str) -> DataFrame:
    """Build a cube of impressions, clicks and CTR by channel, device, country and placement."""
    tables = open_tables(spark, source)
    return audience.segment_ctr_cube(
        tables.impressions, tables.clicks, tables.current_campaigns
    )


def campaign_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count users per campaign at each funnel stage: impression, click and purchase."""
    tables = open_tables(spark, source)
    return audience.campaign_funnel(tables.impressions, tables.clicks, tables.orders)


def frequency_response(spark: SparkSession, source: str) -> DataFrame:
    """Measure response by impression frequency per user and campaign, to inform frequency caps."""
    tables = open_tables(spark, source)
    return audience.frequency_response(
        tables.impressions, tables.clicks, tables.current_campaigns
    )


def daypart_performance(spark: SparkSession, source: str) -> DataFrame:
    """Report each channel's clicks and buyer clicks by hour of week, for ad scheduling."""
    tables = open_tables(spark, source)
    return audience.daypart_performance(
        tables.impressions, tables.clicks, tables.orders, tables.current_campaigns
    )


def channel_audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact number of users shared by each pair of channels."""
    tables = open_tables(spark, source)
    return audience.channel_audience_overlap(
        tables.impressions, tables.current_campaigns
    )


def approx_campaign_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each campaign's unique reach and average frequency."""
    return audience.campaign_reach(open_tables(spark, source).impressions)


def approx_rolling_reach(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Store a sketch of each channel's daily audience, and estimate 1, 7 and 28-day reach from the stored sketches."""
    tables = open_tables(spark, source)
    sketches = audience.daily_audiences(tables.impressions, tables.current_campaigns)
    return audience.rolling_reach(
        Warehouse(spark, namespace).overwrite_table(DAILY_AUDIENCES_TABLE, sketches)
    )


def approx_campaign_overlap(
    spark: SparkSession, source: str, similarity: float = 0.1
) -> DataFrame:
    """Find campaign pairs with high audience overlap."""
    return overlap.campaign_overlap(open_tables(spark, source).impressions, similarity)


def approx_heavy_users(
    spark: SparkSession, source: str, min_share: float = 0.0005
) -> DataFrame:
    """Find heavy hitters, such as crawlers and shared devices, with at least ``min_share`` of impressions."""
    return traffic.find_heavy_users(open_tables(spark, source).impressions, min_share)


def match_clicks_to_impressions(spark: SparkSession, source: str) -> DataFrame:
    """Match each click to its preceding impression to identify unmatched clicks and measure time to click."""
    tables = open_tables(spark, source)
    return traffic.match_clicks_to_impressions(tables.impressions, tables.clicks)


def suspicious_clickers(spark: SparkSession, source: str) -> DataFrame:
    """Flag user-days with suspected bot clicks, which inflate CTR and the training set."""
    tables = open_tables(spark, source)
    return traffic.suspicious_clickers(tables.impressions, tables.clicks)
