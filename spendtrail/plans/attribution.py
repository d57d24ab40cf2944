"""Jobs that attribute revenue and conversions to campaigns and channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendtrail.operators import attribution, journeys, kpis
from spendtrail.plans.inputs import open_tables


def user_day_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Sum booked revenue per user and day."""
    return kpis.user_day_orders(open_tables(spark, source).orders).select(
        "date", "user_id", "revenue_usd"
    )


def click_touches(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks per user, campaign and day."""
    return kpis.click_touches(open_tables(spark, source).clicks)


def attribute_same_day(spark: SparkSession, source: str) -> DataFrame:
    """Attribute buyers and their revenue to each campaign they clicked on the order date."""
    return open_tables(spark, source).attribution.drop("clicks")


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile daily booked revenue with attributed revenue."""
    tables = open_tables(spark, source)
    return attribution.revenue_reconciliation(tables.clicks, tables.orders)


def last_click_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each order to the user's last-clicked campaign within a one-week lookback window."""
    tables = open_tables(spark, source)
    return attribution.last_click_attribution(tables.clicks, tables.orders)


def multi_touch_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Compare campaign revenue under first-touch, linear and time-decay attribution."""
    tables = open_tables(spark, source)
    return attribution.multi_touch_attribution(tables.clicks, tables.orders)


def view_through_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute orders with no matching click to the user's latest impression."""
    tables = open_tables(spark, source)
    return attribution.view_through_attribution(
        tables.impressions, tables.clicks, tables.orders
    )


def shapley_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute the conversion rate to channels by Shapley value (average marginal contribution)."""
    tables = open_tables(spark, source)
    return attribution.shapley_attribution(
        tables.impressions, tables.orders, tables.current_campaigns
    )


def conversion_paths(spark: SparkSession, source: str) -> DataFrame:
    """List the channel sequences clicked in the week before an order, with revenue per path."""
    tables = open_tables(spark, source)
    return journeys.conversion_paths(
        tables.clicks, tables.orders, tables.current_campaigns
    )


def markov_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute conversions to channels by their removal effect in a Markov chain of user journeys."""
    tables = open_tables(spark, source)
    return journeys.markov_attribution(
        tables.clicks, tables.orders, tables.current_campaigns
    )


def campaign_journey_value(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probability that a click on each campaign eventually leads to a first order."""
    tables = open_tables(spark, source)
    return journeys.campaign_journey_value(tables.clicks, tables.orders)
