"""Customer and signup cohort analysis jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendtrail.models import segments
from spendtrail.operators import cleaning, customers
from spendtrail.plans.inputs import RUN_DATE, open_tables
from spendtrail.sources.feeds import ORDERS, read_raw


def customer_orders(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate order count and revenue per customer and order date, including non-buyers."""
    tables = open_tables(spark, source)
    return customers.customer_orders(tables.current_customers, tables.orders)


def customer_value(spark: SparkSession, source: str) -> DataFrame:
    """Build one profile per customer with ad exposure and booked lifetime value, including non-buyers."""
    tables = open_tables(spark, source)
    return customers.customer_value(
        tables.current_customers, tables.impressions, tables.clicks, tables.orders
    )


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customers into five segments by ad engagement and purchase activity."""
    return segments.customer_segments(customer_value(spark, source))


def cohort_acquisition_cost(spark: SparkSession, source: str) -> DataFrame:
    """Compare each channel's weekly spend with the customers it acquired and their revenue."""
    tables = open_tables(spark, source)
    return customers.cohort_acquisition_cost(
        tables.current_customers, tables.orders, tables.spend, tables.current_campaigns
    )


def cohort_revenue_curve(
    spark: SparkSession, source: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Track weekly buyer counts and cumulative revenue per customer for each signup cohort."""
    tables = open_tables(spark, source)
    return customers.cohort_revenue_curve(
        tables.current_customers, tables.orders, run_date
    )


def time_to_first_order(
    spark: SparkSession, source: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Estimate the time from signup to first order for each channel."""
    tables = open_tables(spark, source)
    return customers.time_to_first_order(
        tables.current_customers, tables.orders, run_date
    )


def rfm_scores(
    spark: SparkSession, source: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM), for targeting."""
    return customers.rfm_scores(open_tables(spark, source).orders, run_date)


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate order value quantiles by acquisition channel and device.

    The silver orders table has no ``device`` column, so this job requires the raw feeds.
    """
    orders = cleaning.clean_orders(read_raw(spark, source, ORDERS), keep=["device"])
    return customers.order_value_quantiles(
        orders, open_tables(spark, source).current_customers
    )
