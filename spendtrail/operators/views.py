"""The three dashboard views.

A catalog can only store a view as SQL text, so each is defined once in SQL. The functions run the same queries against
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CHANNEL_KPIS_SQL = """
SELECT date, channel, spend_usd, impressions, clicks, ctr, revenue_usd, roas,
       try_divide(spend_usd, clicks) AS cpc_estimate,
       try_divide(spend_usd, revenue_usd) AS cost_to_revenue_ratio
FROM {channel_daily}
"""

CAMPAIGN_PERFORMANCE_SQL = """
SELECT date, listed.campaign_id, campaign_name, listed.channel,
       spend_usd, impressions, clicks, ctr, revenue_usd, roas
FROM {campaign_daily} AS daily
JOIN {campaigns} AS listed ON listed.campaign_id = daily.campaign_id
"""

# Pre-aggregate both sides per user to avoid join fan-out when a user has multiple customer records and orders.
COHORT_LTV_SQL = """
WITH members AS (
    SELECT user_id, trunc(signup_date, 'week') AS monday, first_touch_channel AS channel, count(*) AS listings
    FROM {customers}
    GROUP BY ALL
), purchases AS (
    SELECT user_id, sum(revenue_usd) AS booked_usd FROM {orders} GROUP BY user_id
), cohorts AS (
    SELECT monday, channel, count(members.user_id) AS signups, count(purchases.user_id) AS buyers,
           sum(listings * booked_usd) AS revenue_usd
    FROM members LEFT JOIN purchases ON purchases.user_id = members.user_id
    GROUP BY monday, channel
)
SELECT timestamp_seconds(unix_date(monday) * 86400L) AS signup_week, channel, signups, buyers, revenue_usd,
       coalesce(try_divide(revenue_usd, buyers), 0) AS ltv_per_buyer
FROM cohorts
ORDER BY signup_week DESC NULLS LAST, channel
"""


def channel_kpis(channel_daily: DataFrame) -> DataFrame:
    """Return daily channel KPIs with cost per click and cost-to-revenue ratio, each null on division by zero."""
    return channel_daily.sparkSession.sql(CHANNEL_KPIS_SQL, channel_daily=channel_daily)


def campaign_performance(campaign_daily: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Inner join daily campaign KPIs to every matching record in ``campaigns``. Unmatched campaigns are dropped."""
    return campaigns.sparkSession.sql(
        CAMPAIGN_PERFORMANCE_SQL, campaign_daily=campaign_daily, campaigns=campaigns
    )


def cohort_ltv(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return signups, buyers and booked revenue per buyer by signup week and first-touch channel, latest week first.

    Orders are not filtered by date. A user with n records in a cohort is one signup, but their orders count n times.
    """
    return customers.sparkSession.sql(
        COHORT_LTV_SQL, customers=customers, orders=orders
    )
