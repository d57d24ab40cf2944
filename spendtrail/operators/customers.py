"""Customer value and signup cohort metrics. All functions expect ``customers`` to have one row per customer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    floor,
    greatest,
    lit,
    percentile_approx,
    product,
    when,
)

from spendtrail.functions.columns import all_not_null, sum_columns, fill_nulls_with_zero
from spendtrail.functions.dates import explode_int_range, week_start
from spendtrail.functions.numeric import safe_divide
from spendtrail.operators.combine import join_dimension, union_by_name
from spendtrail.operators.kpis import union_event_logs, user_day_orders
from spendtrail.operators.running import add_running_totals
from spendtrail.operators.trends import channel_day_spend
from spendtrail.scratch import checkpoint


def _aggregate_user_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(
        count("*").alias("order_count"),
        *sum_columns("revenue_usd"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join customers to their daily order totals, keeping non-buyers and excluding guest orders."""
    return customers.join(
        user_day_orders(orders).withColumnRenamed("date", "order_date"),
        "user_id",
        "left",
    )


def customer_value(
    customers: DataFrame, impressions: DataFrame, clicks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return lifetime ad exposure and booked revenue per customer. Revenue is null for customers with no orders."""
    exposure = (
        union_event_logs(impressions, clicks)
        .groupBy("user_id")
        .agg(*sum_columns("impressions", "clicks"))
    )
    return (
        customers.join(exposure, "user_id", "left")
        .join(_aggregate_user_orders(orders), "user_id", "left")
        .select(
            *customers.columns,
            *fill_nulls_with_zero("impressions", "clicks", "order_count"),
            "revenue_usd",
            "first_order_date",
            "last_order_date",
        )
    )


def cohort_acquisition_cost(
    customers: DataFrame, orders: DataFrame, spend: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute CAC and LTV per channel and week from that week's spend, signups and their lifetime revenue."""
    acquired_customers = (
        customers.where(all_not_null("signup_date"))
        .join(_aggregate_user_orders(orders), "user_id", "left")
        .withColumnsRenamed({"signup_date": "date", "first_touch_channel": "channel"})
    )
    has_signups = col("signups") > 0
    return (
        union_by_name(channel_day_spend(spend, campaigns), acquired_customers)
        .groupBy(week_start("date").alias("week_start"), "channel")
        .agg(
            *sum_columns("spend_usd", "revenue_usd"), count("user_id").alias("signups")
        )
        .select(
            "week_start",
            "channel",
            *fill_nulls_with_zero("spend_usd", "signups", "revenue_usd"),
        )
        .withColumn("cac_usd", safe_divide("spend_usd", "signups", None))
        .withColumn("ltv_usd", safe_divide("revenue_usd", "signups", None))
        .withColumn(
            "ltv_to_cac",
            when(has_signups, safe_divide("revenue_usd", "spend_usd", None)),
        )
    )


def cohort_revenue_curve(
    customers: DataFrame, orders: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compute weekly revenue and cumulative LTV per signup-week cohort, using orders from signup through ``as_of``."""
    cohort_members = customers.where(col("signup_date") <= as_of).withColumn(
        "signup_week", week_start("signup_date")
    )
    weekly_sales = (
        customer_orders(cohort_members, orders)
        .where(col("order_date").between(col("signup_date"), as_of))
        .groupBy(
            "signup_week",
            floor(datediff("order_date", "signup_week") / 7)
            .cast("int")
            .alias("age_weeks"),
        )
        .agg(count_distinct("user_id").alias("buyers"), *sum_columns("revenue_usd"))
    )
    current_age = floor(datediff(lit(as_of), "signup_week") / 7).cast("int")
    cumulative_window = Window.partitionBy("signup_week").orderBy("age_weeks")
    return (
        cohort_members.groupBy("signup_week")
        .agg(count("*").alias("cohort_size"))
        .withColumn("age_weeks", explode_int_range(0, current_age))
        .join(weekly_sales, ["signup_week", "age_weeks"], "left")
        .select(
            "signup_week",
            "age_weeks",
            "cohort_size",
            *fill_nulls_with_zero("buyers", "revenue_usd"),
        )
        .withColumn("buyer_share", col("buyers") / col("cohort_size"))
        .withColumn(
            "cumulative_ltv",
            F.sum("revenue_usd").over(cumulative_window) / col("cohort_size"),
        )
    )


def time_to_first_order(
    customers: DataFrame, orders: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compute the Kaplan-Meier curve of days from signup to first order, per first-touch channel.

    Customers with no order by ``as_of`` are right-censored, so recent signups do not bias the conversion rate downward.
    """
    in_range = col("order_date").between(col("signup_date"), as_of)
    durations = (
        customer_orders(customers.where(col("signup_date") <= as_of), orders)
        .groupBy(*customers.columns)
        .agg(F.min(when(in_range, col("order_date"))).alias("first_order"))
        .groupBy(
            col("first_touch_channel").alias("channel"),
            datediff(coalesce("first_order", lit(as_of)), "signup_date").alias(
                "days_since_signup"
            ),
        )
        .agg(count("*").alias("leaving"), count("first_order").alias("conversions"))
    )
    channel_window = Window.partitionBy("channel")
    survival_prob = product(1 - col("conversions") / col("at_risk")).over(
        channel_window.orderBy("days_since_signup")
    )
    return (
        durations.withColumn(
            "at_risk",
            F.sum("leaving").over(channel_window.orderBy(desc("days_since_signup"))),
        )
        .where(col("conversions") > 0)
        .select(
            "channel",
            "days_since_signup",
            "at_risk",
            "conversions",
            (1 - survival_prob).alias("converted_share"),
        )
    )


def rfm_scores(orders: DataFrame, as_of: dt.date, num_quantiles: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``num_quantiles`` on recency, frequency and monetary value by exact percentile rank.

    The rank is the share of buyers with a strictly worse value. To avoid sorting buyers, score thresholds are derived
    from a histogram of each metric, and at most ``num_quantiles`` thresholds per metric are collected to the driver.
    """
    buyers = checkpoint(
        _aggregate_user_orders(
            orders.where(all_not_null("user_id") & (col("order_date") <= as_of))
        ).select(
            "user_id",
            datediff(lit(as_of), "last_order_date").alias("recency_days"),
            "order_count",
            F.round("revenue_usd", 2).alias("revenue_usd"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "money_score": col("revenue_usd"),
    }
    histogram = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    count_below = col("no_better") - col("count")
    score_thresholds = (
        add_running_totals(
            histogram, ["merit"], {"no_better": col("count")}, by=["score"]
        )
        .groupBy(
            "score",
            (1 + floor(num_quantiles * count_below / max(buyers.count(), 1))).alias(
                "grade"
            ),
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in score_thresholds:
        scores[name] = greatest(scores[name], when(metrics[name] >= threshold, score))
    return buyers.withColumns(scores)


def order_value_quantiles(
    orders: DataFrame,
    customers: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate order value percentiles per first-touch channel and ``device``, with a rank error of 1 / ``accuracy``.

    Guest orders have a null channel. Each estimate is an actual order value from its group.
    """
    channels = customers.select("user_id", col("first_touch_channel").alias("channel"))
    estimates = percentile_approx(
        "revenue_usd", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        join_dimension(
            orders.select("user_id", "device", "revenue_usd"), channels, "user_id"
        )
        .groupBy("channel", "device")
        .agg(
            count("*").alias("order_count"),
            *(
                estimates[index].alias(f"p{percentile}_usd")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
