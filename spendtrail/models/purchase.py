"""Predict which customers will place an order in the next week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, datediff, floor, lit

from spendtrail.functions.numeric import log2_bucket
from spendtrail.models.search import fit_probability_scorer
from spendtrail.operators.combine import union_by_name
from spendtrail.scratch import checkpoint

_EVENT_TYPES = ("impressions", "clicks", "orders")
_FEATURES = (
    *(
        f"{period}_{event_type}_level"
        for event_type in _EVENT_TYPES
        for period in ("recent", "earlier")
    ),
    "tenure_level",
    "is_new",
)


def next_week_purchases(
    customers: DataFrame,
    impressions: DataFrame,
    clicks: DataFrame,
    orders: DataFrame,
    cutoff: dt.date,
    training_weeks: int = 2,
) -> DataFrame:
    """Return each customer's probability of ordering in the seven days after ``cutoff``, with the actual outcome.

    Only customers who signed up by the cutoff are scored. The model is trained on snapshots from 1 to
    ``training_weeks`` weeks earlier, whose labels were known by the cutoff, so no later data leaks into the scores.
    """
    activity = _weekly_activity(impressions, clicks, orders, cutoff, training_weeks)
    histories = checkpoint(
        customers.where(col("signup_date") <= cutoff)
        .select("user_id", datediff(lit(cutoff), "signup_date").alias("tenure_days"))
        .join(activity, "user_id", "left")
        .fillna(0, activity.drop("user_id").columns)
    )
    train_df = union_by_name(
        *(_snapshot(histories, week) for week in range(1, training_weeks + 1))
    )
    scored = fit_probability_scorer(train_df, _FEATURES, "ordered")(
        _snapshot(histories, 0)
    )
    return scored.select("user_id", "recent_impressions", "ordered", "score")


def _weekly_activity(
    impressions: DataFrame,
    clicks: DataFrame,
    orders: DataFrame,
    cutoff: dt.date,
    num_weeks: int,
) -> DataFrame:
    """Count each user's events by type, during and before each week. Week 0 ends on the cutoff; week -1 follows it."""
    sources = zip(
        _EVENT_TYPES,
        (impressions, clicks, orders),
        ("event_date", "event_date", "order_date"),
    )
    events = union_by_name(
        *(
            df.select(
                "user_id",
                floor(datediff(lit(cutoff), date_col) / 7).alias(f"{event_type}_week"),
            )
            for event_type, df, date_col in sources
        )
    )
    count_exprs = [count_if(col("orders_week") == -1).alias("orders_in_-1")]
    for event_type in _EVENT_TYPES:
        for week in range(num_weeks + 1):
            count_exprs.append(
                count_if(col(f"{event_type}_week") == week).alias(
                    f"{event_type}_in_{week}"
                )
            )
            count_exprs.append(
                count_if(col(f"{event_type}_week") > week).alias(
                    f"{event_type}_before_{week}"
                )
            )
    return events.groupBy("user_id").agg(*count_exprs)


def _snapshot(histories: DataFrame, week: int) -> DataFrame:
    """Build customer features as of the end of ``week``, labeled by whether the customer ordered the following week."""
    tenure = col("tenure_days") - 7 * week
    return histories.where(tenure >= 0).select(
        "user_id",
        col(f"impressions_in_{week}").alias("recent_impressions"),
        (col(f"orders_in_{week - 1}") > 0).cast("int").alias("ordered"),
        *(
            log2_bucket(col(f"{event_type}_in_{week}")).alias(
                f"recent_{event_type}_level"
            )
            for event_type in _EVENT_TYPES
        ),
        *(
            log2_bucket(col(f"{event_type}_before_{week}")).alias(
                f"earlier_{event_type}_level"
            )
            for event_type in _EVENT_TYPES
        ),
        log2_bucket(tenure).alias("tenure_level"),
        (tenure < 7).cast("double").alias("is_new"),
    )
