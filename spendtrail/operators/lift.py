"""Incremental campaign lift, measured with randomized holdout tests.

A subject is a user in one campaign's test. Arms are compared as assigned, regardless of ad exposure (intent-to-treat),
and only within a campaign, since holdout rates differ between campaigns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from spendtrail.functions.columns import all_not_null, sum_columns, fill_nulls_with_zero
from spendtrail.functions.numeric import safe_divide
from spendtrail.operators.attribution import RULES, credits_by_rule
from spendtrail.operators.kpis import user_day_orders
from spendtrail.scratch import checkpoint

TREATMENT, HOLDOUT = "treatment", "holdout"
WINDOW_DAYS = 14
SUBJECT_KEY = ("campaign_id", "user_id")
# Maps each output column prefix to its arm.
_ARMS = {"treated": TREATMENT, "holdout": HOLDOUT}


def lift_subjects(holdouts: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Return one row per subject in exactly one ``arm``, with its earliest ``assigned_date`` and ``window_end``."""
    return (
        holdouts.where(
            all_not_null(*SUBJECT_KEY, "assigned_date")
            & col("arm").isin(TREATMENT, HOLDOUT)
        )
        .withColumn("is_treated", col("arm") == TREATMENT)
        .groupBy(*SUBJECT_KEY)
        .agg(
            when(bool_and("is_treated"), TREATMENT)
            .when(~bool_or("is_treated"), HOLDOUT)
            .alias("arm"),
            F.min("assigned_date").alias("assigned_date"),
        )
        .where(all_not_null("arm"))
        .withColumn("window_end", date_add("assigned_date", window_days - 1))
    )


def with_window_orders(subjects: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each subject's ``orders`` and ``revenue_usd`` within its measurement window, defaulting to 0.

    Both sides are pre-aggregated, so even a user in every test only joins one row per campaign to one row per day.
    """
    order_days = user_day_orders(orders).withColumnsRenamed(
        {"user_id": "buyer_id", "order_count": "orders"}
    )
    return (
        subjects.join(
            order_days, (col("user_id") == col("buyer_id")) & _in_window(), "left"
        )
        .groupBy(*subjects.columns)
        .agg(*sum_columns("orders", "revenue_usd"))
        .select(*subjects.columns, *fill_nulls_with_zero("orders", "revenue_usd"))
    )


def incrementality(subjects: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each tested campaign's per-arm totals and its incremental orders and revenue over the holdout baseline.

    Incremental values are null if an arm is empty. The standard error is null if an arm has fewer than two subjects.
    """

    def aggregate_by_arm(
        measure: str, agg_func: Callable[[Column], Column], value: Column
    ) -> list[Column]:
        arm_values = {
            prefix: when(col("arm") == arm, value) for prefix, arm in _ARMS.items()
        }
        return [
            agg_func(arm_value).alias(f"{prefix}_{measure}")
            for prefix, arm_value in arm_values.items()
        ]

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0))

    def compute_lift(measure: str) -> Column:
        scale = when(
            col("treated_users") > 0, try_divide("treated_users", "holdout_users")
        )
        return (col(f"treated_{measure}") - scale * col(f"holdout_{measure}")).alias(
            f"incremental_{measure}"
        )

    variance = sum(
        try_divide(f"{prefix}_variance", f"{prefix}_users") for prefix in _ARMS
    )
    return (
        with_window_orders(subjects, orders)
        .groupBy("campaign_id")
        .agg(
            *aggregate_by_arm("users", count, lit(1)),
            *aggregate_by_arm("orders", sum_or_zero, col("orders")),
            *aggregate_by_arm("revenue_usd", sum_or_zero, col("revenue_usd")),
            *aggregate_by_arm("variance", var_samp, col("orders")),
        )
        .select("*", compute_lift("orders"), compute_lift("revenue_usd"))
        .withColumn("orders_standard_error", col("treated_users") * sqrt(variance))
        .drop(*(f"{prefix}_variance" for prefix in _ARMS))
    )


def attribution_lift_check(
    subjects: DataFrame,
    campaigns: DataFrame,
    impressions: DataFrame,
    clicks: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Compare measured revenue lift with attributed revenue for the same subjects, per channel and attribution rule.

    ``correction_factor`` is lift divided by attributed revenue. Only campaigns with subjects in both arms are included,
    but the rules allocate orders across all campaigns. ``campaigns`` must have one row per campaign.
    """
    credit_cols = [f"{rule}_usd" for rule in RULES]
    subjects = checkpoint(subjects)
    attributed_revenue = (
        subjects.where(col("arm") == TREATMENT)
        .join(credits_by_rule(impressions, clicks, orders), list(SUBJECT_KEY))
        .where(_in_window())
        .groupBy("campaign_id")
        .agg(*sum_columns(*credit_cols))
    )
    channel_totals = (
        incrementality(subjects, orders)
        .where(all_not_null("incremental_revenue_usd"))
        .join(attributed_revenue, "campaign_id", "left")
        .join(campaigns.select("campaign_id", "channel"), "campaign_id", "left")
        .groupBy("channel")
        .agg(
            count("*").alias("campaign_count"),
            *sum_columns("treated_users", "incremental_revenue_usd"),
            *(coalesce(F.sum(f"{rule}_usd"), lit(0.0)).alias(rule) for rule in RULES),
        )
    )
    lift_cols = ["campaign_count", "treated_users", "incremental_revenue_usd"]
    correction_factor = safe_divide(
        "incremental_revenue_usd", "credited_usd", None
    ).alias("correction_factor")
    by_rule = channel_totals.unpivot(
        ["channel", *lift_cols], list(RULES), "rule", "credited_usd"
    )
    return by_rule.select(
        "channel", "rule", *lift_cols, "credited_usd", correction_factor
    )


def _in_window() -> Column:
    return col("date").between(col("assigned_date"), col("window_end"))
