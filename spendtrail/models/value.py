"""Short-term revenue prediction per customer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    exp,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from spendtrail.functions.numeric import log2_bucket
from spendtrail.models.search import build_assembler
from spendtrail.operators.cleaning import where_dated
from spendtrail.operators.combine import union_by_name
from spendtrail.scratch import checkpoint
from spendtrail.threads import run_concurrently

_EVENT_TYPES = ("impressions", "clicks", "orders")
_COUNT_COLUMNS = tuple(
    f"{window}_{event_type}"
    for event_type in _EVENT_TYPES
    for window in ("week", "period")
)
_FEATURES = (
    *(f"{name}_level" for name in _COUNT_COLUMNS),
    "has_ordered",
    "tenure_level",
)


def predicted_value(
    customers: DataFrame,
    impressions: DataFrame,
    clicks: DataFrame,
    orders: DataFrame,
    cutoffs: Sequence[dt.date],
    as_of: dt.date,
    horizon_days: int = 28,
) -> DataFrame:
    """Predict revenue over the ``horizon_days`` after each cutoff for every customer signed up by that date.

    A Poisson regression predicts the order count, which is multiplied by the average order value so that outlier
    orders do not dominate the fit. It is trained on the snapshot from ``horizon_days`` earlier, which prevents leakage
    from after the cutoff. ``recent_usd`` is the revenue of the preceding period. ``actual_usd`` is null if the forecast
    period is incomplete on ``as_of``. ``customers`` must have one row per id.
    """
    horizon = dt.timedelta(horizon_days)
    snapshot_dates = sorted({*cutoffs, *(cutoff - horizon for cutoff in cutoffs)})
    snapshots = checkpoint(
        _snapshots(customers, impressions, clicks, orders, snapshot_dates, horizon_days)
    )

    def predict(cutoff: dt.date) -> DataFrame:
        predicted = _fit_revenue_model(
            snapshots.where(col("cutoff_date") == cutoff - horizon)
        )
        actual = when(lit(cutoff + horizon <= as_of), col("actual_usd"))
        return snapshots.where(col("cutoff_date") == cutoff).select(
            "cutoff_date",
            "user_id",
            "recent_usd",
            actual.alias("actual_usd"),
            predicted.alias("predicted_usd"),
        )

    return union_by_name(*run_concurrently(customers.sparkSession, predict, cutoffs))


def _snapshots(
    customers: DataFrame,
    impressions: DataFrame,
    clicks: DataFrame,
    orders: DataFrame,
    snapshot_dates: Sequence[dt.date],
    horizon_days: int,
) -> DataFrame:
    """Build point-in-time customer features and future order labels for all dates in one pass over the event logs."""
    sources = zip(
        _EVENT_TYPES,
        (impressions, clicks, orders.withColumnRenamed("order_date", "event_date")),
    )
    events = union_by_name(
        *(
            where_dated(df, "event_date").withColumn(event_type, lit(1))
            for event_type, df in sources
        )
    )

    def aggregate_activity(snapshot_date: dt.date) -> Column:
        def sum_in_window(name: str, start_offset: int, end_offset: int) -> Column:
            return F.sum(
                when(
                    datediff("event_date", lit(snapshot_date)).between(
                        start_offset, end_offset
                    ),
                    col(name),
                )
            )

        window_sizes = {"week": 7, "period": horizon_days}
        return struct(
            *(
                sum_in_window(event_type, 1 - days, 0).alias(f"{window}_{event_type}")
                for event_type in _EVENT_TYPES
                for window, days in window_sizes.items()
            ),
            sum_in_window("revenue_usd", 1 - horizon_days, 0).alias("recent_usd"),
            sum_in_window("revenue_usd", 1, horizon_days).alias("actual_usd"),
            sum_in_window("orders", 1, horizon_days).alias("next_orders"),
        )

    user_activity = events.groupBy("user_id").agg(
        array(*map(aggregate_activity, snapshot_dates)).alias("history")
    )
    tenure = datediff("cutoff_date", "signup_date")
    tenure_level = log2_bucket(least(tenure, lit(horizon_days)))
    return (
        customers.join(user_activity, "user_id", "left")
        .select(
            "*", posexplode(lit(list(snapshot_dates))).alias("place", "cutoff_date")
        )
        .where(tenure >= 0)
        .withColumn("activity", col("history")[col("place")])
        .select(
            "cutoff_date", "user_id", "activity.*", tenure_level.alias("tenure_level")
        )
        .fillna(0, [*_COUNT_COLUMNS, "recent_usd", "actual_usd", "next_orders"])
        .withColumns(
            {f"{name}_level": log2_bucket(col(name)) for name in _COUNT_COLUMNS}
        )
        .withColumn("has_ordered", (col("period_orders") > 0).cast("double"))
    )


def _fit_revenue_model(train_df: DataFrame) -> Column:
    """Fit the model and return expected revenue as a column expression, or 0 if the training data has no orders."""
    weighted_df = train_df.groupBy(*_FEATURES).agg(
        count("*").cast("double").alias("weight"),
        avg("next_orders").alias("label"),
        F.sum("next_orders").alias("orders"),
        F.sum("actual_usd").alias("revenue_usd"),
    )
    weighted_df = checkpoint(
        build_assembler(_FEATURES).transform(
            weighted_df.sortWithinPartitions(*_FEATURES)
        )
    )
    avg_order_value = weighted_df.agg(
        try_divide(F.sum("revenue_usd"), F.sum("orders"))
    ).first()[0]
    if not avg_order_value:
        return lit(0.0)
    model = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=1e-3
    ).fit(weighted_df)
    terms = (
        col(name) * float(coefficient)
        for name, coefficient in zip(_FEATURES, model.coefficients)
    )
    return avg_order_value * exp(sum(terms, lit(model.intercept)))
