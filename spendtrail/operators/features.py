"""User-day activity counts and conversion labels for the propensity models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    length,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from spendtrail.functions.columns import (
    not_null_flag,
    all_not_null,
    sum_columns,
    fill_nulls_with_zero,
)
from spendtrail.functions.dates import week_start
from spendtrail.operators.cleaning import where_dated
from spendtrail.operators.combine import prefilter_by_keys, repeat_rows
from spendtrail.operators.kpis import (
    USER_DAY,
    union_event_logs,
    count_events,
    user_day_orders,
)
from spendtrail.scratch import checkpoint


def user_day_features(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count events for user-days with impressions. ``clicks`` is null if there are none or the user or date is null."""
    return (
        union_event_logs(impressions, clicks)
        .withColumnRenamed("event_date", "date")
        .groupBy(*USER_DAY)
        .agg(*sum_columns("impressions", "clicks"))
        .where(col("impressions") > 0)
        .withColumn(
            "clicks", when(all_not_null(*USER_DAY) & (col("clicks") > 0), col("clicks"))
        )
    )


def _labelled_click_days(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    return (
        count_events(clicks, "clicks", *USER_DAY)
        .join(user_day_orders(orders), list(USER_DAY), "left")
        .select(
            *USER_DAY,
            not_null_flag("order_count").alias("converted"),
            "clicks",
            (col("clicks") * coalesce("order_count", lit(1))).alias("training_rows"),
        )
    )


def conversion_labels(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Label each click with one positive row per same-day order by its user, or one negative row if there are none."""
    return repeat_rows(
        _labelled_click_days(clicks, orders).drop("clicks"), "training_rows"
    )


def training_days(
    impressions: DataFrame, clicks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one training row per user-day with clicks, with ``training_rows`` giving its frequency in the full set.

    Event counts match :func:`user_day_features`, so both are null on days without impressions.
    """
    candidate_impressions = prefilter_by_keys(
        where_dated(impressions, "event_date"), clicks.select("user_id", "event_date")
    )
    impression_counts = count_events(candidate_impressions, "impressions", *USER_DAY)
    return (
        _labelled_click_days(clicks, orders)
        .join(impression_counts, list(USER_DAY), "left")
        .withColumn("clicks", when(all_not_null("impressions"), col("clicks")))
        .select(*USER_DAY, "converted", "impressions", "clicks", "training_rows")
    )


def training_set(
    impressions: DataFrame, clicks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the :func:`conversion_labels` rows enriched with user-day event counts.

    A user-day with c clicks and o orders produces c * max(o, 1) identical rows. Instead of joining clicks to orders,
    these are expanded from a single aggregated row across as many tasks as needed.
    """
    return repeat_rows(training_days(impressions, clicks, orders), "training_rows")


def feature_drift(
    user_days: DataFrame, train_end_date: dt.date, min_share: float = 1e-4
) -> DataFrame:
    """Compute the weekly population stability index (PSI) of each model input against data through ``train_end_date``.

    Counts from 0 to 3 cover most user-days and get one bin each. Larger counts use power-of-two bins. Bin shares are
    floored at ``min_share`` to keep the PSI finite when a bin is empty on one side. As a rule of thumb, a PSI of 0.1
    warrants investigation and 0.25 calls for retraining.
    """
    input_columns = ("impressions", "clicks", "converted")
    value_bin = when(col("value") < 4, col("value")).otherwise(
        length(F.bin("value")) + 1
    )
    bin_counts = checkpoint(
        user_days.where(all_not_null(*USER_DAY))
        .select("date", *fill_nulls_with_zero(*input_columns))
        .unpivot("date", list(input_columns), "feature", "value")
        .groupBy(
            week_start("date").alias("week_start"), "feature", value_bin.alias("bin")
        )
        .agg(
            count("*").alias("user_days"),
            count_if(col("date") <= train_end_date).alias("trained_on"),
        )
    )
    baselines = (
        bin_counts.groupBy("feature", "bin")
        .agg(*sum_columns("trained_on"))
        .groupBy("feature")
        .agg(collect_list(struct("bin", "trained_on")).alias("bins"))
    )
    week_window = Window.partitionBy("week_start", "feature")
    actual_share, expected_share = (
        greatest(try_divide(name, F.sum(name).over(week_window)), lit(min_share))
        for name in ("user_days", "trained_on")
    )
    return (
        bin_counts.select("week_start", "feature")
        .distinct()
        .join(baselines, "feature")
        .select("week_start", "feature", inline("bins"))
        .join(bin_counts.drop("trained_on"), ["week_start", "feature", "bin"], "left")
        .withColumn(
            "shift",
            (actual_share - expected_share) * log(actual_share / expected_share),
        )
        .groupBy("week_start", "feature")
        .agg(
            *sum_columns("user_days"),
            when(F.sum("trained_on") > 0, F.sum("shift")).alias("stability_index"),
        )
    )
