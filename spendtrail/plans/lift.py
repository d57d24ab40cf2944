"""Lift test jobs: campaign incrementality, attribution calibration and uplift targeting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendtrail.models.uplift import uplift_scores
from spendtrail.operators import lift
from spendtrail.plans.inputs import RUN_DATE, open_tables


def holdout_incrementality(
    spark: SparkSession, source: str, window_days: int = lift.WINDOW_DAYS
) -> DataFrame:
    """Estimate each campaign's incremental orders and revenue by comparing its treatment and holdout groups."""
    tables = open_tables(spark, source)
    return lift.incrementality(
        lift.lift_subjects(tables.holdouts, window_days), tables.orders
    )


def attribution_lift_check(
    spark: SparkSession, source: str, window_days: int = lift.WINDOW_DAYS
) -> DataFrame:
    """Compare each attribution rule with the measured lift and compute its correction factor per channel."""
    tables = open_tables(spark, source)
    subjects_df = lift.lift_subjects(tables.holdouts, window_days)
    campaigns_df = tables.current_campaigns
    return lift.attribution_lift_check(
        subjects_df, campaigns_df, tables.impressions, tables.clicks, tables.orders
    )


def uplift_targeting_model(
    spark: SparkSession,
    source: str,
    run_date: dt.date = RUN_DATE,
    train_through: dt.date = RUN_DATE - dt.timedelta(days=28),
) -> DataFrame:
    """Train an uplift model on the lift tests to target persuadable users rather than those who would buy anyway."""
    tables = open_tables(spark, source)
    dimension_dfs = (tables.current_campaigns, tables.current_customers)
    event_dfs = (tables.impressions, tables.clicks)
    return uplift_scores(
        tables.holdouts,
        *dimension_dfs,
        *event_dfs,
        tables.orders,
        train_through,
        run_date,
    )
