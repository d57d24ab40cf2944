"""Uplift modelling: a user's conversion probability under treatment minus their probability under holdout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, greatest, lit, when

from spendtrail.functions.columns import all_not_null
from spendtrail.functions.numeric import log2_bucket
from spendtrail.models.search import fit_probability_scorer
from spendtrail.operators.cleaning import where_dated
from spendtrail.operators.combine import (
    join_dimension,
    prefilter_by_keys,
    union_by_name,
)
from spendtrail.operators.kpis import USER_DAY
from spendtrail.operators.lift import (
    SUBJECT_KEY,
    TREATMENT,
    lift_subjects,
    with_window_orders,
)
from spendtrail.scratch import checkpoint
from spendtrail.sources.feeds import CHANNELS

_EVENT_TYPES = ("impressions", "clicks", "orders")
_COVARIATES = (
    *CHANNELS,
    "is_customer",
    "tenure_level",
    *(f"{event_type}_level" for event_type in _EVENT_TYPES),
)
# Each covariate has a main effect and a treatment interaction term, which captures how it changes the treatment effect.
_FEATURES = (
    *_COVARIATES,
    "treated",
    *(f"treated_{covariate}" for covariate in _COVARIATES),
)


def uplift_scores(
    holdouts: DataFrame,
    campaigns: DataFrame,
    customers: DataFrame,
    impressions: DataFrame,
    clicks: DataFrame,
    orders: DataFrame,
    train_through: dt.date,
    as_of: dt.date,
) -> DataFrame:
    """Predict in-window conversion probability under each arm for subjects first assigned after ``train_through``.

    A single logistic regression is trained on subjects whose conversion windows had closed by that date, using the
    assignments as of that date. Features cover the campaign's channel and the user's pre-assignment activity.
    ``ordered`` is the observed outcome, or null if the window is still open on ``as_of``. ``campaigns`` and
    ``customers`` must have one row per id.
    """
    is_training = col("window_end") <= train_through
    train_subjects = lift_subjects(
        holdouts.where(col("assigned_date") <= train_through)
    ).where(is_training)
    scoring_subjects = lift_subjects(holdouts).where(
        col("assigned_date") > train_through
    )
    subjects = checkpoint(
        with_window_orders(union_by_name(train_subjects, scoring_subjects), orders)
    )
    tenure = datediff("assigned_date", "signup_date")
    features_df = checkpoint(
        join_dimension(
            subjects, campaigns.select("campaign_id", "channel"), "campaign_id"
        )
        .join(customers.select("user_id", "signup_date"), "user_id", "left")
        .join(
            _pre_assignment_activity(subjects, impressions, clicks, orders),
            ["user_id", "assigned_date"],
        )
        .select(
            *SUBJECT_KEY,
            "arm",
            "assigned_date",
            when(
                is_training | (col("window_end") <= as_of),
                (col("orders") > 0).cast("int"),
            ).alias("ordered"),
            is_training.alias("is_past"),
            *(_flag(col("channel") == channel).alias(channel) for channel in CHANNELS),
            _flag(tenure > 0).alias("is_customer"),
            log2_bucket(greatest(tenure, lit(0))).alias("tenure_level"),
            *(f"{event_type}_level" for event_type in _EVENT_TYPES),
        )
    )
    scorer = fit_probability_scorer(
        _with_treatment(features_df.where("is_past"), col("arm") == TREATMENT),
        _FEATURES,
        "ordered",
    )
    scored_df = features_df.where(~col("is_past"))
    for score_col, is_treated in (("treated_score", True), ("holdout_score", False)):
        scored_df = scorer(
            _with_treatment(scored_df, lit(is_treated))
        ).withColumnRenamed("score", score_col)
    return scored_df.drop("is_past", *_FEATURES).withColumn(
        "uplift", col("treated_score") - col("holdout_score")
    )


def _pre_assignment_activity(
    subjects: DataFrame, impressions: DataFrame, clicks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return log2-bucketed counts of each event type before the assignment day, per user and ``assigned_date``."""
    sources = zip(
        _EVENT_TYPES,
        (impressions, clicks, orders),
        ("event_date", "event_date", "order_date"),
    )
    events = union_by_name(
        *(
            df.selectExpr("user_id", f"{date_col} AS date", f"1 AS {event_type}")
            for event_type, df, date_col in sources
        )
    )
    assignments = subjects.select(
        "user_id", col("assigned_date").alias("date"), lit(1).alias("assignments")
    )
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucketed_counts = {
        f"{event_type}_level": log2_bucket(
            coalesce(F.sum(event_type).over(prior_days_window), lit(0))
        )
        for event_type in _EVENT_TYPES
    }
    return (
        union_by_name(
            where_dated(prefilter_by_keys(events, subjects.select("user_id")), "date"),
            assignments,
        )
        .where(all_not_null("user_id"))
        .groupBy(*USER_DAY)
        .agg(*(count(name).alias(name) for name in (*_EVENT_TYPES, "assignments")))
        .withColumns(bucketed_counts)
        .where(col("assignments") > 0)
        .select("user_id", col("date").alias("assigned_date"), *bucketed_counts)
    )


def _with_treatment(subjects: DataFrame, is_treated: Column) -> DataFrame:
    treated = _flag(is_treated)
    return subjects.withColumns(
        {
            "treated": treated,
            **{f"treated_{name}": treated * col(name) for name in _COVARIATES},
        }
    )


def _flag(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)
