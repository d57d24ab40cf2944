"""Training, scoring and evaluation jobs for the click and purchase propensity models."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendtrail.functions.columns import all_not_null, fill_nulls_with_zero
from spendtrail.models import click_rate, propensity, purchase, value
from spendtrail.models.search import SearchResult
from spendtrail.operators import features
from spendtrail.operators.cleaning import where_dated
from spendtrail.operators.kpis import USER_DAY
from spendtrail.plans.inputs import RUN_DATE, open_tables
from spendtrail.scratch import checkpoint, get_shared_folder
from spendtrail.sources.incremental import AppendOnlyTable
from spendtrail.sources.model_store import ModelStore, SavedModel
from spendtrail.sources.warehouse import Warehouse
from spendtrail.threads import run_concurrently

SCORES_TABLE = "propensity_scores"
PROMOTIONS_TABLE = "model_promotions"
_PROMOTION_SCHEMA = "model_name string, judged_after date, version int, squared_error double, serving boolean"

logger = logging.getLogger(__name__)


def user_day_features(spark: SparkSession, source: str) -> DataFrame:
    """Build the feature table for training and scoring: impression and click counts per user and day."""
    tables = open_tables(spark, source)
    return features.user_day_features(tables.impressions, tables.clicks)


def conversion_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label each click by whether the user placed an order on the same day."""
    tables = open_tables(spark, source)
    return features.conversion_labels(tables.clicks, tables.orders)


def propensity_training_set(spark: SparkSession, source: str) -> DataFrame:
    """Join each click's same-day conversion label with the user's activity counts."""
    tables = open_tables(spark, source)
    return features.training_set(tables.impressions, tables.clicks, tables.orders)


def _load_training_data(spark: SparkSession, source: str) -> DataFrame:
    tables = open_tables(spark, source)
    return checkpoint(
        features.training_days(tables.impressions, tables.clicks, tables.orders)
    )


def get_model_store(
    spark: SparkSession, source: str, namespace: str | None = None
) -> ModelStore:
    """Return the model store for ``namespace``, or a temporary store scoped to this application and ``source``."""
    if namespace:
        return ModelStore(spark, Warehouse(spark, namespace).path("models"))
    return ModelStore(
        spark,
        f"{get_shared_folder(spark)}/models_{hashlib.sha256(str(source).encode()).hexdigest()[:16]}",
    )


def train_propensity(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    timeout_minutes: float = 10.0,
) -> DataFrame:
    """Search for the best same-day conversion classifier, save it as a new version, and score the training data."""
    user_days_df = propensity.assign_holdout(_load_training_data(spark, source))
    search_result = propensity.train_propensity(user_days_df, timeout_minutes)
    saved_model = get_model_store(spark, source, namespace).save(
        propensity.MODEL_NAME, search_result.model, search_result.leaderboard(spark)
    )
    logger.info(
        "Best trial: %s (%s), saved at %s",
        search_result.best.trial_id,
        search_result.best.model_kind,
        saved_model.location,
    )
    return propensity.score_propensity(search_result.model, user_days_df)


def get_or_train_propensity_model(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    version: int | None = None,
) -> SavedModel:
    """Return the given model version. Defaults to the serving model, which is trained first if none exists."""
    store = get_model_store(spark, source, namespace)
    if version is not None:
        return store.version(propensity.MODEL_NAME, version)
    if store.serving(propensity.MODEL_NAME) is None:
        train_propensity(spark, source, namespace)
    return store.serving(propensity.MODEL_NAME)


def promote_propensity_model(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    train_through: dt.date = RUN_DATE - dt.timedelta(days=14),
    first_through: dt.date = RUN_DATE - dt.timedelta(days=42),
    timeout_minutes: float = 10.0,
) -> DataFrame:
    """Train a challenger propensity model and promote it unless it performs worse than the serving champion.

    The challenger is trained on data up to ``train_through``, and both versions score the days after it. If there is no
    champion yet, one is trained on data up to ``first_through``. Both squared errors and the decision are appended to
    ``model_promotions``. A champion trained on the evaluation period benefits from data leakage, so advance
    ``train_through`` to avoid any overlap.
    """
    warehouse = Warehouse(spark, namespace)
    user_days_df = _load_training_data(spark, source)
    model_name = propensity.MODEL_NAME
    store = get_model_store(spark, source, warehouse.namespace)

    def run_model_search(cutoff: dt.date) -> SearchResult:
        train_df = propensity.assign_holdout(user_days_df.where(col("date") <= cutoff))
        return propensity.train_propensity(train_df, timeout_minutes)

    serving_model = store.serving(model_name)
    search_results = run_concurrently(
        spark,
        run_model_search,
        [train_through] if serving_model else [first_through, train_through],
    )
    saved_versions = [
        store.save(model_name, result.model, result.leaderboard(spark)).version
        for result in search_results
    ]
    champion_version, challenger_version = (
        (serving_model.version, *saved_versions) if serving_model else saved_versions
    )

    eval_df = user_days_df.where(
        all_not_null("user_id") & (col("date") > train_through)
    ).drop("training_rows")
    models = {
        version: store.version(model_name, version).load()
        for version in (champion_version, challenger_version)
    }
    scores_df = checkpoint(propensity.score_versions(models, eval_df))
    errors = {
        champion_version: 0.0,
        challenger_version: 0.0,
    } | propensity.squared_errors(scores_df)
    selected_version = store.serve(
        model_name,
        (
            champion_version
            if errors[champion_version] < errors[challenger_version]
            else challenger_version
        ),
    ).version
    AppendOnlyTable(warehouse, PROMOTIONS_TABLE, _PROMOTION_SCHEMA).add(
        [
            (model_name, train_through, version, error, version == selected_version)
            for version, error in errors.items()
        ]
    )
    logger.info(
        "Squared errors by version: %s. Version %s serves.", errors, selected_version
    )
    return scores_df.withColumn("serving", col("version") == selected_version)


def trial_leaderboard(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Return the search trials and their metrics for the serving propensity model or a given version, best first."""
    return get_or_train_propensity_model(spark, source, namespace, version).trials()


def score_propensity(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Score every active user-day with the serving model or a given version, and write ``propensity_scores``."""
    model = get_or_train_propensity_model(spark, source, namespace, version).load()
    features_df = where_dated(user_day_features(spark, source), "date").where(
        all_not_null("user_id")
    )
    scores_df = propensity.score_propensity(
        model,
        features_df.select(*USER_DAY, *fill_nulls_with_zero("impressions", "clicks")),
    )
    return Warehouse(spark, namespace).overwrite_table(SCORES_TABLE, scores_df)


def propensity_lift_table(
    spark: SparkSession,
    source: str,
    train_through: dt.date = RUN_DATE - dt.timedelta(days=14),
) -> DataFrame:
    """Evaluate the propensity model on out-of-time data: conversion, calibration and lift by score decile."""
    return propensity.out_of_time_lift(
        _load_training_data(spark, source), train_through
    )


def propensity_drift(
    spark: SparkSession,
    source: str,
    train_through: dt.date = RUN_DATE - dt.timedelta(days=14),
) -> DataFrame:
    """Measure weekly feature and label drift against the training period, to help decide when to retrain."""
    return features.feature_drift(_load_training_data(spark, source), train_through)


def conversion_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Explain same-day conversion with odds ratios for impressions, clicks and weekends."""
    return propensity.conversion_odds(_load_training_data(spark, source))


def next_week_purchase_model(
    spark: SparkSession, source: str, cutoff: dt.date = RUN_DATE - dt.timedelta(days=7)
) -> DataFrame:
    """Predict which customers will order in the week after ``cutoff``, using features as of that date."""
    tables = open_tables(spark, source)
    return purchase.next_week_purchases(
        tables.current_customers,
        tables.impressions,
        tables.clicks,
        tables.orders,
        cutoff,
    )


def predicted_customer_value(
    spark: SparkSession,
    source: str,
    run_date: dt.date = RUN_DATE,
    horizon_days: int = 28,
) -> DataFrame:
    """Predict each customer's revenue over the next ``horizon_days`` days, and backtest on the preceding period."""
    tables = open_tables(spark, source)
    cutoffs = [run_date - dt.timedelta(horizon_days), run_date]
    return value.predicted_value(
        tables.current_customers,
        tables.impressions,
        tables.clicks,
        tables.orders,
        cutoffs,
        run_date,
        horizon_days,
    )


def click_probability_model(
    spark: SparkSession,
    source: str,
    train_through: dt.date = RUN_DATE - dt.timedelta(days=14),
) -> DataFrame:
    """Predict CTR by campaign, device and placement, including combinations with sparse history."""
    tables = open_tables(spark, source)
    return click_rate.predict_click_rates(
        tables.impressions, tables.clicks, tables.current_campaigns, train_through
    )
