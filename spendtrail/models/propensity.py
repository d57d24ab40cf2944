"""Same-day conversion propensity: the probability that a user orders, given that day's impressions and clicks.

Features and label come from the same day, so scores are descriptive; to predict future orders, see
:mod:`spendtrail.models.purchase`. Each user-day with a click is one example. Repeating it per click and order, as the
full training set does, would leak the label into the sample weights and let a single click bot dominate the fit.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    pmod,
    when,
    xxhash64,
)

from spendtrail.functions.columns import all_not_null
from spendtrail.functions.dates import is_weekend
from spendtrail.functions.numeric import safe_divide
from spendtrail.models.logistic import ridge_logistic
from spendtrail.models.search import SearchResult, search_classifier, with_score
from spendtrail.operators.combine import union_by_name
from spendtrail.operators.kpis import USER_DAY
from spendtrail.operators.running import add_running_totals
from spendtrail.scratch import checkpoint
from spendtrail.sources.literal import create_literal_df

MODEL_NAME = "same_day_propensity"
FEATURES = ("log_impressions", "log_clicks", "weekend")


def with_features(user_days: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns, treating null counts as 0 and null dates as weekdays. User ID is not a feature."""
    return user_days.withColumns(
        {
            "log_impressions": log1p(coalesce("impressions", lit(0))),
            "log_clicks": log1p(coalesce("clicks", lit(0))),
            "weekend": when(is_weekend("date"), 1.0).otherwise(0.0),
        }
    )


def assign_holdout(user_days: DataFrame, fraction: float = 0.25) -> DataFrame:
    """Flag roughly ``fraction`` of the user-days as ``held_out``, using a hash that is independent of the label.

    The threshold is a quantile of the hash buckets, so the split ratio holds for both small and large datasets.
    """
    hash_bucket = pmod(xxhash64(*USER_DAY), lit(10_000))
    threshold = user_days.agg(percentile(hash_bucket, fraction)).first()[0]
    return user_days.withColumn("held_out", hash_bucket < (threshold or 0))


def train_propensity(user_days: DataFrame, timeout_minutes: float = 10) -> SearchResult:
    """Search for the best classifier of ``converted`` on labeled user-days split by :func:`assign_holdout`."""
    return search_classifier(
        with_features(user_days), FEATURES, "converted", timeout_minutes
    )


def score_propensity(model: PipelineModel, user_days: DataFrame) -> DataFrame:
    """Add a ``score`` column. The input must have ``date``, ``impressions`` and ``clicks`` columns."""
    return with_score(model, with_features(user_days)).drop(*FEATURES)


def score_versions(
    models: Mapping[int, PipelineModel], user_days: DataFrame
) -> DataFrame:
    """Score the input with every model, returning one ``score`` per input row and model ``version``."""
    model_inputs = (
        (model, user_days.select(lit(version).alias("version"), "*"))
        for version, model in models.items()
    )
    return union_by_name(*(score_propensity(model, df) for model, df in model_inputs))


def squared_errors(scored: DataFrame) -> dict[int, float]:
    """Return the sum of squared errors between ``score`` and ``converted`` for each model version.

    Summing as decimals makes the result independent of row order, so identical models tie exactly.
    """
    error = F.pow(col("score") - col("converted"), 2).cast("decimal(28, 18)")
    return {
        version: float(total)
        for version, total in scored.groupBy("version").agg(F.sum(error)).collect()
    }


def lift_table(scored: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Compute conversion rate, mean score and lift for equal-sized buckets, ordered by descending score."""
    ranked = add_running_totals(scored, [desc("score"), *USER_DAY], {"rank": lit(1)})
    decile = 1 + floor(num_buckets * (col("rank") - 1) / max(scored.count(), 1))
    global_window = Window.partitionBy()
    overall_rate = F.sum("conversions").over(global_window) / F.sum("user_days").over(
        global_window
    )
    return (
        ranked.groupBy(decile.cast("int").alias("decile"))
        .agg(
            count("*").alias("user_days"),
            F.sum("converted").alias("conversions"),
            # Clamp the mean so that rounding error on tied scores cannot push it above the previous bucket's mean.
            least(greatest(avg("score"), F.min("score")), F.max("score")).alias(
                "mean_score"
            ),
            avg("converted").alias("conversion_rate"),
        )
        .withColumn("lift", safe_divide("conversion_rate", overall_rate, None))
        .orderBy("decile")
    )


def out_of_time_lift(
    user_days: DataFrame, train_through: dt.date, timeout_minutes: float = 10
) -> DataFrame:
    """Train on labeled user-days up to ``train_through`` and return the :func:`lift_table` for known users after it."""
    search_result = train_propensity(
        assign_holdout(user_days.where(col("date") <= train_through)), timeout_minutes
    )
    test_df = user_days.where(all_not_null("user_id") & (col("date") > train_through))
    return lift_table(
        score_propensity(search_result.model, test_df).select(
            *USER_DAY, "converted", "score"
        )
    )


def conversion_odds(user_days: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Return the coefficients and odds ratios of a logistic regression of same-day conversion on ``FEATURES``.

    The fit minimizes the mean log loss plus ``penalty`` times the sum of squared coefficients, excluding the intercept.
    The result is empty unless both classes are present.
    """
    features_df = with_features(user_days.where(all_not_null(*USER_DAY)))
    examples = checkpoint(
        features_df.groupBy(*FEATURES, col("converted").alias("label")).agg(
            count("*").alias("weight")
        )
    )
    has_both_classes = examples.select("label").distinct().count() == 2
    coefficients = (
        ridge_logistic(examples, FEATURES, penalty) if has_both_classes else {}
    )
    rows = [
        (term, coefficient, math.exp(coefficient))
        for term, coefficient in coefficients.items()
    ]
    return create_literal_df(
        user_days.sparkSession,
        rows,
        "term string, coefficient double, odds_ratio double",
    )
