"""Click-through rate (CTR) prediction, including for campaigns and placements with little or no history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from spendtrail.functions.numeric import clamp, safe_divide
from spendtrail.operators.combine import join_dimension
from spendtrail.operators.kpis import attach_channel, union_event_logs
from spendtrail.scratch import checkpoint

_GROUP_KEYS = ("campaign_id", "device", "placement")
# Ordered from coarse to fine: each factor is fitted on the residual of the previous ones.
_FACTORS = (("channel",), ("device", "placement"), ("campaign_id",))


def predict_click_rates(
    impressions: DataFrame,
    clicks: DataFrame,
    campaigns: DataFrame,
    train_through: dt.date,
    prior_clicks: float = 15.0,
) -> DataFrame:
    """Return predicted CTR and actual counts for each campaign, device and placement served after ``train_through``.

    The prediction is the overall training CTR multiplied by one factor each for the channel, the device and placement,
    and the campaign. Each factor is the ratio of observed to expected clicks, smoothed by adding ``prior_clicks`` to
    both. This is the gamma-Poisson posterior mean, which stays near 1 for sparse data and equals 1 for unseen values.
    """
    is_training = col("event_date") <= train_through
    count_exprs = (
        F.sum(when(in_period, col(event_type)).otherwise(0)).alias(
            f"{prefix}{event_type}"
        )
        for prefix, in_period in (("past_", is_training), ("", ~is_training))
        for event_type in ("impressions", "clicks")
    )
    counts = checkpoint(
        attach_channel(
            union_event_logs(impressions, clicks)
            .groupBy(*_GROUP_KEYS)
            .agg(*count_exprs),
            campaigns,
        )
    )
    overall_ctr = counts.agg(
        safe_divide(F.sum("past_clicks"), F.sum("past_impressions"))
    ).first()[0]
    predictions = counts.withColumn("rate", lit(overall_ctr))
    expected_clicks = F.sum(col("past_impressions") * col("rate"))
    observed_clicks = F.sum(least("past_clicks", "past_impressions"))
    factor = (
        (observed_clicks + prior_clicks) / (expected_clicks + prior_clicks)
    ).alias("factor")
    for keys in _FACTORS:
        predictions = join_dimension(
            predictions, predictions.groupBy(*keys).agg(factor), *keys, nulls_match=True
        )
        predictions = predictions.withColumn("rate", col("rate") * col("factor")).drop(
            "factor"
        )
    served = predictions.where(col("impressions") > 0)
    return served.select(
        *_GROUP_KEYS,
        "impressions",
        "clicks",
        clamp("rate", 0.0, 1.0).alias("predicted_ctr"),
    )
