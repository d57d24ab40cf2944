"""Marketing mix model that regresses booked revenue on channel spend, without user-level tracking."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    lit,
    when,
)

from spendtrail.functions.columns import sum_columns
from spendtrail.functions.dates import is_weekend
from spendtrail.operators.combine import union_by_name
from spendtrail.operators.series import fill_billed_days
from spendtrail.operators.trends import booked_revenue, channel_day_spend
from spendtrail.sources.feeds import CHANNELS
from spendtrail.sources.literal import create_literal_df

_TERMS = ("weekend", *CHANNELS)


def marketing_mix(
    spend: DataFrame,
    orders: DataFrame,
    campaigns: DataFrame,
    carry_over: float = 0.5,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression of daily booked revenue on a weekend flag and each channel's adstocked spend.

    A channel's adstock is the day's spend plus ``carry_over`` times the previous day's adstock. Returns each term's
    ``coefficient`` and its ``contribution_usd`` over all days; contributions sum to the revenue booked on those days.
    """
    if not 0 < carry_over < 1:
        raise ValueError("carry_over must lie between 0 and 1.")
    channel_spend = (
        F.sum(when(col("channel") == name, col("spend_usd"))).alias(name)
        for name in CHANNELS
    )
    daily_totals = (
        union_by_name(channel_day_spend(spend, campaigns), booked_revenue(orders))
        .groupBy("date")
        .agg(*sum_columns("spend_usd", "revenue_usd"), *channel_spend)
    )
    daily_features = fill_billed_days(
        daily_totals, ["revenue_usd", *CHANNELS]
    ).withColumns(
        {
            "weekend": is_weekend("date").cast("double"),
            **{name: _adstock(name, carry_over) for name in CHANNELS},
        }
    )
    columns = (*_TERMS, "revenue_usd")
    moments = daily_features.agg(
        count("*").alias("days"),
        array(*map(avg, columns)).alias("means"),
        array(
            *(array(*(covar_pop(term, other) for other in columns)) for term in _TERMS)
        ).alias("covariances"),
    ).first()

    rows = []
    if moments.days:
        scatter_matrix = moments.days * np.array(moments.covariances)
        means = np.array(moments.means)
        slopes = np.linalg.solve(
            scatter_matrix[:, :-1] + penalty * np.eye(len(_TERMS)),
            scatter_matrix[:, -1],
        )
        fitted_terms = zip(
            ("intercept", *_TERMS),
            (means[-1] - slopes @ means[:-1], *slopes),
            (1.0, *means[:-1]),
        )
        rows = [
            (term, coefficient, coefficient * mean * moments.days)
            for term, coefficient, mean in fitted_terms
        ]
    return create_literal_df(
        spend.sparkSession,
        rows,
        "term string, coefficient double, contribution_usd double",
    )


def _adstock(spend_col: str, carry_over: float) -> Column:
    """Compute the geometric adstock of ``spend_col`` over all days up to and including the current one."""
    spend_history = collect_list(spend_col).over(Window.orderBy("date"))
    return aggregate(
        spend_history, lit(0.0), lambda acc, spend: carry_over * acc + spend
    )
