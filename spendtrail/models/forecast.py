"""Daily forecasts with prediction intervals, scaling from one time series to millions in a single job.

Each series is modeled as a level, a linear trend and day-of-week seasonality. This has a closed-form least squares
solution, so the fit uses window aggregates over partitions with one row per day. The trend and seasonal offsets are
then shrunk to the extent that noise could explain them, which preserves a clear pattern and reduces a short or noisy
series to its recent mean.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from spendtrail.functions.columns import all_not_null, sum_columns
from spendtrail.functions.dates import explode_int_range
from spendtrail.functions.numeric import clamp, safe_divide
from spendtrail.operators.campaigns import campaign_day_money, money_flows
from spendtrail.operators.kpis import attach_channel
from spendtrail.operators.series import fill_billed_days
from spendtrail.scratch import checkpoint

# Degrees of freedom of the seven weekday offsets, which sum to zero.
_FREE_OFFSETS = 6
# Minimum number of observations required to fit the trend and seasonal offsets.
_MIN_DAYS = 14
# That fit clips residuals to this multiple of the mean absolute residual, so one spike does not skew a weekday offset.
_OUTLIER_LIMIT = 3.0
# The trend is shrunk to zero unless its squared t-statistic exceeds this value.
_TREND_THRESHOLD = 4.0
# How strongly the trend is damped as noise and 28-day drift grow relative to the magnitude of the last week's values.
_TREND_DAMPING = 5.0


def forecast(
    series: DataFrame,
    time_col: str,
    value_col: str,
    horizon: dt.date | Column,
    interval_width: float = 0.9,
    by: Sequence[str] = (),
    level_days: int = 28,
    floor: float = -math.inf,
) -> DataFrame:
    """Forecast each series, keyed on ``by``, from the day after its last observation through the ``horizon`` date.

    ``series`` must have at most one row per series and date; missing days and nulls are treated as gaps, not zeros. The
    level is estimated from the last ``level_days`` observations and the other components from the full history. Returns
    ``<value>_forecast``, ``_lower`` and ``_upper``, each at least ``floor``. The bounds are null for series with fewer
    than three observations.
    """
    if not 0 < interval_width < 1:
        raise ValueError("interval_width must lie between 0 and 1.")
    history = series.where(
        all_not_null(time_col) & (F.abs(value_col) < math.inf)
    ).select(
        *by, unix_date(time_col).alias("t"), col(value_col).cast("double").alias("y")
    )
    days_ahead = col("t") - col("level_t")
    error_variance = col("variance") * (
        1 + col("level_error") + col("slope_error") * days_ahead * days_ahead
    )
    quantile = _t_quantile(0.5 + interval_width / 2, col("freedom"))
    undamped = col("line")
    damping_adjustment = col("faded")
    margin = col("margin")
    # Center the interval on the undamped trend, then widen it by the damping adjustment on the forecast's side.
    outputs = {
        "forecast": undamped - damping_adjustment,
        "lower": undamped - hypot(margin, greatest(damping_adjustment, lit(0.0))),
        "upper": undamped + hypot(margin, least(damping_adjustment, lit(0.0))),
    }
    return (
        _summarise(_decompose(history, by, level_days), by)
        .withColumn("t", explode_int_range(col("last_t") + 1, unix_date(lit(horizon))))
        .withColumn(
            "line",
            col("level") + get("offsets", _weekday()) + col("slope") * days_ahead,
        )
        .withColumn("faded", (1 - _trend_damping_factor()) * col("slope") * days_ahead)
        .withColumn("margin", when(col("days") >= 3, quantile * sqrt(error_variance)))
        .select(
            *by,
            date_from_unix_date("t").alias(time_col),
            *(
                clamp(value, floor, math.inf).alias(f"{value_col}_{name}")
                for name, value in outputs.items()
            ),
        )
    )


def _trend_damping_factor() -> Column:
    """Return the fraction of the trend to extrapolate: 1 for a noise-free trend, decreasing as noise grows.

    Weak trends rarely persist, so the trend is weighted by the share of variance it explains. It is damped further when
    the linear fit is poor and the projected drift is large relative to the current level, such as after a sharp drop.
    """
    level_squared = col("last_week") ** 2
    drift_penalty = _TREND_DAMPING * sqrt("variance") * 28 * col("slope")
    return (
        col("trend_share")
        * safe_divide(level_squared, hypot(level_squared, drift_penalty)) ** 2
    )


def _weekday() -> Column:
    return pmod("t", lit(7))


def _decompose(history: DataFrame, by: Sequence[str], level_days: int) -> DataFrame:
    """Add the series ``slope``, the weekday ``offset`` and their shrinkage weights to each (``t``, ``y``) observation.

    ``lag`` is ``t`` centered on its mean within each weekday. Regressing on it gives the same slope as least squares
    with one intercept per weekday.
    """
    series_window = Window.partitionBy(*by)
    weekday_window = Window.partitionBy(*by, "weekday")
    y = col("y")
    clipped_y = col("tamed")
    residual = col("residual")
    centered_t = col("lag")

    def fit_slope(values: Column) -> Column:
        return safe_divide(
            F.sum(centered_t * values).over(series_window), "lag_squares"
        )

    def compute_residual(values: Column) -> Column:
        return (
            values - avg(values).over(weekday_window) - fit_slope(values) * centered_t
        )

    def shrinkage_weight(
        explained_squares: Column, threshold: Column | float
    ) -> Column:
        return greatest(
            1 - try_divide(threshold * col("noise"), explained_squares), lit(0.0)
        )

    clip_limit = _OUTLIER_LIMIT * avg(F.abs(residual)).over(series_window)
    noise_variance = F.sum(residual * residual).over(series_window) / (
        col("days") - 2 - _FREE_OFFSETS
    )
    detrended = clipped_y - col("slope") * col("t")
    return (
        history.withColumn("weekday", _weekday())
        .withColumn("age", row_number().over(series_window.orderBy(desc("t"))))
        .withColumn("is_recent", col("age") <= level_days)
        .withColumn("lag", col("t") - avg("t").over(weekday_window))
        .withColumns(
            {
                "days": count("*").over(series_window),
                "lag_squares": F.sum(centered_t * centered_t).over(series_window),
            }
        )
        # Fit once to detect outliers, clip them, then refit.
        .withColumn("residual", compute_residual(y))
        .withColumn("tamed", y - residual + clamp(residual, -clip_limit, clip_limit))
        .withColumns(
            {"residual": compute_residual(clipped_y), "slope": fit_slope(clipped_y)}
        )
        .withColumn("noise", when(col("days") >= _MIN_DAYS, noise_variance))
        # Shrink the slope, then the offsets, by the fraction of their sums of squares attributable to noise.
        .withColumn("trend_squares", col("slope") ** 2 * col("lag_squares"))
        .withColumn(
            "trend_weight", shrinkage_weight(col("trend_squares"), _TREND_THRESHOLD)
        )
        .withColumn("slope", col("trend_weight") * col("slope"))
        .withColumn(
            "offset",
            avg(detrended).over(weekday_window) - avg(detrended).over(series_window),
        )
        .withColumn(
            "season_weight",
            shrinkage_weight(
                F.sum(col("offset") ** 2).over(series_window), _FREE_OFFSETS
            ),
        )
        .withColumn("offset", col("season_weight") * col("offset"))
    )


def _summarise(decomposed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate to one row of forecast parameters per series. Level and variance use the unclipped values."""
    num_days = count("*")
    is_recent = col("is_recent")
    deseasonalized = col("y") - col("offset")
    trend_dof = F.max("trend_weight")
    seasonal_dof = _FREE_OFFSETS * F.max("season_weight")
    residual_dof = num_days - 1 - trend_dof - seasonal_dof
    trend_squares = F.max("trend_squares")
    offsets = (
        coalesce(F.max(when(col("weekday") == day, col("offset"))), lit(0.0))
        for day in range(7)
    )
    return decomposed.groupBy(*by).agg(
        num_days.alias("days"),
        residual_dof.alias("freedom"),
        F.max("t").alias("last_t"),
        F.max("slope").alias("slope"),
        safe_divide(trend_squares, trend_squares + F.sum(col("residual") ** 2)).alias(
            "trend_share"
        ),
        array(*offsets).alias("offsets"),
        avg(when(is_recent, deseasonalized)).alias("level"),
        avg(when(is_recent, col("t"))).alias("level_t"),
        avg(when(col("age") <= 7, F.abs("y"))).alias("last_week"),
        safe_divide(
            num_days * var_pop(deseasonalized - col("slope") * col("t")), residual_dof
        ).alias("variance"),
        (
            safe_divide(lit(1), count_if(is_recent))
            + safe_divide(seasonal_dof, num_days)
        ).alias("level_error"),
        safe_divide(trend_dof, F.max("lag_squares")).alias("slope_error"),
    )


def _t_quantile(probability: float, degrees_of_freedom: Column) -> Column:
    """Approximate the Student's t quantile using Fisher's expansion around the normal quantile."""
    z = NormalDist().inv_cdf(probability)
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    return z + sum(
        try_divide(lit(term), degrees_of_freedom**power)
        for power, term in enumerate(terms, 1)
    )


def revenue_forecast(
    daily: DataFrame, as_of: dt.date, days: int = 14, interval_width: float = 0.9
) -> DataFrame:
    """Forecast daily revenue through ``days`` days after ``as_of``, using rows dated on or before ``as_of``."""
    history = checkpoint(daily.select("date", "revenue_usd")).where(
        col("date") <= as_of
    )
    return forecast(
        history, "date", "revenue_usd", as_of + dt.timedelta(days), interval_width
    )


def channel_revenue_forecast(
    spend: DataFrame,
    attribution: DataFrame,
    campaigns: DataFrame,
    as_of: dt.date,
    days: int = 14,
    interval_width: float = 0.9,
) -> DataFrame:
    """Forecast attributed revenue, as defined in the channel KPIs, for every billed channel, floored at zero.

    A channel's history runs from its first billed day through ``as_of``, and days without revenue are zero-filled.
    Earlier dates, which come from incorrect device clocks, are excluded.
    """
    flows = attach_channel(money_flows(spend, attribution), campaigns)
    channel_days = checkpoint(
        flows.groupBy("channel", "date").agg(*sum_columns("spend_usd", "revenue_usd"))
    )
    histories = fill_billed_days(
        channel_days, ["revenue_usd"], by=["channel"], through=lit(as_of)
    )
    horizon = as_of + dt.timedelta(days)
    return forecast(
        histories,
        "date",
        "revenue_usd",
        horizon,
        interval_width,
        ["channel"],
        floor=0.0,
    )


def forecast_backtest(
    daily: DataFrame,
    origins: Sequence[dt.date],
    days: int = 14,
    interval_width: float = 0.9,
) -> DataFrame:
    """Backtest :func:`revenue_forecast` from each origin date against actual revenue and a seasonal naive baseline.

    The baseline repeats the week ending on the origin date.
    """
    revenue = checkpoint(daily.select("date", "revenue_usd"))
    origin = col("origin_date")
    histories = revenue.withColumn("origin_date", explode(lit(list(origins)))).where(
        col("date") <= origin
    )
    same_weekday = date_sub(origin, pmod(datediff(origin, "date"), lit(7)))
    forecasts = forecast(
        histories,
        "date",
        "revenue_usd",
        date_add(origin, days),
        interval_width,
        ["origin_date"],
    )
    return (
        forecasts.where(col("date") > origin)
        .withColumn("naive_date", same_weekday)
        .join(revenue.toDF("date", "actual_usd"), "date", "left")
        .join(revenue.toDF("naive_date", "naive_usd"), "naive_date", "left")
        .select(
            "origin_date", "date", "actual_usd", "naive_usd", *forecasts.columns[2:]
        )
    )


def campaign_revenue_forecast(
    spend: DataFrame,
    attribution: DataFrame,
    as_of: dt.date,
    days: int = 14,
    interval_width: float = 0.9,
) -> DataFrame:
    """Forecast attributed revenue for every campaign with spend in the seven days ending on ``as_of``.

    A campaign's history runs from its first billed day through ``as_of``, and days without revenue are zero-filled.
    """
    has_recent_spend = (col("spend_usd") > 0) & (datediff(lit(as_of), "date") < 7)
    campaign_window = Window.partitionBy("campaign_id")
    active_campaigns = (
        checkpoint(campaign_day_money(spend, attribution))
        .where(col("date") <= as_of)
        .withColumn("is_running", bool_or(has_recent_spend).over(campaign_window))
        .where("is_running")
    )
    histories = fill_billed_days(
        active_campaigns, ["revenue_usd"], by=["campaign_id"], through=lit(as_of)
    ).withColumn("history_days", count("*").over(campaign_window).cast("int"))
    horizon = as_of + dt.timedelta(days)
    by = ["campaign_id", "history_days"]
    forecasts = forecast(
        histories, "date", "revenue_usd", horizon, interval_width, by, floor=0.0
    )
    return forecasts.select(
        "campaign_id", "date", "history_days", *forecasts.columns[3:]
    )
