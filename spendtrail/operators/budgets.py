"""Campaign budget pacing and revenue-maximizing budget reallocation.

All functions expect ``campaigns`` to have one row per campaign.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    desc,
    inline,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from spendtrail.functions.columns import sum_columns
from spendtrail.functions.numeric import clamp, safe_divide
from spendtrail.operators.campaigns import money_flows
from spendtrail.operators.combine import join_dimension
from spendtrail.operators.kpis import campaign_day_spend
from spendtrail.operators.running import add_running_totals
from spendtrail.scratch import checkpoint


def budget_pacing(campaigns: DataFrame, spend: DataFrame, as_of: dt.date) -> DataFrame:
    """Compare each campaign's spend through ``as_of`` with its budget and flight dates.

    ``planned_usd`` prorates the budget evenly over the flight, ``pace`` is the ratio of actual to planned spend, and
    ``exhausted_date`` is the day cumulative spend reached the budget. Metrics that require valid flight dates or a
    positive budget are null when that requirement is not met.
    """
    cumulative_window = (
        Window.partitionBy("campaign_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    daily_spend = campaign_day_spend(spend.where(col("date") <= as_of)).withColumn(
        "spent_usd", F.round(F.sum("spend_usd").over(cumulative_window), 2)
    )
    budget = when(col("budget_usd") > 0, col("budget_usd"))
    has_valid_flight = col("start_date") <= col("end_date")
    is_out_of_flight = ~col("date").between(col("start_date"), col("end_date"))
    elapsed_fraction = safe_divide(
        datediff(lit(as_of), "start_date") + 1,
        datediff("end_date", "start_date") + 1,
        None,
    )
    planned_spend = budget * clamp(elapsed_fraction, 0.0, 1.0)
    return (
        campaigns.join(daily_spend, "campaign_id", "left")
        .groupBy("campaign_id", "budget_usd", "start_date", "end_date")
        .agg(
            coalesce(F.sum("spend_usd"), lit(0)).alias("spend_usd"),
            F.sum(when(is_out_of_flight, col("spend_usd")).otherwise(0)).alias(
                "outside_usd"
            ),
            F.min(when(col("spent_usd") >= budget, col("date"))).alias(
                "exhausted_date"
            ),
        )
        .select(
            "campaign_id",
            "budget_usd",
            "spend_usd",
            when(has_valid_flight, col("outside_usd")).alias("out_of_flight_usd"),
            planned_spend.alias("planned_usd"),
            safe_divide("spend_usd", planned_spend, None).alias("pace"),
            "exhausted_date",
        )
    )


def budget_reallocation(
    campaigns: DataFrame,
    spend: DataFrame,
    attribution: DataFrame,
    floor: float = 0.5,
    ceiling: float = 2.0,
) -> DataFrame:
    """Reallocate each channel's spend across its revenue-generating campaigns to maximize revenue.

    The model assumes diminishing returns: a campaign with revenue R on spend S earns R * sqrt(x / S) on spend x, where
    x is bounded by ``floor * S`` and ``ceiling * S``. At the optimum, all campaigns not at a bound have the same
    marginal return, so each is allocated ``level * R^2 / S``, with one level per channel. The solution is exact and
    needs no iteration.
    """
    if not 0 <= floor < 1 < ceiling:
        raise ValueError("floor must lie from 0 to below 1, and ceiling above 1.")
    spend_usd = col("spend_usd")
    revenue_usd = col("revenue_usd")
    eligible_campaigns = checkpoint(
        money_flows(spend, attribution)
        .groupBy("campaign_id")
        .agg(*sum_columns("spend_usd", "revenue_usd"))
        .where((spend_usd > 0) & (revenue_usd > 0))
        .join(campaigns.select("campaign_id", "channel"), "campaign_id")
        .withColumns(
            {
                "least": floor * spend_usd,
                "most": ceiling * spend_usd,
                "weight": revenue_usd * revenue_usd / spend_usd,
            }
        )
        .withColumns(
            {
                "rises_at": col("least") / col("weight"),
                "stops_at": col("most") / col("weight"),
            }
        )
    )
    breakpoint_level = col("bend")
    active_bound = when(breakpoint_level < col("rises_at"), col("least")).when(
        breakpoint_level >= col("stops_at"), col("most")
    )
    with_bounds = join_dimension(
        eligible_campaigns,
        _last_feasible_breakpoint(eligible_campaigns),
        "channel",
        nulls_match=True,
    ).withColumn("limit", active_bound)
    channel_levels = with_bounds.groupBy("channel").agg(
        try_divide(
            F.sum(spend_usd - coalesce("limit", lit(0))),
            F.sum(when(isnull("limit"), col("weight"))),
        ).alias("level")
    )
    proposed_spend = coalesce(
        "limit", clamp(col("level") * col("weight"), col("least"), col("most"))
    )
    return join_dimension(
        with_bounds, channel_levels, "channel", nulls_match=True
    ).select(
        "campaign_id",
        "channel",
        "spend_usd",
        "revenue_usd",
        proposed_spend.alias("proposed_usd"),
        (revenue_usd * sqrt(proposed_spend / spend_usd)).alias("expected_revenue_usd"),
    )


def _last_feasible_breakpoint(eligible_campaigns: DataFrame) -> DataFrame:
    """Return the highest breakpoint level at which each channel does not overspend.

    Overspend is a piecewise linear function of the level, with a breakpoint wherever a campaign leaves its floor or
    reaches its ceiling. Running totals of the slope and offset deltas give its value at every breakpoint. They are
    accumulated in descending order so that rounding error from a campaign's weight is only multiplied by smaller levels.
    """

    def make_delta(level: Column, slope: Column, offset: Column) -> Column:
        return struct(level.alias("bend"), slope.alias("slope"), offset.alias("offset"))

    deltas = array(
        make_delta(lit(math.inf), lit(0.0), col("most") - col("spend_usd")),
        make_delta(col("stops_at"), col("weight"), -col("most")),
        make_delta(col("rises_at"), -col("weight"), col("least")),
    )
    breakpoints = (
        eligible_campaigns.select("channel", inline(deltas))
        .groupBy("channel", "bend")
        .agg(*sum_columns("slope", "offset"))
    )
    segments = add_running_totals(
        breakpoints,
        [desc("bend")],
        {"slope": col("slope"), "offset": col("offset")},
        ["channel"],
    )
    feasible_breakpoints = segments.where(
        col("bend") * col("slope") + col("offset") <= 0
    )
    return feasible_breakpoints.groupBy("channel").agg(F.max("bend").alias("bend"))
