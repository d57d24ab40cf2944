"""Click journeys: the sequence of channels and campaigns that users click before placing an order.

Clicks can be heavily skewed by user, so no step sorts a hot user's full history in a single task. Clicks are sorted
within hourly or daily buckets, and the buckets are then linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    get,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from spendtrail.functions.columns import all_not_null, sum_columns
from spendtrail.functions.dates import HOUR_SECONDS, time_bucket
from spendtrail.functions.numeric import clamp, safe_divide
from spendtrail.operators.attribution import LOOKBACK_DAYS, join_lookback
from spendtrail.operators.chains import conversion_probabilities
from spendtrail.operators.combine import (
    join_dimension,
    prefilter_by_keys,
    split_by_hot_keys,
    union_by_name,
)
from spendtrail.operators.kpis import USER_DAY, user_day_orders
from spendtrail.scratch import checkpoint

PATH_SEPARATOR = " > "
NO_PATH = "(none)"


def _channel_clicks(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join clicks to their campaign's channel, dropping those without a user or channel."""
    channels = campaigns.where(all_not_null("channel")).select("campaign_id", "channel")
    user_clicks = clicks.where(all_not_null("user_id")).select(
        "user_id", "campaign_id", "event_ts", "event_date"
    )
    return join_dimension(user_clicks, channels, "campaign_id", how="inner")


def _remove_consecutive_duplicates(array_col: str) -> Column:
    """Remove array elements that equal the preceding element."""
    return F.filter(
        array_col, lambda item, index: ~item.eqNullSafe(get(array_col, index - 1))
    )


def conversion_paths(
    clicks: DataFrame,
    orders: DataFrame,
    campaigns: DataFrame,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Aggregate orders and revenue by the sequence of channels clicked in the ``days`` before each order.

    Consecutive duplicate channels are collapsed. Each path belongs to one user, so a single shuffle of the clicks
    serves every step. Only hot users' clicks are deduplicated map-side and shuffled by day at each step.
    """
    channel_clicks = _channel_clicks(
        prefilter_by_keys(clicks, orders.select("user_id")), campaigns
    ).drop("campaign_id")
    order_days = user_day_orders(orders)
    regular, skewed = split_by_hot_keys(
        [order_days, channel_clicks], "user_id", counted=clicks
    )
    paths = union_by_name(
        _order_paths(*regular, days, by_user=True),
        _order_paths(*skewed, days, by_user=False),
    )
    return (
        order_days.join(paths, list(USER_DAY), "left")
        .groupBy(coalesce("path", lit(NO_PATH)).alias("path"))
        .agg(*sum_columns("order_count", "revenue_usd"))
    )


def _order_paths(
    order_days: DataFrame, clicks: DataFrame, days: int, by_user: bool
) -> DataFrame:
    """Build the ``path`` for each order day with clicks in its lookback window.

    With ``by_user``, each user is processed in a single task. Only clicks that change channel within a user-day are
    collected, which bounds array sizes by the path length.
    """
    clicks = clicks.repartition("user_id") if by_user else clicks.distinct()
    user_day_window = Window.partitionBy("user_id", "event_date").orderBy(
        "event_ts", "channel"
    )
    daily_paths = (
        clicks.withColumn("previous", lag("channel").over(user_day_window))
        .where(~col("channel").eqNullSafe(col("previous")))
        .groupBy("user_id", "event_date")
        .agg(
            sort_array(collect_list(struct("event_ts", "channel")))["channel"].alias(
                "channels"
            )
        )
    )
    sorted_daily_paths = sort_array(collect_list(struct("event_date", "channels")))
    return (
        join_lookback(daily_paths, order_days, days, by_user=by_user)
        .groupBy(*USER_DAY)
        .agg(flatten(sorted_daily_paths["channels"]).alias("channels"))
        .select(
            *USER_DAY,
            array_join(
                _remove_consecutive_duplicates("channels"), PATH_SEPARATOR
            ).alias("path"),
        )
    )


def journey_transitions(
    clicks: DataFrame, orders: DataFrame, state_col: str
) -> DataFrame:
    """Count transitions between values of ``state_col`` in each user's journey up to their first order.

    Returns one row per ``state`` and ``next_state``, which is null at the end of a journey. ``steps`` counts all
    transitions and ``converting_steps`` those of users who ordered; both exclude self-transitions. Summing ``starts``
    over a state's rows gives the number of journeys that begin in that state.
    """
    first_orders = (
        orders.where(all_not_null("user_id", "order_date"))
        .groupBy("user_id")
        .agg(F.min("order_date").alias("first_order"))
    )
    valid_clicks = clicks.where(all_not_null("user_id", "event_ts", state_col)).select(
        "user_id", "event_ts", "event_date", state_col
    )
    visits = (
        join_dimension(valid_clicks, first_orders, "user_id")
        .where(isnull("first_order") | (col("event_date") <= col("first_order")))
        .select(
            "user_id",
            "event_ts",
            col(state_col).alias("state"),
            all_not_null("first_order").alias("converts"),
        )
        .distinct()
    )
    is_state_change = ~col("state").eqNullSafe(col("next_state"))
    return (
        _link_visits(visits)
        .groupBy("state", "next_state")
        .agg(
            count_if(is_state_change).alias("steps"),
            count_if(is_state_change & col("converts")).alias("converting_steps"),
            count_if("is_first").alias("starts"),
        )
    )


def _link_visits(visits: DataFrame) -> DataFrame:
    """Add ``next_state`` to each visit and flag each user's first visit with ``is_first``.

    Visits are linked within hourly buckets. Only the first and last visit of each hour enter the per-user window.
    """
    hour = time_bucket("event_ts", HOUR_SECONDS)
    hourly_window = Window.partitionBy("user_id", hour).orderBy("event_ts", "state")
    is_interior = ~col("is_first") & all_not_null("next_state")
    boundary_window = Window.partitionBy("user_id", when(is_interior, hour)).orderBy(
        "event_ts", "state"
    )
    return visits.withColumns(
        {
            "next_state": lead("state").over(hourly_window),
            "is_first": isnull(lag("state").over(hourly_window)),
        }
    ).withColumns(
        {
            "next_state": coalesce("next_state", lead("state").over(boundary_window)),
            "is_first": col("is_first") & isnull(lag("state").over(boundary_window)),
        }
    )


def campaign_journey_value(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate the probability that a campaign's click leads to a first order, directly or via other campaigns."""
    transitions = checkpoint(journey_transitions(clicks, orders, "campaign_id"))
    visit_counts = transitions.groupBy("state").agg(
        F.sum("steps").alias("visits"),
        F.sum(when(isnull("next_state"), col("converting_steps")).otherwise(0)).alias(
            "closing_visits"
        ),
    )
    return visit_counts.join(conversion_probabilities(transitions), "state").select(
        col("state").alias("campaign_id"),
        "visits",
        "closing_visits",
        clamp("chance", col("closing_visits") / col("visits"), 1.0).alias(
            "conversion_probability"
        ),
    )


def markov_attribution(
    clicks: DataFrame, orders: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Attribute conversions to channels by removal effect: the fraction of conversions lost without the channel.

    The Markov chain of channel transitions is solved once as observed and once for each removed channel.
    """
    transitions = checkpoint(
        journey_transitions(_channel_clicks(clicks, campaigns), orders, "channel")
    )
    # A scenario's channel is the removed one (null for the baseline). Journeys that reach it end without converting.
    channels = transitions.agg(sort_array(collect_set("state"))).scalar()
    is_removed = col("state").eqNullSafe(col("channel"))
    scenarios = checkpoint(
        transitions.withColumn(
            "channels", array_append(channels, lit(None).cast("string"))
        )
        .select(
            *transitions.columns, posexplode("channels").alias("scenario", "channel")
        )
        .withColumn("next_state", when(~is_removed, col("next_state")))
        .withColumn(
            "converting_steps", when(~is_removed, col("converting_steps")).otherwise(0)
        )
    )
    # One block is enough: the scenarios already provide parallelism, and each has only one state per channel.
    scenario_conversions = (
        scenarios.join(
            conversion_probabilities(scenarios, by=["scenario"], min_blocks=1),
            ["scenario", "state"],
        )
        .groupBy("channel")
        .agg(F.sum(col("starts") * col("chance")).alias("surviving"))
    )
    # An unpartitioned window is safe here because only one row per channel remains.
    global_window = Window.partitionBy()
    baseline_conversions = F.max(when(isnull("channel"), col("surviving"))).over(
        global_window
    )
    effect = col("removal_effect")
    return (
        scenario_conversions.withColumn("observed", baseline_conversions)
        .where(all_not_null("channel"))
        .withColumn(
            "removal_effect",
            clamp(1 - safe_divide("surviving", "observed", 1.0), 0.0, 1.0),
        )
        .select(
            "channel",
            effect,
            (
                col("observed") * safe_divide(effect, F.sum(effect).over(global_window))
            ).alias("conversions"),
        )
    )
