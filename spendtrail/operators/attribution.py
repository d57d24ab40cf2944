"""Attribution rules that credit orders to preceding clicks and impressions.

Orders have a date but no timestamp, so all orders in a user-day share the same touches. Every rule therefore works at
user-day grain, which limits each user to one row per day, or per day and campaign, in any join or window.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    first,
    get,
    getbit,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from spendtrail.functions.columns import all_not_null, sum_columns
from spendtrail.functions.dates import explode_date_range
from spendtrail.operators.combine import (
    join_dimension,
    prefilter_by_keys,
    split_by_hot_keys,
    union_by_name,
)
from spendtrail.operators.kpis import USER_DAY, click_touches, user_day_orders
from spendtrail.scratch import checkpoint
from spendtrail.sources.feeds import CHANNELS

LOOKBACK_DAYS = 7
VIEW_DAYS = 1
HALF_LIFE_DAYS = 7.0

_MULTI_TOUCH_RULES = ("first_touch", "linear", "time_decay")
RULES = ("same_day", "last_click", "view_through", *_MULTI_TOUCH_RULES)


def explode_lookback_dates(order_days: DataFrame, days: int) -> DataFrame:
    """Explode each order day with a non-null user and date into one row per ``event_date`` in its lookback window."""
    valid_order_days = order_days.where(all_not_null(*USER_DAY))
    return valid_order_days.withColumn(
        "event_date", explode_date_range(date_sub("date", days), "date")
    )


def join_lookback(
    touches: DataFrame,
    order_days: DataFrame,
    days: int,
    how: str = "inner",
    by_user: bool = False,
) -> DataFrame:
    """Join each touch to its user's order days from the touch's ``event_date`` through ``days`` later.

    The default join key is user and date, which spreads a skewed user across tasks but shuffles a copy of each order
    day per lookback date. ``by_user`` avoids that replication, but keeps all of a user's rows in one partition.

    Spark estimates the size of the exploded order days from their compressed source columns, about 1% of their size in
    a hash table, and would choose a broadcast join. A sort-merge join keeps both sides distributed and can spill.
    """
    if by_user:
        join_condition = F.expr("touch.user_id = order_day.user_id") & datediff(
            "date", "event_date"
        ).between(0, days)
        joined = touches.alias("touch").join(
            order_days.hint("merge").alias("order_day"), join_condition, how
        )
        return joined.drop(col("order_day.user_id"))
    return touches.join(
        explode_lookback_dates(order_days, days).hint("merge"),
        ["user_id", "event_date"],
        how,
    )


def _with_last_touch(order_days: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """Add the ``campaign_id`` of the user's latest event within ``days`` of each order day, or null."""
    # Bitwise NOT reverses the id's sort order, so the max struct is the latest event, with ties going to the lowest id.
    touch = struct("event_ts", bitwise_not("campaign_id").alias("inverted_id"))
    touches = events.where(all_not_null("user_id", "campaign_id")).select(
        "user_id", col("event_date").alias("date"), touch.alias("touch")
    )
    user_days = (
        union_by_name(order_days, touches)
        .groupBy(*USER_DAY)
        .agg(F.max("touch").alias("touch"), *sum_columns("order_count", "revenue_usd"))
    )
    lookback_window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-days, Window.currentRow)
    )
    last_campaign_id = when(
        all_not_null("date"),
        bitwise_not(F.max("touch").over(lookback_window)["inverted_id"]),
    )
    return (
        user_days.withColumn("campaign_id", last_campaign_id)
        .where(all_not_null("order_count"))
        .drop("touch")
    )


def _aggregate_daily_credit(attributed_df: DataFrame) -> DataFrame:
    by_campaign = attributed_df.groupBy(col("date").alias("order_date"), "campaign_id")
    return by_campaign.agg(*sum_columns("order_count", "revenue_usd"))


def last_click_attribution(
    clicks: DataFrame, orders: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Attribute each order to the campaign last clicked within ``days``. Unattributed orders get a null campaign."""
    return _aggregate_daily_credit(
        _with_last_touch(user_day_orders(orders), clicks, days)
    )


def view_through_attribution(
    impressions: DataFrame,
    clicks: DataFrame,
    orders: DataFrame,
    click_days: int = LOOKBACK_DAYS,
    view_days: int = VIEW_DAYS,
) -> DataFrame:
    """Attribute orders with no qualifying click to the campaign last viewed within ``view_days``, if any."""
    return _aggregate_daily_credit(
        _with_last_view(
            _with_last_touch(user_day_orders(orders), clicks, click_days),
            impressions,
            view_days,
        )
    )


def _with_last_view(
    last_click_df: DataFrame, impressions: DataFrame, days: int
) -> DataFrame:
    """Match order days with no attributed click to the campaign last viewed within ``days``, dropping the rest."""
    unattributed_df = checkpoint(
        last_click_df.where(isnull("campaign_id") & all_not_null(*USER_DAY)).drop(
            "campaign_id"
        )
    )
    views = prefilter_by_keys(
        impressions,
        explode_lookback_dates(unattributed_df, days).select("user_id", "event_date"),
    )
    return _with_last_touch(unattributed_df, views, days).where(
        all_not_null("campaign_id")
    )


def multi_touch_attribution(
    clicks: DataFrame,
    orders: DataFrame,
    days: int = LOOKBACK_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute each campaign's revenue under first-touch, linear and time-decay attribution.

    A user's clicks on the same campaign and day count as one touch. Orders without touches are excluded, so all three
    rules allocate the same total.
    """
    credits = _multi_touch_credits(
        user_day_orders(orders), clicks, days, half_life_days
    )
    revenue_sums = sum_columns(*(f"{rule}_usd" for rule in _MULTI_TOUCH_RULES))
    return credits.groupBy("campaign_id").agg(
        F.sum("order_count").alias("assisted_orders"), *revenue_sums
    )


def credits_by_rule(
    impressions: DataFrame, clicks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the revenue attributed by each of the ``RULES`` as ``<rule>_usd`` columns.

    There can be several rows per user, order date and campaign; sum them to get the totals.
    """
    order_days = checkpoint(user_day_orders(orders))
    last_click_df = checkpoint(_with_last_touch(order_days, clicks, LOOKBACK_DAYS))
    full_credit_by_rule = {
        "same_day": click_touches(clicks).join(order_days, list(USER_DAY)),
        "last_click": last_click_df.where(all_not_null("campaign_id")),
        "view_through": _with_last_view(last_click_df, impressions, VIEW_DAYS),
    }
    return union_by_name(
        *(
            df.withColumnRenamed("revenue_usd", f"{rule}_usd")
            for rule, df in full_credit_by_rule.items()
        ),
        _multi_touch_credits(order_days, clicks, LOOKBACK_DAYS, HALF_LIFE_DAYS),
    ).select(*USER_DAY, "campaign_id", *(f"{rule}_usd" for rule in RULES))


def _multi_touch_credits(
    order_days: DataFrame, clicks: DataFrame, days: int, half_life_days: float
) -> DataFrame:
    """Return one row per order day and previously clicked campaign, with its revenue under each multi-touch rule.

    Every step is keyed by user, so the clicks only need to be shuffled once. Skewed users that are too large for one
    task are instead aggregated map-side and shuffled on finer-grained keys at each step.
    """
    regular_inputs, skewed_inputs = split_by_hot_keys(
        [order_days, clicks], "user_id", counted=clicks
    )
    return union_by_name(
        _allocate_order_credit(*regular_inputs, days, half_life_days, by_user=True),
        _allocate_order_credit(*skewed_inputs, days, half_life_days, by_user=False),
    )


def _allocate_order_credit(
    order_days: DataFrame,
    clicks: DataFrame,
    days: int,
    half_life_days: float,
    by_user: bool,
) -> DataFrame:
    """Compute :func:`_multi_touch_credits` for a subset of users. ``by_user`` keeps each user in one partition."""
    if by_user:
        clicks = clicks.repartition("user_id")
    touches = _aggregate(
        clicks.where(all_not_null("campaign_id")),
        ["user_id", "event_date", "campaign_id"],
        {"first_ts": F.min("event_ts")},
        by_sorting=by_user,
    )
    decay = F.pow(0.5, datediff("date", "event_date") / half_life_days)
    assists = _aggregate(
        join_lookback(touches, order_days, days, by_user=by_user),
        [*USER_DAY, "campaign_id"],
        {
            "order_count": first("order_count"),
            "revenue_usd": first("revenue_usd"),
            "first_ts": F.min("first_ts"),
            "touches": count("*"),
            "weight": F.sum(decay),
        },
        by_sorting=by_user,
    )
    user_day_window = Window.partitionBy(*USER_DAY)
    first_campaign_id = min_by("campaign_id", struct("first_ts", "campaign_id")).over(
        user_day_window
    )
    shares = {
        "first_touch_usd": (col("campaign_id") == first_campaign_id).cast("double"),
        "linear_usd": col("touches") / F.sum("touches").over(user_day_window),
        "time_decay_usd": col("weight") / F.sum("weight").over(user_day_window),
    }
    return assists.withColumns(
        {name: share * col("revenue_usd") for name, share in shares.items()}
    )


def _aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: dict[str, Column], by_sorting: bool
) -> DataFrame:
    """Group by ``keys`` and compute the named ``agg_exprs``.

    Use ``by_sorting`` for sort-based aggregation when the input needs no shuffle. A downstream sort-merge join or
    window on the leading keys reuses the sort, so the task builds no additional hash tables.
    """
    if not by_sorting:
        return df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
    window = Window.partitionBy(*keys).orderBy(keys[-1])
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_cols = (
        expr.over(unbounded_window).alias(name) for name, expr in agg_exprs.items()
    )
    return (
        df.select(*keys, *agg_cols, row_number().over(window).alias("row"))
        .where("row = 1")
        .drop("row")
    )


def revenue_reconciliation(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile each day's booked revenue with its same-day attributed revenue.

    ``credited_usd`` equals ``booked_usd`` minus unattributed revenue, plus revenue overcounted across campaigns.
    """
    campaign_counts = clicks.groupBy("user_id", col("event_date").alias("date")).agg(
        count_distinct("campaign_id").alias("campaigns")
    )
    revenue = col("revenue_usd")
    num_campaigns = coalesce("campaigns", lit(0))
    return (
        user_day_orders(orders)
        .join(campaign_counts, list(USER_DAY), "left")
        .groupBy("date")
        .agg(
            *sum_columns("order_count"),
            F.sum(revenue).alias("booked_usd"),
            F.sum(when(num_campaigns == 0, revenue).otherwise(0)).alias(
                "unattributed_usd"
            ),
            F.sum(revenue * greatest(num_campaigns - 1, lit(0))).alias(
                "overcounted_usd"
            ),
            F.sum(revenue * num_campaigns).alias("credited_usd"),
        )
    )


def shapley_attribution(
    impressions: DataFrame, orders: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute each channel's exact Shapley value.

    A coalition's value is the conversion rate of users exposed to exactly that set of channels. Each user's coalition
    is encoded as a bitmask in ``mix``, so the logs aggregate to one row per user and then to one row per coalition.
    """
    position = array_position(lit(list(CHANNELS)), col("channel"))
    channel_masks = campaigns.where(position > 0).select(
        "campaign_id", F.pow(2, position - 1).cast("int").alias("mix")
    )
    exposures = join_dimension(
        impressions.select("user_id", "campaign_id"),
        channel_masks,
        "campaign_id",
        how="inner",
    )
    coalitions = (
        union_by_name(exposures, orders.select("user_id", lit(1).alias("converted")))
        .where(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(bit_or("mix").alias("mix"), F.max("converted").alias("converted"))
        .where(all_not_null("mix"))
        .groupBy("mix")
        .agg(
            count("*").alias("users"), (count("converted") / count("*")).alias("worth")
        )
    )
    shapley_values = array(
        *(
            _shapley_value(bit_index, channel)
            for bit_index, channel in enumerate(CHANNELS)
        )
    )
    return coalitions.agg(shapley_values.alias("values")).select(inline("values"))


def _shapley_value(bit_index: int, channel: str) -> Column:
    """Build the aggregate expression for a channel's Shapley value.

    Coalitions that contain the channel are weighted positively, and those that do not are weighted negatively.
    """
    num_channels = len(CHANNELS)
    weights_by_size = lit(
        [1 / (num_channels * comb(num_channels - 1, k)) for k in range(num_channels)]
    )
    is_member = getbit("mix", lit(bit_index)) == 1
    size = bit_count("mix")
    weight = when(is_member, get(weights_by_size, size - 1)).otherwise(
        -get(weights_by_size, size)
    )
    return struct(
        lit(channel).alias("channel"),
        coalesce(F.sum(when(is_member, col("users"))), lit(0)).alias("exposed_users"),
        coalesce(F.sum(weight * col("worth")), lit(0)).alias("shapley_value"),
    )
