"""Campaign-level spend and revenue metrics: weekly rankings and rolling KPIs.

All functions expect ``campaigns`` to have one row per campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, row_number

from spendtrail.functions.columns import all_not_null, sum_columns, fill_nulls_with_zero
from spendtrail.functions.dates import week_start
from spendtrail.functions.numeric import cents, safe_divide
from spendtrail.operators.combine import union_by_name
from spendtrail.operators.kpis import CAMPAIGN_DAY
from spendtrail.operators.series import fill_billed_days


def money_flows(spend: DataFrame, attribution: DataFrame) -> DataFrame:
    """Union spend and attributed revenue rows with a non-null ``campaign_id``, for aggregation at any grain."""
    return union_by_name(spend, attribution.select(*CAMPAIGN_DAY, "revenue_usd")).where(
        all_not_null("campaign_id")
    )


def top_campaigns_weekly(
    campaigns: DataFrame, spend: DataFrame, attribution: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` campaigns by attributed revenue per week and channel, breaking ties by lowest ID.

    Spark applies the rank limit before the shuffle, so no task sorts an entire channel.
    """
    weekly_totals = (
        money_flows(spend, attribution)
        .where(all_not_null("date"))
        .groupBy(week_start("date").alias("week_start"), "campaign_id")
        .agg(*sum_columns("spend_usd", "revenue_usd"))
        .where(col("revenue_usd") > 0)
    )
    rank_window = Window.partitionBy("week_start", "channel").orderBy(
        cents("revenue_usd").desc(), "campaign_id"
    )
    return (
        weekly_totals.join(campaigns, "campaign_id")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "week_start",
            "channel",
            "place",
            "campaign_id",
            "campaign_name",
            *fill_nulls_with_zero("revenue_usd", "spend_usd"),
            safe_divide("revenue_usd", "spend_usd").alias("roas"),
        )
    )


def campaign_day_money(spend: DataFrame, attribution: DataFrame) -> DataFrame:
    """Sum spend and attributed revenue per non-null campaign and date. A metric with no records is null."""
    dated_records = money_flows(spend, attribution).where(all_not_null("date"))
    return dated_records.groupBy(*CAMPAIGN_DAY).agg(
        *sum_columns("spend_usd", "revenue_usd")
    )


def campaign_rolling_kpis(spend: DataFrame, attribution: DataFrame) -> DataFrame:
    """Compute 7-day rolling KPIs for every calendar day from each campaign's first to its last billed day."""
    daily_totals = fill_billed_days(
        campaign_day_money(spend, attribution),
        ["spend_usd", "revenue_usd"],
        by=["campaign_id"],
    )
    window_7d = (
        Window.partitionBy("campaign_id")
        .orderBy("date")
        .rowsBetween(-6, Window.currentRow)
    )
    spend_7d = F.sum("spend_usd").over(window_7d)
    revenue_7d = F.sum("revenue_usd").over(window_7d)
    return daily_totals.select(
        "*",
        spend_7d.alias("spend_7d"),
        revenue_7d.alias("revenue_7d"),
        safe_divide(revenue_7d, spend_7d).alias("roas_7d"),
        avg("revenue_usd").over(window_7d).alias("revenue_ma7"),
    )
