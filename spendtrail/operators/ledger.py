"""Incremental campaign-day metrics, summed from deltas so that cost scales with the load rather than existing data.

Distinct buyer counts are not additive across loads. A ledger therefore tracks which users clicked and ordered, and each
ledger entry is converted into a metric delta.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, isnull, lit, when

from spendtrail.functions.columns import (
    any_of,
    all_not_null,
    sum_columns,
    fill_nulls_with_zero,
)
from spendtrail.operators.cleaning import where_dated
from spendtrail.operators.combine import prefilter_by_keys, union_by_name
from spendtrail.operators.kpis import CAMPAIGN_DAY, USER_DAY

_MEASURE_SCHEMA = "records bigint, spend_usd double, impressions bigint, clicks bigint, revenue_usd double"
ENTRY_SCHEMA = (
    f"load_date date, date date, campaign_id bigint, user_id bigint, {_MEASURE_SCHEMA}"
)
METRIC_SCHEMA = f"date date, campaign_id bigint, {_MEASURE_SCHEMA}, buyers bigint"

_ENTRY_KEY = ("load_date", *CAMPAIGN_DAY, "user_id")
_DELIVERY_MEASURES = ("records", "spend_usd", "impressions", "clicks")
_MEASURES = (*_DELIVERY_MEASURES, "revenue_usd")


def build_entries(
    spend: DataFrame, impressions: DataFrame, clicks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build the ledger entries for each load.

    Spend and impressions are aggregated per campaign-day, clicks per campaign-day and user, and revenue per user-day.
    ``records`` counts an entry's source rows, which distinguishes a zero amount from missing data.
    """

    def aggregate_daily(
        df: DataFrame, date_col: str, measure: Column, id_col: str, *extra_keys: str
    ) -> DataFrame:
        valid_rows = where_dated(df, date_col).where(all_not_null(id_col))
        grouped = valid_rows.groupBy(
            "load_date", col(date_col).alias("date"), id_col, *extra_keys
        )
        return grouped.agg(count("*").alias("records"), measure)

    return union_by_name(
        aggregate_daily(spend, "date", *sum_columns("spend_usd"), "campaign_id"),
        aggregate_daily(
            impressions, "event_date", count("*").alias("impressions"), "campaign_id"
        ),
        aggregate_daily(
            clicks, "event_date", count("*").alias("clicks"), "campaign_id", "user_id"
        ),
        aggregate_daily(orders, "order_date", *sum_columns("revenue_usd"), "user_id"),
    )


def compute_entry_deltas(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the deltas to append to the ``existing`` entries so that their totals match ``incoming``."""
    reversals = existing.select(
        *_ENTRY_KEY, *((-col(name)).alias(name) for name in _MEASURES)
    )
    deltas = (
        union_by_name(incoming, reversals)
        .groupBy(*_ENTRY_KEY)
        .agg(*sum_columns(*_MEASURES))
    )
    return deltas.where(any_of(col(name) != 0 for name in _MEASURES))


def compute_metric_deltas(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return unaggregated metric deltas for the new entries, given the ``existing`` entries for the same dates.

    Affected user-days are attributed twice: once with ``changes`` and once, negated, without them. Any unaffected
    user-day that passes the prefilter cancels out.
    """
    user_changes = changes.where(all_not_null("user_id"))
    existing = prefilter_by_keys(
        existing.where(all_not_null("user_id")), user_changes.select(*USER_DAY)
    )
    versions = union_by_name(
        existing.withColumn("sign", explode(lit([1, -1]))),
        user_changes.withColumn("sign", lit(1)),
    )
    totals = versions.groupBy("sign", *USER_DAY, "campaign_id").agg(
        *sum_columns("records", "revenue_usd")
    )
    totals = totals.where(col("records") > 0)
    touches = totals.where(all_not_null("campaign_id")).select(
        "sign", *USER_DAY, "campaign_id"
    )
    order_days = totals.where(isnull("campaign_id")).select(
        "sign", *USER_DAY, "revenue_usd"
    )
    credits = touches.join(order_days, ["sign", *USER_DAY]).select(
        *CAMPAIGN_DAY,
        col("sign").alias("buyers"),
        (col("sign") * col("revenue_usd")).alias("revenue_usd"),
    )
    return union_by_name(
        changes.where(all_not_null("campaign_id")).select(
            *CAMPAIGN_DAY, *_DELIVERY_MEASURES
        ),
        credits,
    )


def add_up(changes: DataFrame) -> DataFrame:
    """Sum metric deltas per campaign and day."""
    return changes.groupBy(*CAMPAIGN_DAY).agg(*sum_columns(*_MEASURES, "buyers"))


def campaign_days(totals: DataFrame) -> DataFrame:
    """Build campaign-day metrics from summed deltas. Revenue is null without buyers; other measures default to 0."""
    revenue = when(col("buyers") > 0, col("revenue_usd")).alias("revenue_usd")
    active = totals.where(col("records") > 0)
    return active.select(
        *CAMPAIGN_DAY,
        *fill_nulls_with_zero("spend_usd", "impressions", "clicks", "buyers"),
        revenue,
    )
