"""Job input tables and the default run date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from spendtrail.operators import cleaning, kpis, records, trends
from spendtrail.sources.feeds import (
    CAMPAIGNS,
    CLICKS,
    CUSTOMERS,
    HOLDOUTS,
    IMPRESSIONS,
    ORDERS,
    SPEND,
    Feed,
    read_raw,
)
from spendtrail.sources.folders import Folder
from spendtrail.sources.warehouse import Warehouse

# Default logical date for a run. Jobs never read the system clock, so runs are reproducible.
RUN_DATE = dt.date(2026, 2, 1)

CAMPAIGN_GOLD_TABLE = "daily_channel_metrics_gold"
CHANNEL_GOLD_TABLE = "channel_daily_gold"
# Silver tables have no load dates, so the latest record for each campaign is stored in a separate table.
LATEST_CAMPAIGNS_TABLE = "campaigns_latest"

CLEANERS = {
    CAMPAIGNS: cleaning.clean_campaigns,
    SPEND: cleaning.clean_daily_spend,
    IMPRESSIONS: cleaning.clean_events,
    CLICKS: cleaning.clean_events,
    CUSTOMERS: cleaning.clean_customers,
    ORDERS: cleaning.clean_orders,
    HOLDOUTS: cleaning.clean_holdouts,
}
# The event-time column of each activity feed, stored as a string in the raw tables.
_EVENT_TIME_COLUMNS = {
    SPEND: "date",
    IMPRESSIONS: "event_ts",
    CLICKS: "event_ts",
    ORDERS: "order_date",
}


class Tables:
    """The cleaned feeds and their derived tables. All are lazily evaluated, so a job computes only what it uses."""

    def __init__(self, load_cleaned: Callable[[Feed], DataFrame]):
        self.cleaned = cache(load_cleaned)

    @classmethod
    def from_raw(cls, load_raw: Callable[[Feed], DataFrame]) -> Tables:
        """Clean raw feeds on read, preserving the ``load_date`` column."""
        return cls(lambda feed: CLEANERS[feed](load_raw(feed), keep=["load_date"]))

    @classmethod
    def from_silver(cls, warehouse: Warehouse) -> Tables:
        """Read the stored silver tables."""
        return cls(lambda feed: warehouse.table(feed.silver_table))

    def where(self, condition: Column) -> Tables:
        """Return a new ``Tables`` with every cleaned feed filtered by ``condition``."""
        return Tables(lambda feed: self.cleaned(feed).where(condition))

    @property
    def campaigns(self) -> DataFrame:
        return self.cleaned(CAMPAIGNS)

    @property
    def spend(self) -> DataFrame:
        return self.cleaned(SPEND)

    @property
    def impressions(self) -> DataFrame:
        return self.cleaned(IMPRESSIONS)

    @property
    def clicks(self) -> DataFrame:
        return self.cleaned(CLICKS)

    @property
    def customers(self) -> DataFrame:
        return self.cleaned(CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        return self.cleaned(ORDERS)

    @property
    def holdouts(self) -> DataFrame:
        return self.cleaned(HOLDOUTS)

    @property
    def current_campaigns(self) -> DataFrame:
        """``campaigns`` deduplicated to the latest record per campaign."""
        return records.latest_campaigns(self.campaigns)

    @property
    def current_customers(self) -> DataFrame:
        """``customers`` deduplicated to the first signup per customer."""
        return records.first_signups(self.customers)

    @property
    def attribution(self) -> DataFrame:
        """Same-day buyers and revenue per clicked campaign and day."""
        return kpis.attribute_same_day(self.clicks, self.orders)

    @property
    def campaign_daily(self) -> DataFrame:
        return kpis.campaign_daily_metrics(
            self.spend, self.impressions, self.clicks, self.orders, self.campaigns
        )

    @property
    def channel_daily(self) -> DataFrame:
        return kpis.channel_daily_metrics(self.campaign_daily)

    @property
    def daily_totals(self) -> DataFrame:
        return trends.daily_totals(self.channel_daily)

    @property
    def daily_revenue(self) -> DataFrame:
        """The ``date`` and ``revenue_usd`` of the daily totals. Days with no revenue may be omitted."""
        return kpis.daily_revenue(self.attribution, self.campaigns)


class StoredTables(Tables):
    """The silver and gold tables materialized in a namespace's folder by a refresh."""

    def __init__(self, spark: SparkSession, folder: str):
        self._read = lambda name: spark.read.parquet(f"{folder}/{name}")
        super().__init__(lambda feed: self._read(feed.silver_table))

    @property
    def current_campaigns(self) -> DataFrame:
        return self._read(LATEST_CAMPAIGNS_TABLE)

    @property
    def campaign_daily(self) -> DataFrame:
        return self._read(CAMPAIGN_GOLD_TABLE)

    @property
    def channel_daily(self) -> DataFrame:
        return self._read(CHANNEL_GOLD_TABLE)

    @property
    def daily_revenue(self) -> DataFrame:
        return self.daily_totals.select("date", "revenue_usd")


def open_raw_tables(
    spark: SparkSession, source: str, since: dt.date | None = None
) -> Tables:
    """Build ``Tables`` from a folder of raw feeds.

    ``since`` filters out activity before that date. Valid date strings sort chronologically, so the predicate is
    pushed down to the Parquet scans and older row groups are skipped without parsing.
    """

    def read_feed(feed: Feed) -> DataFrame:
        df = read_raw(spark, source, feed)
        should_filter = since and feed in _EVENT_TIME_COLUMNS
        return (
            df.where(col(_EVENT_TIME_COLUMNS[feed]) >= since.isoformat())
            if should_filter
            else df
        )

    return Tables.from_raw(read_feed)


def open_tables(
    spark: SparkSession, source: str, since: dt.date | None = None
) -> Tables:
    """Open the stored tables in a refreshed namespace's folder, falling back to :func:`open_raw_tables`.

    If ``since`` is set, rows before that date may be omitted.
    """
    return (
        StoredTables(spark, source)
        if CHANNEL_GOLD_TABLE in Folder(spark, source)
        else open_raw_tables(spark, source, since)
    )
