"""Build the silver tables, gold tables and dashboard views, individually or in a full refresh."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spendtrail.functions.dates import utc_date
from spendtrail.operators import kpis, views
from spendtrail.operators.combine import union_by_name
from spendtrail.plans.inputs import (
    CAMPAIGN_GOLD_TABLE,
    CHANNEL_GOLD_TABLE,
    CLEANERS,
    LATEST_CAMPAIGNS_TABLE,
    Tables,
    open_raw_tables,
)
from spendtrail.sources.feeds import (
    CAMPAIGNS,
    CLICKS,
    CUSTOMERS,
    FEEDS,
    HOLDOUTS,
    IMPRESSIONS,
    ORDERS,
    SPEND,
    Feed,
    read_raw,
)
from spendtrail.sources.folders import Folder
from spendtrail.sources.warehouse import Warehouse
from spendtrail.threads import run_concurrently

CHANNEL_VIEW = "vw_channel_kpis"
CAMPAIGN_VIEW = "vw_campaign_performance"
COHORT_VIEW = "vw_ltv_by_cohort"

# View name -> (SQL template, mapping of placeholders to table names).
VIEWS = {
    CHANNEL_VIEW: (views.CHANNEL_KPIS_SQL, {"channel_daily": CHANNEL_GOLD_TABLE}),
    CAMPAIGN_VIEW: (
        views.CAMPAIGN_PERFORMANCE_SQL,
        {"campaign_daily": CAMPAIGN_GOLD_TABLE, "campaigns": CAMPAIGNS.silver_table},
    ),
    COHORT_VIEW: (
        views.COHORT_LTV_SQL,
        {"customers": CUSTOMERS.silver_table, "orders": ORDERS.silver_table},
    ),
}


def write_silver_table(
    warehouse: Warehouse, feed: Feed, raw_df: DataFrame, by_day: bool = False
) -> DataFrame:
    """Create or replace a feed's silver table. ``by_day`` partitions impressions and clicks by ``event_date``."""
    cleaned_df = CLEANERS[feed](raw_df)
    if feed is CAMPAIGNS:
        # CSV deliveries have no load date and are treated as a single load.
        with_load_date_df = (
            raw_df
            if "load_date" in raw_df.columns
            else raw_df.withColumn("load_date", lit(None).cast("date"))
        )
        warehouse.overwrite_table(
            LATEST_CAMPAIGNS_TABLE,
            Tables.from_raw(lambda _: with_load_date_df).current_campaigns,
        )
    partition_by = (
        ["event_date"] if by_day and "event_date" in cleaned_df.columns else []
    )
    return warehouse.overwrite_table(feed.silver_table, cleaned_df, partition_by)


def write_all_silver_tables(
    warehouse: Warehouse,
    read_feed: Callable[[Feed], DataFrame],
    by_day: bool = False,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Create or replace the silver tables for the given feeds concurrently."""
    run_concurrently(
        warehouse.spark,
        lambda feed: write_silver_table(warehouse, feed, read_feed(feed), by_day),
        feeds,
    )


def write_gold_tables(warehouse: Warehouse) -> None:
    """Rebuild the campaign KPI table from the silver tables, then roll it up into the channel KPI table."""
    campaign_daily_df = warehouse.overwrite_table(
        CAMPAIGN_GOLD_TABLE, Tables.from_silver(warehouse).campaign_daily
    )
    warehouse.overwrite_table(
        CHANNEL_GOLD_TABLE, kpis.channel_daily_metrics(campaign_daily_df)
    )


def publish_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Create or replace one of the ``VIEWS`` and return it as a DataFrame."""
    query, tables = VIEWS[name]
    return warehouse.publish_view(name, query, **tables)


def refresh_silver_gold(
    spark: SparkSession, source: str, namespace: str | None = None, by_day: bool = False
) -> DataFrame:
    """Rebuild the six silver and two gold tables from the raw feeds and return a summary of each.

    Every table is fully overwritten, so late-arriving rows are picked up and a failed run can safely be retried.
    Holdout assignments are also written if the source contains them.
    """
    warehouse = Warehouse(spark, namespace)
    _refresh(warehouse, source, by_day)
    table_names = [
        *(feed.silver_table for feed in FEEDS),
        CAMPAIGN_GOLD_TABLE,
        CHANNEL_GOLD_TABLE,
    ]
    return union_by_name(
        *(_summarise_table(name, warehouse.table(name)) for name in table_names)
    )


def reopen_published_views(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    location: str | None = None,
    read_only: bool = False,
) -> DataFrame:
    """Refresh and publish the three dashboard views, reload them from storage, and summarise them by channel.

    With ``read_only``, no feeds are read and nothing is written. Use it to access the views from a later session.
    """
    warehouse = Warehouse(spark, namespace, location)
    if not read_only:
        _refresh(warehouse, source)
        for name in VIEWS:
            publish_view(warehouse, name)
    catalog_prefix = (
        "" if "." in warehouse.namespace else f"{spark.catalog.currentCatalog()}."
    )
    reopened_views = Warehouse(
        spark, catalog_prefix + warehouse.namespace, warehouse.location
    ).reopen_views()
    if missing := VIEWS.keys() - reopened_views.keys():
        raise ValueError(
            f"{warehouse.location} has no published {', '.join(sorted(missing))}."
        )
    return union_by_name(
        *(_summarise_channels(name, reopened_views[name]) for name in VIEWS)
    )


def _refresh(warehouse: Warehouse, source: str, by_day: bool = False) -> None:
    spark = warehouse.spark
    feeds = (
        (*FEEDS, HOLDOUTS)
        if f"{HOLDOUTS.raw_table}.parquet" in Folder(spark, source)
        else FEEDS
    )
    write_all_silver_tables(
        warehouse, lambda feed: read_raw(spark, source, feed), by_day, feeds
    )
    write_gold_tables(warehouse)


def _summarise_table(name: str, df: DataFrame) -> DataFrame:
    date_col = col(
        next(column for column, data_type in df.dtypes if data_type == "date")
    )
    count_aggs = count("*").alias("row_count"), count(date_col).alias("dated_rows")
    return df.agg(
        lit(name).alias("table_name"),
        *count_aggs,
        *_date_range_and_amount_aggs(df, date_col),
    )


def _summarise_channels(name: str, df: DataFrame) -> DataFrame:
    date_col = col("date") if "date" in df.columns else utc_date("signup_week")
    by_channel = df.groupBy(lit(name).alias("view_name"), "channel")
    return by_channel.agg(
        count("*").alias("row_count"), *_date_range_and_amount_aggs(df, date_col)
    )


def _date_range_and_amount_aggs(df: DataFrame, date_col: Column) -> list[Column]:
    amount_aggs = (
        (F.sum(column) if column in df.columns else lit(None).cast("double")).alias(
            column
        )
        for column in ("spend_usd", "revenue_usd")
    )
    return [
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        *amount_aggs,
    ]


def _clean_feed(
    spark: SparkSession,
    source: str,
    namespace: str | None,
    feed: Feed,
    by_day: bool = False,
) -> DataFrame:
    return write_silver_table(
        Warehouse(spark, namespace), feed, read_raw(spark, source, feed), by_day
    )


def clean_campaigns(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Write all campaign records to ``campaigns_silver`` with typed columns."""
    return _clean_feed(spark, source, namespace, CAMPAIGNS)


def clean_daily_spend(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Write typed spend records to ``daily_spend_silver``, dropping credits and null amounts."""
    return _clean_feed(spark, source, namespace, SPEND)


def clean_impressions(
    spark: SparkSession, source: str, namespace: str | None = None, by_day: bool = False
) -> DataFrame:
    """Write typed impression events to ``impressions_silver``, adding ``event_date``."""
    return _clean_feed(spark, source, namespace, IMPRESSIONS, by_day)


def clean_clicks(
    spark: SparkSession, source: str, namespace: str | None = None, by_day: bool = False
) -> DataFrame:
    """Write typed click events to ``clicks_silver``, adding ``event_date``."""
    return _clean_feed(spark, source, namespace, CLICKS, by_day)


def clean_customers(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Write all signup records to ``customers_silver`` with typed columns."""
    return _clean_feed(spark, source, namespace, CUSTOMERS)


def clean_orders(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Write typed orders to ``orders_silver``, dropping refunds and null amounts."""
    return _clean_feed(spark, source, namespace, ORDERS)


def campaign_daily_metrics(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Write spend, traffic, attributed revenue and ratios per campaign and day to ``daily_channel_metrics_gold``."""
    return Warehouse(spark, namespace).overwrite_table(
        CAMPAIGN_GOLD_TABLE, open_raw_tables(spark, source).campaign_daily
    )


def channel_daily_metrics(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Roll up the campaign KPIs by channel and day and write them to ``channel_daily_gold``."""
    return Warehouse(spark, namespace).overwrite_table(
        CHANNEL_GOLD_TABLE, open_raw_tables(spark, source).channel_daily
    )


def channel_kpis(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Refresh the channel table and publish ``vw_channel_kpis``: daily KPIs with cost per click and per revenue."""
    warehouse = Warehouse(spark, namespace)
    channel_daily_metrics(spark, source, warehouse.namespace)
    return publish_view(warehouse, CHANNEL_VIEW)


def campaign_performance(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Refresh the upstream tables and publish ``vw_campaign_performance``: daily campaign KPIs with campaign names."""
    warehouse = Warehouse(spark, namespace)
    run_concurrently(
        spark,
        lambda job: job(spark, source, warehouse.namespace),
        (clean_campaigns, campaign_daily_metrics),
    )
    return publish_view(warehouse, CAMPAIGN_VIEW)


def cohort_ltv(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Refresh the upstream tables and publish ``vw_ltv_by_cohort``: LTV by signup week and first-touch channel."""
    warehouse = Warehouse(spark, namespace)
    run_concurrently(
        spark,
        lambda job: job(spark, source, warehouse.namespace),
        (clean_customers, clean_orders),
    )
    return publish_view(warehouse, COHORT_VIEW)
