"""Feed ingestion and export jobs: load and profile CSV deliveries, then validate and export raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from spendtrail.functions.columns import all_not_null
from spendtrail.operators import profiling, quality
from spendtrail.operators.combine import union_by_name
from spendtrail.scratch import checkpoint, new_scratch_path
from spendtrail.sources import deliveries
from spendtrail.sources.csv_tables import read_csv, write_csv
from spendtrail.sources.feeds import (
    CAMPAIGNS,
    CLICKS,
    FEEDS,
    IMPRESSIONS,
    ORDERS,
    SPEND,
    Feed,
    read_raw,
)
from spendtrail.sources.warehouse import Warehouse
from spendtrail.threads import run_concurrently

QUARANTINE_TABLE = "quarantine"


def write_bronze_tables(
    warehouse: Warehouse, source: str
) -> dict[Feed, tuple[DataFrame, DataFrame]]:
    """Overwrite each feed's bronze and ``<feed>_rejected`` tables, and return both stored tables.

    Feeds are loaded sequentially, so the first failure aborts the run and leaves the remaining feeds unchanged.
    """
    return {feed: _write_bronze_feed(warehouse, source, feed) for feed in FEEDS}


def _write_bronze_feed(
    warehouse: Warehouse, source: str, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    records = checkpoint(
        deliveries.parse_records(
            deliveries.read_delivery(warehouse.spark, source, feed), feed
        )
    )
    tables = [
        (feed.name, records.where(isnull("reason")).select(*feed.columns)),
        (
            f"{feed.name}_rejected",
            records.where(all_not_null("reason")).select("file", "record", "reason"),
        ),
    ]
    bronze, rejected = run_concurrently(
        warehouse.spark, lambda table: warehouse.overwrite_table(*table), tables
    )
    return bronze, rejected


def load_bronze_tables(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Load the six CSV feeds into bronze tables, store malformed records separately, and profile each loaded column."""
    return profiling.profile_load(
        write_bronze_tables(Warehouse(spark, namespace), source)
    )


def infer_csv_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Infer column types from the delivered CSV files, and report schema mismatches between files of the same feed."""
    return profiling.infer_schemas(deliveries.read_delivery(spark, source))


def export_feeds_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each raw feed to a CSV folder under ``target``, then read back and return the exported campaigns."""
    target = target or new_scratch_path(spark, "export")

    def export_feed(feed: Feed) -> None:
        write_csv(
            read_raw(spark, source, feed).select(*feed.columns), f"{target}/{feed.name}"
        )

    run_concurrently(spark, export_feed, FEEDS)
    return read_csv(spark, f"{target}/{CAMPAIGNS.name}", CAMPAIGNS.schema)


def validate_feeds(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Validate the raw feeds, write failing rows to ``quarantine``, and count failures per table and rule."""
    raw_feeds = {feed: read_raw(spark, source, feed) for feed in FEEDS}
    failures = run_concurrently(
        spark, lambda feed: quality.find_failing_rows(feed, raw_feeds), FEEDS
    )
    quarantine = Warehouse(spark, namespace).overwrite_table(
        QUARANTINE_TABLE, union_by_name(*failures)
    )
    return quality.count_rule_failures(raw_feeds, quarantine)


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Measure arrival lag for each activity feed to determine when a day's data is complete."""
    feeds = (SPEND, IMPRESSIONS, CLICKS, ORDERS)
    return quality.late_arrival_profile(
        {feed: read_raw(spark, source, feed) for feed in feeds}
    )
