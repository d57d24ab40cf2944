"""Update tables incrementally by merging nightly loads, including late-arriving rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendtrail.functions.columns import sum_columns
from spendtrail.operators import kpis, ledger, quality, records
from spendtrail.operators.combine import union_by_name
from spendtrail.operators.kpis import CAMPAIGN_DAY
from spendtrail.plans.inputs import RUN_DATE, Tables, open_raw_tables
from spendtrail.scratch import checkpoint
from spendtrail.sources.feeds import (
    CAMPAIGNS,
    CLICKS,
    CUSTOMERS,
    IMPRESSIONS,
    ORDERS,
    SPEND,
    Feed,
    read_raw,
)
from spendtrail.sources.incremental import AppendOnlyTable, MergedTable
from spendtrail.sources.warehouse import Warehouse
from spendtrail.threads import run_concurrently

CAMPAIGN_DAYS_TABLE = "campaign_days"
CURRENT_CAMPAIGNS_TABLE = "campaigns_current"
CURRENT_CUSTOMERS_TABLE = "customers_current"

_FILE_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class LoadLog(AppendOnlyTable):
    """Log of the nightly loads merged into a table, tracked per file because a load may arrive in several parts.

    Each file is identified by a fingerprint of its path, size and modification time.
    """

    def __init__(self, warehouse: Warehouse, table_name: str):
        super().__init__(
            warehouse, f"{table_name}_loads", "load_date date, file_stamp bigint"
        )

    def arrivals(self, source: str, feeds: Sequence[Feed]) -> list[tuple[dt.date, int]]:
        """Return the (load date, fingerprint) pairs not yet logged. Processed files are listed but not opened."""
        processed_fingerprints = ", ".join(
            f"{fingerprint}L"
            for fingerprint in {entry.file_stamp for entry in self.read().collect()}
        )
        is_new = (
            f"{_FILE_FINGERPRINT_EXPR} NOT IN ({processed_fingerprints})"
            if processed_fingerprints
            else "true"
        )
        unprocessed_dfs = (
            read_raw(self._spark, source, feed).where(is_new) for feed in feeds
        )
        return (
            union_by_name(
                *(
                    df.selectExpr("load_date", f"{_FILE_FINGERPRINT_EXPR} AS stamp")
                    for df in unprocessed_dfs
                )
            )
            .distinct()
            .collect()
        )


def _split_pending_load_dates(
    new_files: Sequence[tuple[dt.date, int]], cutoff: dt.date
) -> tuple[list[dt.date], list[dt.date]]:
    """Split the load dates of new files into those on or before ``cutoff`` and those after it."""
    load_dates = sorted({date for date, _ in new_files})
    return [date for date in load_dates if date <= cutoff], [
        date for date in load_dates if date > cutoff
    ]


def merge_daily_loads(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    initial_through: dt.date = dt.date(2026, 1, 29),
) -> DataFrame:
    """Merge data loaded since the last run into ``campaign_days``, with the same result as a full rebuild.

    Loads up to ``initial_through`` are merged as one batch, and later loads one at a time. A load with a new or changed
    file is diffed against its existing ledger entries, and only the delta is recorded. This avoids double counting and
    ensures no rows are missed when a load arrives in parts. The delta is then used to update the metrics for the
    affected users and campaigns.
    """
    warehouse = Warehouse(spark, namespace)
    ledger_table = MergedTable(
        warehouse,
        f"{CAMPAIGN_DAYS_TABLE}_ledger",
        f"{ledger.ENTRY_SCHEMA}, merge bigint",
        "date",
    )
    metrics_table = MergedTable(
        warehouse, CAMPAIGN_DAYS_TABLE, ledger.METRIC_SCHEMA, "date", ledger.add_up
    )
    if metrics_table.last_load < ledger_table.last_load:
        # Recover from a run that was interrupted after the ledger commit but before the metrics commit.
        is_last_merge = col("merge") == ledger_table.last_load
        deltas_df = checkpoint(ledger_table.read().where(is_last_merge))
        metrics_table.merge(
            ledger_table.last_load,
            ledger.compute_metric_deltas(
                ledger_table.read(days_of=deltas_df).where(~is_last_merge), deltas_df
            ),
        )

    load_log = LoadLog(warehouse, CAMPAIGN_DAYS_TABLE)
    if new_files := load_log.arrivals(source, [SPEND, IMPRESSIONS, CLICKS, ORDERS]):
        initial_dates, incremental_dates = _split_pending_load_dates(
            new_files, initial_through
        )
        pending_tables = open_raw_tables(spark, source).where(
            col("load_date").isin(initial_dates + incremental_dates)
        )
        # Checkpoint so that the feeds are scanned only once for all pending loads.
        pending_df = checkpoint(
            ledger.build_entries(
                pending_tables.spend,
                pending_tables.impressions,
                pending_tables.clicks,
                pending_tables.orders,
            )
        )
        for batch_dates in filter(
            None, [initial_dates, *([date] for date in incremental_dates)]
        ):
            in_batch = col("load_date").isin(batch_dates)
            merge_id = ledger_table.last_load + 1
            existing_df = ledger_table.read(days_of=pending_df.where(in_batch))
            deltas_df = checkpoint(
                ledger.compute_entry_deltas(
                    pending_df.where(in_batch), existing_df.where(in_batch)
                )
            )
            update_dfs = deltas_df.withColumn(
                "merge", lit(merge_id)
            ), ledger.compute_metric_deltas(existing_df, deltas_df)
            _merge_in_order(
                merge_id, dict(zip((ledger_table, metrics_table), update_dfs))
            )
        load_log.add(new_files)
    return ledger.campaign_days(metrics_table.read())


def _merge_in_order(
    merge_id: int, updates_by_table: Mapping[MergedTable, DataFrame]
) -> None:
    """Stage the updates for all tables concurrently, then commit them in order."""
    tables = list(updates_by_table)
    for table, staged_slots in zip(
        tables,
        run_concurrently(
            tables[0].spark,
            lambda table: table.prepare(updates_by_table[table]),
            tables,
        ),
    ):
        table.commit(merge_id, staged_slots)


def _upsert(
    warehouse: Warehouse,
    table_name: str,
    source: str,
    feed: Feed,
    deduplicate: Callable[[DataFrame], DataFrame],
    initial_through: dt.date,
) -> DataFrame:
    """Upsert the loads that have new files, keeping the records ``deduplicate`` selects. Records may be reprocessed."""
    load_log = LoadLog(warehouse, table_name)
    # List new files before reading the feed, so a file that arrives in between is reprocessed by the next run.
    new_files = load_log.arrivals(source, [feed])
    cleaned_df = open_raw_tables(warehouse.spark, source).cleaned(feed)
    table = MergedTable(
        warehouse,
        table_name,
        deduplicate(cleaned_df).schema.toNullable().toDDL(),
        combine=deduplicate,
    )
    if new_files:
        for batch_dates in filter(
            None, _split_pending_load_dates(new_files, initial_through)
        ):
            table.merge(
                table.last_load + 1,
                cleaned_df.where(col("load_date").isin(batch_dates)),
            )
        load_log.add(new_files)
    return table.read()


def upsert_campaigns(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    initial_through: dt.date = dt.date(2025, 11, 15),
) -> DataFrame:
    """Upsert each campaign's latest record into ``campaigns_current``, so that joins to it do not fan out."""
    warehouse = Warehouse(spark, namespace)
    return _upsert(
        warehouse,
        CURRENT_CAMPAIGNS_TABLE,
        source,
        CAMPAIGNS,
        records.latest_campaigns,
        initial_through,
    )


def upsert_customers(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    initial_through: dt.date = dt.date(2025, 12, 31),
) -> DataFrame:
    """Upsert each customer's earliest signup into ``customers_current``, even if that record arrives late."""
    warehouse = Warehouse(spark, namespace)
    return _upsert(
        warehouse,
        CURRENT_CUSTOMERS_TABLE,
        source,
        CUSTOMERS,
        records.first_signups,
        initial_through,
    )


def campaign_history(spark: SparkSession, source: str) -> DataFrame:
    """Return every campaign version with its effective date range (SCD Type 2), for point-in-time reporting."""
    return records.campaign_history(open_raw_tables(spark, source).campaigns)


def kpi_restatements(
    spark: SparkSession,
    source: str,
    published_on: dt.date = RUN_DATE - dt.timedelta(days=7),
) -> DataFrame:
    """Return the channel KPIs that later loads added, removed or revised relative to the ``published_on`` snapshot."""
    tables = open_raw_tables(spark, source)
    was_known = col("load_date") <= published_on
    # Impressions are by far the largest feed, so scan them once for both snapshots.
    impressions_df = tables.impressions.withColumn("was_known", was_known)
    impression_counts_df = checkpoint(
        kpis.count_events(impressions_df, "impressions", *CAMPAIGN_DAY, "was_known")
    )

    def build_kpi_snapshot(snapshot_tables: Tables, counts_df: DataFrame) -> DataFrame:
        daily_spend_df = kpis.campaign_day_spend(snapshot_tables.spend)
        daily_impressions_df = counts_df.groupBy(*CAMPAIGN_DAY).agg(
            *sum_columns("impressions")
        )
        campaign_daily_df = kpis.campaign_day_kpis(
            daily_spend_df,
            daily_impressions_df,
            snapshot_tables.attribution,
            snapshot_tables.campaigns,
        )
        return kpis.channel_daily_metrics(campaign_daily_df).where(
            col("date") <= published_on
        )

    return quality.kpi_restatements(
        old=build_kpi_snapshot(
            tables.where(was_known), impression_counts_df.where("was_known")
        ),
        new=build_kpi_snapshot(tables, impression_counts_df),
    )
