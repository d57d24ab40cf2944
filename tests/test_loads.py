"""Incremental nightly merges match a full rebuild, regardless of where a run is interrupted."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from spendtrail.plans import ingest, loads
from spendtrail.sources.feeds import CLICKS, FEEDS, IMPRESSIONS, ORDERS, SPEND
from spendtrail.sources.folders import Folder
from spendtrail.sources.incremental import AppendOnlyTable
from spendtrail.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal
from tests.feeds import campaign, day, make_event, order, raw_table, spend, write_feeds

JOBS = [loads.merge_daily_loads, loads.upsert_campaigns, loads.upsert_customers]


def copy_feeds_as_of(source, last_load_date, output_dir, excluded_load_dates=()):
    """Copy the feeds up to and including ``last_load_date``, skipping ``excluded_load_dates``."""
    output_dir.mkdir()
    load_filter = pc.field("load_date") <= day(last_load_date)
    for date in excluded_load_dates:
        load_filter &= pc.field("load_date") != day(date)
    for filename in (f"{feed.raw_table}.parquet" for feed in FEEDS):
        pq.write_table(
            pq.read_table(Path(source) / filename).filter(load_filter),
            output_dir / filename,
        )
    return str(output_dir)


def local(uri):
    return Path(urlparse(uri).path)


def test_late_arriving_rows_rewrite_only_affected_partitions_after_retry(
    spark, monkeypatch, tmp_path
):
    late_load_date = day("2026-01-31")
    source = write_feeds(
        tmp_path / "all",
        daily_spend=[
            spend(1, "2025-12-01", 5.0),
            spend(1, "2025-12-02", 6.0),
            spend(1, "2025-12-02", 1.0, late_load_date),
        ],
        clicks=[
            make_event(10, 1, "2025-12-02T08:00:00"),
            make_event(10, 2, "2025-12-02T09:00:00"),
            make_event(10, 2, "2025-12-02T09:30:00", late_load_date),
            make_event(11, 2, "2025-12-03T09:00:00", late_load_date),
        ],
        orders=[
            order(10, "2025-12-02", 30.0, late_load_date),
            order(11, "2025-12-03", 8.0),
        ],
    )
    warehouse = Warehouse(spark)
    loads.merge_daily_loads(
        spark,
        copy_feeds_as_of(source, "2026-01-01", tmp_path / "early"),
        warehouse.namespace,
    )
    unaffected_partition = (
        local(warehouse.path(loads.CAMPAIGN_DAYS_TABLE)) / "day=2025-12-01"
    )
    files_before = sorted(unaffected_partition.rglob("*.parquet"))

    def fail_load_log_append(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendOnlyTable, "add", fail_load_log_append)
        loads.merge_daily_loads(spark, source, warehouse.namespace)

    assert_rows_equal(
        loads.merge_daily_loads(spark, source, warehouse.namespace),
        [
            (day("2025-12-01"), 1, 5, 0, 0, 0, None),
            (day("2025-12-02"), 1, 7, 0, 1, 1, 30),
            (day("2025-12-02"), 2, 0, 0, 2, 1, 30),
            (day("2025-12-03"), 2, 0, 0, 1, 1, 8),
        ],
    )
    assert (
        files_before and sorted(unaffected_partition.rglob("*.parquet")) == files_before
    )
    load_log_df = loads.LoadLog(warehouse, loads.CAMPAIGN_DAYS_TABLE).read()
    assert_rows_equal(
        load_log_df.select("load_date").distinct(),
        [(day("2026-01-01"),), (late_load_date,)],
    )


def test_retry_uses_corrected_file_after_failure_between_ledger_and_metrics_commits(
    spark, monkeypatch, tmp_path
):
    def fail_metrics_commit(folder, name, text, write_text=Folder.write_text):
        if folder.path.endswith(f"/{loads.CAMPAIGN_DAYS_TABLE}_commits"):
            raise OSError("stopped")
        write_text(folder, name, text)

    warehouse = Warehouse(spark)
    clicks = [
        make_event(10, campaign_id, "2025-12-02T08:00:00") for campaign_id in (1, 2)
    ]
    source = write_feeds(
        tmp_path, clicks=clicks, orders=[order(10, "2025-12-02", 30.0)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_text", fail_metrics_commit)
        loads.merge_daily_loads(spark, source, warehouse.namespace)

    write_feeds(tmp_path, clicks=clicks[:1], orders=[order(10, "2025-12-02", 20.0)])
    assert_rows_equal(
        loads.merge_daily_loads(spark, source, warehouse.namespace),
        [(day("2025-12-02"), 1, 0, 0, 1, 1, 20)],
    )
    assert (
        loads.LoadLog(warehouse, loads.CAMPAIGN_DAYS_TABLE).arrivals(
            source, [SPEND, IMPRESSIONS, CLICKS, ORDERS]
        )
        == []
    )


def test_quarantine_identifies_each_invalid_record(spark, tmp_path):
    revision_date = day("2026-01-09")
    flight_dates = {"start": "2026-01-01", "end": "2026-01-02"}
    source = write_feeds(
        tmp_path,
        campaigns=[
            campaign(1, budget=9.0, **flight_dates),
            campaign(1, budget=5.0, loaded=revision_date, **flight_dates),
        ],
        daily_spend=[spend(1, "2026-01-01", 1.0), *(3 * [spend(2, "2026-01-01", 1.0)])],
    )
    warehouse = Warehouse(spark)
    ingest.validate_feeds(spark, source, warehouse.namespace)
    quarantine = {
        (row.table_name, row.rule): row
        for row in warehouse.table(ingest.QUARANTINE_TABLE).collect()
    }
    assert {key: row.failed_rows for key, row in quarantine.items()} == {
        ("ad_campaigns", "repeated_id"): 1,
        ("ad_spend", "repeated_row"): 2,
        ("ad_spend", "unknown_campaign"): 3,
    }
    assert quarantine["ad_campaigns", "repeated_id"].first_load_date == revision_date
    assert (
        quarantine["ad_spend", "repeated_row"].record
        == '{"campaign_id":2,"date":"2026-01-01","spend_usd":1.0}'
    )
