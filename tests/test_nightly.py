"""Tests for idempotency, restarts and run logging in the nightly job and the full refresh."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendtrail.jobs import get_all_jobs
from spendtrail.plans import layers, nightly
from spendtrail.scratch import checkpoint
from spendtrail.sources.feeds import CAMPAIGNS, FEEDS
from spendtrail.sources.warehouse import Warehouse
from spendtrail.threads import run_concurrently
from tests.compare import assert_rows_equal, to_tuples
from tests.feeds import (
    MALFORMED_FILES,
    DEFAULT_LOAD_DATE,
    campaign,
    day,
    raw_table,
    write_feeds,
)
from tests.plain_csv import load

JOBS_USING_CURRENT_CAMPAIGNS = (
    "budget_pacing top_campaigns_weekly budget_reallocation shapley_attribution conversion_paths markov_attribution "
    "segment_ctr_cube frequency_response daypart_performance channel_audience_overlap approx_rolling_reach "
    "lagged_spend_correlation marketing_mix_model click_probability_model attribution_lift_check"
).split()
JOB_BY_TABLE = {
    **{feed.silver_table: f"clean_{feed.name}" for feed in FEEDS},
    "daily_channel_metrics_gold": "campaign_daily_metrics",
    "channel_daily_gold": "channel_daily_metrics",
    "vw_campaign_performance": "campaign_performance",
    "vw_ltv_by_cohort": "cohort_ltv",
}


@pytest.fixture(scope="module")
def delivery(sample_feeds, tmp_path_factory):
    """Write the sample CSV files along with synthetic malformed files."""
    samples = to_tuples(
        pq.read_table(f"{sample_feeds}/csv_files.parquet", columns=["feed", "body"])
    )
    return write_feeds(
        tmp_path_factory.mktemp("delivery"), csv_files=samples + MALFORMED_FILES
    )


@pytest.fixture(scope="module")
def delivered_as_raw(delivery, tmp_path_factory):
    """Write the parseable records from the delivery as raw tables."""
    rows_by_feed = {
        feed.name: [(*row, DEFAULT_LOAD_DATE) for row in load(delivery, feed)[0]]
        for feed in FEEDS
    }
    return write_feeds(tmp_path_factory.mktemp("delivered"), **rows_by_feed)


def get_stage_outcomes(warehouse):
    run_log_df = nightly.run_log(warehouse).read().orderBy("finished_at")
    return [f"{entry.stage} {entry.outcome}" for entry in run_log_df.collect()]


def test_run_without_files_publishes_empty_views(spark, empty_feeds):
    assert nightly.csv_to_dashboard_run(spark, empty_feeds, resume=True).isEmpty()


@pytest.fixture(scope="module")
def revised(spark, awkward_feeds, tmp_path_factory):
    """Return raw and warehouse paths where the busiest campaign's latest version has a lower budget and new channel."""
    source = shutil.copytree(
        awkward_feeds, tmp_path_factory.mktemp("revised") / "feeds"
    )
    versions = [("social", 900.0, day("2026-02-02")), ("email", 1.0, day("2026-02-03"))]
    updates = raw_table(
        CAMPAIGNS,
        [campaign(7_000_000_000, *attrs, loaded=loaded) for *attrs, loaded in versions],
    )
    campaigns_path = source / "ad_campaigns.parquet"
    pq.write_table(
        pa.concat_tables([pq.read_table(campaigns_path), updates]), campaigns_path
    )
    warehouse = Warehouse(spark)
    layers.refresh_silver_gold(spark, str(source), warehouse.namespace)
    return str(source), warehouse.location


@pytest.mark.parametrize("name", JOBS_USING_CURRENT_CAMPAIGNS)
def test_stored_and_raw_results_match_for_updated_campaigns(spark, revised, name):
    raw_df, stored_df = run_concurrently(
        spark, lambda source: checkpoint(get_all_jobs()[name](spark, source)), revised
    )
    assert_rows_equal(stored_df, to_tuples(raw_df), tolerance=1e-7)


def test_reopened_views_reflect_external_refresh(spark):
    writer = Warehouse(spark)
    reader = Warehouse(spark, f"{writer.namespace}_reader", writer.location)
    for num_rows, query in (
        (2, "SELECT id FROM {numbers}"),
        (3, "SELECT id, -id AS negated FROM {numbers}"),
    ):
        writer.overwrite_table("numbers", spark.range(num_rows))
        published_df = writer.publish_view("listed", query, numbers="numbers")
        assert_rows_equal(reader.reopen_views()["listed"], to_tuples(published_df))


def test_namespace_location_supports_special_characters(spark, tmp_path):
    folder = tmp_path / "it's 100% ours"
    warehouse = Warehouse(spark, "oddly_placed", str(folder))
    assert warehouse.overwrite_table("numbers", spark.range(3)).count() == 3
    assert list((folder / "numbers").glob("*.parquet"))


def test_namespace_validation_rejects_sql_injection(spark):
    with pytest.raises(ValueError, match="not a valid name"):
        Warehouse(spark, "a`; DROP SCHEMA b")
