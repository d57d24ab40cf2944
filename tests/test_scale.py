"""Scalability tests for skew handling, JVM-only execution, column pruning and predicate pushdown."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from spendtrail import scratch
from spendtrail.operators import combine
from spendtrail.operators.running import add_running_totals
from spendtrail.plans import (
    attribution,
    audience,
    campaigns,
    customers,
    forecasts,
    propensity,
    reports,
)
from spendtrail.plans.inputs import open_tables
from spendtrail.sources.warehouse import SHARED_MOUNTS_SETTING, Warehouse
from tests.compare import assert_rows_equal, to_tuples


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_share(df):
    sizes = [
        row[1]
        for row in scratch.checkpoint(df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "40"})
    monkeypatch.setattr(combine, "BROADCAST_BYTES", 0)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    )


def test_non_broadcast_dimension_join_distributes_hot_keys(
    spark, as_if_large, skewed, capsys
):
    dimension_df = spark.range(4_000).selectExpr("id AS key", "string(id) AS name")
    joined_df = combine.join_dimension(skewed, dimension_df, "key")
    assert "Broadcast" not in get_query_plan(joined_df, capsys)
    assert max_partition_share(joined_df) < 0.1
    assert_rows_equal(
        joined_df,
        to_tuples(skewed.join(dimension_df, "key", "left").select("id", "key", "name")),
    )


def test_broadcast_threshold_uses_bytes_not_row_count(
    spark, configure, monkeypatch, skewed, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(combine, "BROADCAST_BYTES", 10_000)
    for length, is_broadcast in ((10, True), (20_000, False)):
        dimension_df = spark.range(1).selectExpr(
            "id AS key", f"struct(repeat('x', {length})) AS details"
        )
        assert (
            "Broadcast"
            in get_query_plan(
                combine.join_dimension(skewed, dimension_df, "key"), capsys
            )
        ) == is_broadcast


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_kept"),
    [(0, 30_000), (48_000, 21_000), (64 << 20, 20_700)],
)
def test_bitmap_prefilter_has_no_false_negatives(
    spark, monkeypatch, skewed, broadcast_bytes, most_kept
):
    monkeypatch.setattr(combine, "BROADCAST_BYTES", broadcast_bytes)
    keys_df = spark.range(1_000_000).selectExpr("nullif(id % 300, 0) AS key")
    filtered_df = combine.prefilter_by_keys(skewed, keys_df)
    match_condition = "key IS NULL OR key BETWEEN 1 AND 299"
    assert_rows_equal(
        filtered_df.where(match_condition), to_tuples(skewed.where(match_condition))
    )
    assert filtered_df.count() <= most_kept


@pytest.mark.parametrize(
    "job", [reports.recent_channel_days, reports.recent_channel_totals]
)
def test_last_week_filter_is_pushed_down_to_scans(
    spark, configure, sample_feeds, capsys, job
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(job(spark, sample_feeds), capsys)
    pushed_filter_cols = re.findall(
        r"PushedFilters: .*GreaterThanOrEqual\((\w+),2026-01-25\)", plan
    )
    assert sorted(pushed_filter_cols) == ["date", "event_ts", "event_ts", "order_date"]


def test_find_hot_keys_returns_exact_counts(skewed):
    assert_rows_equal(
        combine.find_hot_keys(skewed, "key", 1 / 3),
        [(7, 10_002, 30_000), (None, 10_000, 30_000)],
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark, as_if_large):
    counts = [
        (1, 1),
        (2, combine.ROWS_PER_CHUNK),
        (3, combine.ROWS_PER_CHUNK + 1),
        (4, 4_000_000),
    ]
    repeated_df = combine.repeat_rows(
        spark.createDataFrame(counts, "key int, copies bigint"), "copies"
    )
    assert_rows_equal(repeated_df.groupBy("key").count(), counts)
    assert max_partition_share(repeated_df) < 0.15


def test_running_totals_match_window_sum(as_if_large, skewed):
    window = Window.partitionBy("key").orderBy(desc("id"))
    expected_df = skewed.withColumn("total", F.sum("id").over(window))
    totals_df = add_running_totals(
        skewed, [desc("id")], {"total": col("id")}, by=["key"]
    )
    assert_rows_equal(totals_df, to_tuples(expected_df))
    assert max_partition_share(totals_df) < 0.15


def test_campaign_daily_prunes_columns_and_pushes_down_filters(
    spark, sample_feeds, capsys
):
    plan = get_query_plan(open_tables(spark, sample_feeds).campaign_daily, capsys)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "campaign_id:bigint,channel:string",
        "campaign_id:bigint,date:string,spend_usd:double",
        "campaign_id:bigint,event_ts:string",
        "user_id:bigint,campaign_id:bigint,event_ts:string",
        "user_id:bigint,order_date:string,revenue_usd:double",
    ]
    assert (
        "GreaterThanOrEqual(spend_usd,0.0)" in plan
        and "GreaterThanOrEqual(revenue_usd,0.0)" in plan
    )


def test_combining_spend_impressions_and_clicks_adds_no_shuffle(
    spark, sample_feeds, capsys
):
    plan = get_query_plan(campaigns.campaign_activity(spark, sample_feeds), capsys)
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 3


@pytest.mark.parametrize(
    "job", [reports.channel_weekly_share, audience.daypart_performance]
)
def test_filters_do_not_reparse_event_timestamps(spark, sample_feeds, capsys, job):
    assert not re.search(
        r"Condition : .*try_cast\(event_ts",
        get_query_plan(job(spark, sample_feeds), capsys),
    )


@pytest.mark.parametrize(
    "job",
    [
        attribution.last_click_attribution,
        attribution.multi_touch_attribution,
        attribution.conversion_paths,
        audience.match_clicks_to_impressions,
        audience.campaign_funnel,
        audience.channel_audience_overlap,
        audience.approx_campaign_overlap,
        customers.cohort_revenue_curve,
        forecasts.campaign_revenue_forecast,
        propensity.propensity_training_set,
        reports.lagged_spend_correlation,
    ],
)
def test_plans_have_no_python_udfs_or_nested_loop_joins(
    spark, awkward_feeds, capsys, job
):
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop",
        get_query_plan(job(spark, awkward_feeds), capsys),
    )


@pytest.mark.parametrize(
    "job",
    [
        audience.campaign_funnel,
        attribution.multi_touch_attribution,
        attribution.conversion_paths,
    ],
)
def test_order_lookback_uses_sort_merge_join_regardless_of_size_estimate(
    spark, sample_feeds, capsys, job
):
    plan = get_query_plan(job(spark, sample_feeds), capsys)
    assert re.findall(
        r"(\w+Join).*\nLeft keys \[2\]: \[user_id#\w+, event_date#", plan
    ) == ["SortMergeJoin"]


def test_weekly_top_ten_applies_partial_limit_before_shuffle(
    spark, awkward_feeds, capsys
):
    assert "row_number(), 10, Partial" in get_query_plan(
        campaigns.top_campaigns_weekly(spark, awkward_feeds), capsys
    )


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.get_shared_folder(spark)


def test_cluster_requires_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.get_shared_folder(spark)


def test_cluster_rejects_namespace_on_local_disk(spark, configure, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="one machine's disk"):
        Warehouse(spark, "on_one_disk")
    assert not spark.catalog.databaseExists("on_one_disk")
    assert Warehouse(spark).location.startswith(scratch.get_shared_folder(spark))
    configure({SHARED_MOUNTS_SETTING: "true"})
    assert Warehouse(spark, "on_one_disk").location.endswith("on_one_disk.db")
