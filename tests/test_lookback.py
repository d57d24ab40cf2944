"""Clicks join to orders by user, or by day for hot keys too large for one task. Both strategies return the same rows.

All clicks and orders in these tests are synthetic.
"""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from spendtrail.operators import attribution, combine, journeys
from spendtrail.operators.kpis import user_day_orders
from spendtrail.plans import attribution as jobs
from spendtrail.plans.inputs import open_tables
from spendtrail.scratch import checkpoint
from tests.compare import assert_matches_reference, assert_rows_equal, to_tuples

# HOT_KEY_SHARE values, keyed by how many users in awkward_feeds they classify as hot keys.
SKEW_THRESHOLDS = {"all": 0.0, "one": 0.1, "none": 1.0}


def activity(spark, user_id_expr="id"):
    """Generate 60,000 clicks over 100 days, each with an order two days later. ``user_id_expr`` maps row IDs to users."""
    base_df = spark.range(60_000).selectExpr(
        f"1000 + {user_id_expr} AS user_id",
        "id % 7 AS campaign_id",
        "date_add(DATE '2026-01-01', int(id % 100)) AS event_date",
    )
    clicks_df = base_df.selectExpr("*", "timestamp(event_date) AS event_ts")
    return clicks_df, base_df.selectExpr(
        "user_id", "date_add(event_date, 2) AS order_date", "1D AS revenue_usd"
    )


def channels(spark):
    return spark.range(7).selectExpr(
        "id AS campaign_id", "if(id % 2 = 0, 'search', 'email') AS channel"
    )


def get_executed_plan(df, capsys):
    """Execute ``df`` and return its final physical plan with expression IDs removed."""
    df.collect()
    df.explain()
    return re.sub(r"#\w+", "", capsys.readouterr().out.partition("Initial Plan")[0])


def extract_shuffle_keys(plan):
    return sorted(re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan))


@pytest.mark.parametrize("busy", SKEW_THRESHOLDS)
@pytest.mark.parametrize("job", [jobs.multi_touch_attribution, jobs.conversion_paths])
def test_nulls_duplicates_and_ties_match_reference_at_each_skew_threshold(
    spark, awkward_feeds, empty_feeds, monkeypatch, job, busy
):
    monkeypatch.setattr(combine, "HOT_KEY_SHARE", SKEW_THRESHOLDS[busy])
    monkeypatch.setattr(combine, "MIN_CROWD_ROWS", 0)
    for source in (awkward_feeds, empty_feeds):
        assert_matches_reference(job(spark, source), source, job.__name__)


@pytest.mark.parametrize(
    ("how", "days"),
    [("inner", -1), ("inner", 0), ("inner", 30), ("left", 7), ("semi", 7)],
)
def test_join_by_user_matches_join_by_day(spark, awkward_feeds, how, days):
    tables = open_tables(spark, awkward_feeds)
    join_args = (tables.clicks, user_day_orders(tables.orders), days, how)
    by_day_df = attribution.join_lookback(*join_args)
    assert_rows_equal(
        attribution.join_lookback(*join_args, by_user=True).select(by_day_df.columns),
        to_tuples(by_day_df),
    )


@pytest.mark.parametrize(
    ("share", "rows_per_task"), [(0.001, 1_000_000), (1.0, 15_000)]
)
def test_detects_hot_keys_by_share_or_size_above_minimum_row_count(
    spark, monkeypatch, share, rows_per_task
):
    monkeypatch.setattr(combine, "HOT_KEY_SHARE", share)
    monkeypatch.setattr(combine, "ROWS_PER_TASK", rows_per_task)
    clicks_df, _ = activity(
        spark, "CASE WHEN id < 20000 THEN 7 WHEN id < 21000 THEN 8 ELSE id END"
    )
    users_df = spark.createDataFrame(
        [(1007,), (1007,), (1008,), (-1,), (None,)], "user_id int"
    )
    [unskewed_df], [skewed_df] = combine.split_by_hot_keys(
        [users_df], "user_id", counted=clicks_df
    )
    assert_rows_equal(unskewed_df, [(1008,), (-1,), (None,)])
    assert_rows_equal(skewed_df, [(1007,), (1007,)])


def test_multi_touch_shuffles_unskewed_clicks_once_without_exploding_orders(
    spark, capsys
):
    plan = get_executed_plan(
        attribution.multi_touch_attribution(*activity(spark)), capsys
    )
    assert [keys for keys in extract_shuffle_keys(plan) if "user_id" in keys] == [
        "user_id",
        "user_id",
        "user_id, order_date",
    ]
    assert re.findall(r"(\w+Join) \[user_id", plan) == ["SortMergeJoin"]
    assert "Generate" not in plan


def test_multi_touch_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    )
    clicks_df, orders_df = activity(spark, "if(id % 3 = 0, 7, id)")
    credits_df = checkpoint(
        attribution.credits_by_rule(clicks_df.limit(0), clicks_df, orders_df)
    )
    partition_counts_df = (
        credits_df.where("user_id = 1007 AND linear_usd IS NOT NULL")
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert max(partition_sizes) / sum(partition_sizes) < 0.15


def test_conversion_paths_shuffle_unskewed_clicks_once_without_exploding_orders(
    spark, capsys
):
    plan = get_executed_plan(
        journeys.conversion_paths(*activity(spark), channels(spark)), capsys
    )
    assert extract_shuffle_keys(plan).count("user_id") == 2
    assert not [keys for keys in extract_shuffle_keys(plan) if "event_" in keys]
    assert re.findall(r"(\w+Join) \[user_id\]", plan) == ["SortMergeJoin"]
    assert "Generate" not in plan


def test_conversion_paths_partition_hot_key_by_day_without_changing_results(
    spark, monkeypatch, capsys
):
    input_dfs = (*activity(spark, "if(id % 3 = 0, 7, id)"), channels(spark))
    paths_df = journeys.conversion_paths(*input_dfs)
    assert "user_id, event_date" in extract_shuffle_keys(
        get_executed_plan(paths_df, capsys)
    )
    monkeypatch.setattr(combine, "HOT_KEY_SHARE", 1.0)
    assert_rows_equal(paths_df, to_tuples(journeys.conversion_paths(*input_dfs)))
