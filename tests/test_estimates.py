"""Test sketch-based estimates against exact counts."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from spendtrail.definitions import build_job_sql
from spendtrail.operators import combine, overlap
from spendtrail.operators.audience import campaign_reach
from spendtrail.plans import audience, customers
from spendtrail.plans.inputs import open_tables
from tests.compare import run_sql, to_tuples

ALL_FEEDS = ["large_feeds", "awkward_feeds", "empty_feeds"]


def exact_audiences(source):
    query = """SELECT campaign_id, list(user_id) FROM ad_impressions
               WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY ALL"""
    return dict(to_tuples(run_sql(source, query)))


@pytest.mark.parametrize("feeds", ALL_FEEDS)
def test_campaign_reach(spark, request, feeds):
    source = request.getfixturevalue(feeds)
    audiences = exact_audiences(source)
    rows = audience.approx_campaign_reach(spark, source).collect()
    assert {row.campaign_id: row.impressions for row in rows} == {
        key: len(user_ids) for key, user_ids in audiences.items()
    }
    for row in rows:
        assert row.reach == pytest.approx(
            len(set(audiences[row.campaign_id])), rel=0.04
        )
        assert row.frequency == row.impressions / row.reach


def test_reach_does_not_depend_on_partitioning(spark):
    def compute_reach(n_partitions):
        impressions_df = spark.range(0, 600_000, 1, n_partitions).selectExpr(
            "id div 3 AS user_id", "id % 2 AS campaign_id"
        )
        return sorted(campaign_reach(impressions_df).collect())

    assert compute_reach(1) == compute_reach(7) == compute_reach(100)
    assert compute_reach(7)[0].reach == pytest.approx(200_000, rel=0.04)


def exact_similarities(source, min_users):
    """Return the exact Jaccard similarity of every pair of overlapping campaigns with at least `min_users` users each."""
    query = f"""
        WITH members AS (
            SELECT *, count(*) OVER (PARTITION BY campaign_id) AS users
            FROM (SELECT DISTINCT campaign_id, user_id FROM ad_impressions WHERE user_id IS NOT NULL)
            QUALIFY users >= {min_users}
        )
        SELECT a.campaign_id, b.campaign_id, a.users, b.users, count(*) / (a.users + b.users - count(*))
        FROM members AS a JOIN members AS b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
        GROUP BY 1, 2, 3, 4"""
    return {row[:4]: row[4] for row in to_tuples(run_sql(source, query))}


@pytest.mark.parametrize("feeds", ALL_FEEDS)
def test_campaign_overlap_finds_every_similar_pair(spark, request, feeds):
    source = request.getfixturevalue(feeds)
    exact = exact_similarities(source, min_users=50)
    estimates = {
        row[:4]: row.jaccard
        for row in audience.approx_campaign_overlap(spark, source).collect()
    }
    assert {pair for pair, similarity in exact.items() if similarity >= 0.1} <= set(
        estimates
    )
    assert all(
        exact[pair] >= 0.05 and abs(estimate - exact[pair]) <= 0.03
        for pair, estimate in estimates.items()
    )


def test_overlap_is_exact_for_small_audiences_regardless_of_tiling(
    spark, monkeypatch, awkward_feeds
):
    monkeypatch.setattr(overlap, "_CAMPAIGNS_PER_TILE", 3)
    monkeypatch.setattr(combine, "BROADCAST_BYTES", 0)
    pairs_df = overlap.campaign_overlap(
        open_tables(spark, awkward_feeds).impressions, similarity=0.51, min_users=5
    )
    expected = {
        pair: value
        for pair, value in exact_similarities(awkward_feeds, min_users=5).items()
        if value >= 0.408
    }
    assert expected and {row[:4]: row.jaccard for row in pairs_df.collect()} == expected


def test_crawlers_in_every_campaign_generate_no_candidate_pairs(spark):
    user_id_expr = "if(id % 50 < 7, id % 50, id) AS user_id"
    impressions_df = spark.range(50 * 2_000).selectExpr(
        "id div 50 AS campaign_id", user_id_expr
    )
    sketches_df = overlap.build_audience_sketches(
        impressions_df, min_users=50, summary_size=2_048
    )
    assert overlap.find_prefix_matches(
        sketches_df, threshold=0.08, summary_size=2_048
    ).isEmpty()


def test_estimates_overlap_of_audiences_much_larger_than_sketch_size(spark):
    user_id_ranges = {
        1: (0, 110_000),
        2: (90_000, 200_000),
        3: (0, 12_000),
        4: (0, 110_000),
        5: (197_000, 300_000),
    }
    audience_dfs = (
        spark.range(*bounds).select(lit(key), "id")
        for key, bounds in user_id_ranges.items()
    )
    impressions_df = combine.union_by_name(
        *(df.toDF("campaign_id", "user_id") for df in audience_dfs)
    )
    estimates = {
        row[:2]: row.jaccard
        for row in overlap.campaign_overlap(impressions_df).collect()
    }
    assert estimates == pytest.approx(
        {(1, 2): 0.1, (2, 4): 0.1, (1, 3): 12 / 110, (3, 4): 12 / 110, (1, 4): 1},
        abs=0.02,
    )


@pytest.mark.parametrize("feeds", ALL_FEEDS)
def test_order_value_quantiles(spark, request, feeds):
    source = request.getfixturevalue(feeds)
    query = f"""SELECT first_touch_channel, device, revenue_usd
                FROM shop_orders LEFT JOIN ({build_job_sql("upsert_customers")}) USING (user_id)
                WHERE revenue_usd >= 0 AND NOT isnan(revenue_usd)"""
    groups = defaultdict(list)
    for channel, device, amount in to_tuples(run_sql(source, query)):
        groups[channel, device].append(amount)
    rows = customers.approx_order_value_quantiles(spark, source).collect()
    assert {row[:2]: row.order_count for row in rows} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for row in rows:
        amounts = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts) / len(amounts)
                <= quantile + 0.001
            )
            assert (
                sum(amount <= estimate for amount in amounts) / len(amounts)
                >= quantile - 0.001
            )
