"""Property-based tests for cross-job invariants that must hold for any input feeds."""

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from spendtrail.functions.columns import all_not_null, sum_columns
from spendtrail.operators import attribution, kpis
from spendtrail.plans.inputs import open_tables
from tests.compare import assert_rows_equal, to_tuples
from tests.feeds import write_edge_case_feeds

property_test_settings = settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def totals(df, *columns):
    return tuple(df.agg(*sum_columns(*columns)).first())


def make_random_tables(spark, tmp_path_factory, seed):
    return open_tables(
        spark, write_edge_case_feeds(tmp_path_factory.mktemp("feeds"), seed)
    )


@property_test_settings
@given(seed=st.integers())
def test_output_totals_reconcile_with_inputs(spark, tmp_path_factory, seed):
    tables = make_random_tables(spark, tmp_path_factory, seed)
    spend_df = tables.spend
    impressions_df = tables.impressions
    clicks_df = tables.clicks
    orders_df = tables.orders
    campaign_daily_df = kpis.campaign_daily_metrics(
        spend_df, impressions_df, clicks_df, orders_df, tables.current_campaigns
    )
    reported_totals = totals(
        kpis.channel_daily_metrics(campaign_daily_df), *kpis.MEASURES
    )
    booked, unattributed, overcounted = totals(
        attribution.revenue_reconciliation(clicks_df, orders_df),
        "booked_usd",
        "unattributed_usd",
        "overcounted_usd",
    )
    expected_totals = (
        *totals(spend_df, "spend_usd"),
        impressions_df.count(),
        clicks_df.count(),
        booked - unattributed + overcounted,
    )
    assert reported_totals == pytest.approx(expected_totals)

    last_click_df = attribution.last_click_attribution(clicks_df, orders_df)
    assert totals(last_click_df, "order_count", "revenue_usd") == pytest.approx(
        (orders_df.count(), booked)
    )
    attribution_columns = ("first_touch_usd", "linear_usd", "time_decay_usd")
    attributed = totals(last_click_df.where(all_not_null("campaign_id")), "revenue_usd")
    assert totals(
        attribution.multi_touch_attribution(clicks_df, orders_df), *attribution_columns
    ) == pytest.approx(3 * attributed)


@property_test_settings
@given(seed=st.integers(), partitions=st.integers(1, 9))
def test_attributed_revenue_is_invariant_to_duplicate_clicks_and_repartitioning(
    spark, tmp_path_factory, seed, partitions
):
    tables = make_random_tables(spark, tmp_path_factory, seed)
    duplicated_clicks_df = tables.clicks.union(
        tables.clicks.where("device = 'mobile'")
    ).repartition(partitions)
    for attribute_revenue in (
        kpis.attribute_same_day,
        attribution.multi_touch_attribution,
    ):
        expected_df, actual_df = (
            attribute_revenue(clicks_df, tables.orders).drop("clicks")
            for clicks_df in (tables.clicks, duplicated_clicks_df)
        )
        assert_rows_equal(actual_df, to_tuples(expected_df))
