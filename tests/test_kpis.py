"""Check KPIs against hand-calculated values for a two-day shop dataset."""

import datetime as dt

import pytest

from spendtrail.operators import trends, views
from spendtrail.plans import layers, propensity, reports
from spendtrail.plans.inputs import open_tables
from tests.compare import assert_rows_equal, to_tuples
from tests.feeds import (
    campaign,
    make_customer,
    day,
    make_event,
    order,
    spend,
    write_feeds,
)

SUNDAY, MONDAY = "2024-01-07", "2024-01-08"
SUN, MON = day(SUNDAY), day(MONDAY)
NOON = f"{SUNDAY}T12:00:00"


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("shop"),
        campaigns=[campaign(1), campaign(2), campaign(3, "email")],
        daily_spend=[
            spend(1, SUNDAY, 60.0),
            spend(1, SUNDAY, 40.0),
            spend(2, SUNDAY, 50.0),
            spend(3, SUNDAY, 20.0),
            spend(3, SUNDAY, -5.0),
            spend(1, MONDAY, 0.0),
            spend(2, MONDAY, None),
        ],
        impressions=3 * [make_event(10, 1, NOON)]
        + [make_event(11, 1, NOON), make_event(10, 2, NOON)]
        + 2 * [make_event(12, 3, NOON)],
        clicks=2 * [make_event(10, 1, NOON)]
        + [make_event(10, 2, NOON), make_event(13, 9, f"{MONDAY} 00:00:00")],
        orders=[
            order(10, SUNDAY, 30.0),
            order(10, SUNDAY, 70.0),
            order(11, SUNDAY, 25.0),
            order(13, MONDAY, -1.0),
        ],
        customers=[
            make_customer(10, "2024-01-01"),
            make_customer(11, SUNDAY),
            make_customer(12, SUNDAY),
            make_customer(13, MONDAY, "email"),
        ],
    )


def test_campaign_daily_metrics(spark, shop):
    repeat_buyer_row = (SUN, 1, "search", 100, 4, 2, 0.5, 100, 0.5, 1)
    double_counted_revenue_row = (SUN, 2, "search", 50, 1, 1, 1, 100, 1, 2)
    no_clicks_row = (SUN, 3, "email", 20, 2, 0, None, None, 0, 0)
    zero_spend_row = (MON, 1, "search", 0, 0, 0, 0, None, 0, 0)
    unknown_campaign_row = (MON, 9, None, 0, 0, 1, 0, None, 0, 0)
    assert_rows_equal(
        layers.campaign_daily_metrics(spark, shop),
        [
            repeat_buyer_row,
            double_counted_revenue_row,
            no_clicks_row,
            zero_spend_row,
            unknown_campaign_row,
        ],
    )


def test_channel_daily_metrics(spark, shop):
    channel_daily_df = layers.channel_daily_metrics(spark, shop)
    assert_rows_equal(
        channel_daily_df,
        [
            (SUN, "search", 150, 5, 3, 0.6, 200, 2 / 3, 4 / 3),
            (SUN, "email", 20, 2, 0, 0, None, 0, None),
            (MON, "search", 0, 0, 0, 0, None, 0, 0),
            (MON, None, 0, 0, 1, 0, None, 1, 0),
        ],
    )
    assert_rows_equal(
        views.channel_kpis(channel_daily_df).select(
            "date", "channel", "cpc_estimate", "cost_to_revenue_ratio"
        ),
        [
            (SUN, "search", 50, 0.75),
            (SUN, "email", None, None),
            (MON, "search", None, None),
            (MON, None, 0, None),
        ],
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.completeness_profile, [(4, 4, 1, 4)]),
        (
            reports.channel_summary,
            [
                ("search", 2, 150, 200, 0.3, 2 / 3),
                ("email", 1, 20, None, 0, None),
                (None, 1, 0, None, 0, 0),
            ],
        ),
        (reports.daily_totals, [(SUN, 170, 7, 3, 3 / 7, 200), (MON, 0, 0, 1, 0, None)]),
        (
            reports.weekday_seasonality,
            [(1, "Sun", 200, 170, 3), (2, "Mon", None, 0, 1)],
        ),
        (reports.spend_revenue_correlation, [(None,)]),
        (reports.revenue_moving_average, [(SUN, 200, 200), (MON, None, 200)]),
        (propensity.conversion_labels, 6 * [(10, SUN, 1)] + [(13, MON, 0)]),
        (
            propensity.user_day_features,
            [(10, SUN, 4, 3), (11, SUN, 1, None), (12, SUN, 2, None)],
        ),
        (
            propensity.propensity_training_set,
            6 * [(10, SUN, 1, 4, 3)] + [(13, MON, 0, None, None)],
        ),
    ],
)
def test_report(spark, shop, report, expected):
    assert_rows_equal(report(spark, shop), expected)


def test_recent_channel_days_includes_window_start_date(spark, shop):
    assert reports.recent_channel_days(spark, shop, day("2024-01-14")).count() == 4
    assert reports.recent_channel_days(spark, shop, day("2024-01-15")).count() == 2


def test_cohorts_start_on_monday_and_sort_newest_first(spark, shop):
    expected = [
        (dt.datetime(2024, 1, 8), "email", 1, 0, None, 0),
        (dt.datetime(2024, 1, 1), "search", 3, 2, 125, 62.5),
    ]
    tables = open_tables(spark, shop)
    assert to_tuples(layers.cohort_ltv(spark, shop)) == expected
    assert to_tuples(views.cohort_ltv(tables.customers, tables.orders)) == expected


def test_null_join_keys_do_not_match_and_duplicate_campaigns_fan_out(spark, tmp_path):
    source = write_feeds(
        tmp_path,
        campaigns=[campaign(1), campaign(1, "email")],
        daily_spend=[spend(None, SUNDAY, 5.0), spend(1, SUNDAY, 7.0)],
        impressions=[make_event(10, None, NOON)],
        clicks=[make_event(10, None, NOON)],
        orders=[order(10, SUNDAY, 9.0)],
    )
    tables = open_tables(spark, source)
    assert_rows_equal(
        tables.campaign_daily,
        [
            (SUN, None, None, 5, 0, 0, 0, None, 0, 0),
            (SUN, None, None, 0, 1, 0, None, None, 0, 0),
            (SUN, None, None, 0, 0, 1, 0, None, None, 0),
            (SUN, 1, "search", 7, 0, 0, 0, None, 0, 0),
            (SUN, 1, "email", 7, 0, 0, 0, None, 0, 0),
        ],
    )
    assert (
        views.campaign_performance(tables.campaign_daily, tables.campaigns).count() == 4
    )


@pytest.mark.parametrize(
    ("report", "column", "descending", "nulls_first"),
    [
        (reports.channel_daily_report, "report_row", False, True),
        (reports.channel_summary, "revenue_usd", True, False),
        (reports.recent_channel_totals, "revenue_usd", True, False),
        (reports.revenue_moving_average, "date", False, True),
        (reports.weekday_seasonality, "dow", False, True),
        (layers.cohort_ltv, "signup_week", True, False),
    ],
)
def test_reports_are_sorted(
    spark, awkward_feeds, report, column, descending, nulls_first
):
    values = [row[column] for row in report(spark, awkward_feeds).collect()]
    non_nulls = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    nulls = [None] * (len(values) - len(non_nulls))
    assert values == (nulls + non_nulls if nulls_first else non_nulls + nulls)


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        ([(1.0, 2.0), (2.0, 4.0), (3.0, None)], 1.0),
        ([(1e-9, 4e-9), (2e-9, 2e-9)], -1.0),
        ([(5.0, 1.0), (5.0, 2.0), (6.0, None)], None),
        ([(0.1 + 0.2, 1.0), (0.3, 2.0)], None),
    ],
)
def test_correlation_is_null_unless_both_series_vary(spark, days, expected):
    daily_df = spark.createDataFrame(days, "spend_usd double, revenue_usd double")
    assert_rows_equal(trends.spend_revenue_correlation(daily_df), [(expected,)])
