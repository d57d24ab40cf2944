"""Test budget reallocation and the marketing mix model against NumPy reference implementations."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from spendtrail.plans import campaigns, forecasts
from spendtrail.sources.feeds import CHANNELS
from tests.compare import assert_rows_equal, get_reference_rows
from tests.feeds import campaign, make_event, order, spend, write_feeds


@pytest.fixture(scope="module")
def lopsided_feeds(tmp_path_factory):
    """Write feeds whose channels have one campaign, identical campaigns, all budgets at a bound, or highly skewed ROAS."""
    campaign_specs = [
        ("alone", 10.0, 3.0),
        *(2 * [("twins", 7.0, 9.0)]),
        ("on limits", 1.0, 1_000.0),
        ("on limits", 2.0, 0.01),
        *(
            (None, 0.01, revenue_usd)
            for revenue_usd in (9e6 + 0.37, 8e6 + 0.11, 7e6 + 0.93, 5e6 + 0.07)
        ),
        (None, 5e4, 0.02),
        (None, 4e4, 0.03),
        (None, 300.0, 450.0),
    ]
    return write_feeds(
        tmp_path_factory.mktemp("lopsided"),
        campaigns=[
            campaign(key, channel) for key, (channel, _, _) in enumerate(campaign_specs)
        ],
        daily_spend=[
            spend(key, None, spend_usd)
            for key, (_, spend_usd, _) in enumerate(campaign_specs)
        ],
        clicks=[
            make_event(key, key, "2026-01-01T10:00:00")
            for key in range(len(campaign_specs))
        ],
        orders=[
            order(key, "2026-01-01", revenue_usd)
            for key, (_, _, revenue_usd) in enumerate(campaign_specs)
        ],
    )


def totals(rows, key_fn, amount_column):
    sums = Counter()
    for row in rows:
        sums[key_fn(row)] += row[amount_column] or 0
    return sums


@pytest.mark.parametrize(
    "feeds", ["large_feeds", "awkward_feeds", "lopsided_feeds", "empty_feeds"]
)
def test_reallocation_matches_bisection(spark, request, configure, feeds):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source = request.getfixturevalue(feeds)
    campaign_spend = totals(
        get_reference_rows(source, "clean_daily_spend"),
        lambda row: row["campaign_id"],
        "spend_usd",
    )
    campaign_revenue = totals(
        get_reference_rows(source, "attribute_same_day"),
        lambda row: row["campaign_id"],
        "revenue_usd",
    )
    campaigns_by_channel = defaultdict(list)
    for row in get_reference_rows(source, "upsert_campaigns"):
        if (
            campaign_spend[row["campaign_id"]] > 0
            and campaign_revenue[row["campaign_id"]] > 0
        ):
            campaigns_by_channel[row["channel"]].append(row["campaign_id"])
    expected = []
    for channel, campaign_ids in campaigns_by_channel.items():
        s = np.array([campaign_spend[key] for key in campaign_ids])
        r = np.array([campaign_revenue[key] for key in campaign_ids])
        low, high = 1e-30, 1e30
        for _ in range(200):
            marginal_return = (low * high) ** 0.5
            x = np.clip((r / (2 * marginal_return)) ** 2 / s, s / 2, 2 * s)
            low, high = (
                (marginal_return, high) if x.sum() > s.sum() else (low, marginal_return)
            )
        expected += zip(
            campaign_ids, [channel] * len(campaign_ids), s, r, x, r * np.sqrt(x / s)
        )
    assert_rows_equal(campaigns.budget_reallocation(spark, source), expected)


@pytest.mark.parametrize("feeds", ["large_feeds", "awkward_feeds", "lopsided_feeds"])
def test_mix_model_matches_ridge_regression(spark, request, feeds):
    source = request.getfixturevalue(feeds)
    daily_channel_spend = totals(
        get_reference_rows(source, "_channel_day_spend"),
        lambda row: (row["date"], row["channel"]),
        "spend_usd",
    )
    daily_revenue = totals(
        get_reference_rows(source, "clean_orders"),
        lambda row: row["order_date"],
        "revenue_usd",
    )
    expected = []
    if spend_dates := sorted(date for date, _ in daily_channel_spend):
        days = [
            spend_dates[0] + dt.timedelta(offset)
            for offset in range((spend_dates[-1] - spend_dates[0]).days + 1)
        ]
        design, adstock = [], np.zeros(len(CHANNELS))
        for date in days:
            adstock = adstock / 2 + [
                daily_channel_spend[date, channel] for channel in CHANNELS
            ]
            design.append([1, date.weekday() >= 5, *adstock])
        target = [daily_revenue[date] for date in days] + 6 * [0]
        coefficients = np.linalg.lstsq(
            np.vstack([design, np.eye(7)[1:]]), target, rcond=None
        )[0]
        expected = zip(
            ["intercept", "weekend", *CHANNELS],
            coefficients,
            coefficients * np.sum(design, axis=0),
        )
    assert_rows_equal(forecasts.marketing_mix_model(spark, source), expected)
