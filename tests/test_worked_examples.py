"""Small test cases with hand-calculated expected results."""

import math

import pytest

from spendtrail.operators.features import feature_drift
from spendtrail.plans import audience, lift, loads
from spendtrail.sources.literal import create_literal_df
from tests.compare import assert_rows_equal
from tests.feeds import make_assignment, campaign, day, make_event, order, write_feeds


def test_feature_drift_detects_shift_from_one_click_to_two(spark):
    weeks = {"2026-01-12": 1, "2026-01-19": 1, "2026-01-26": 2}
    rows = [
        (user, day(date), 0, 3, clicks + (user % 10 == 0))
        for date, clicks in weeks.items()
        for user in range(200)
    ]
    features_df = create_literal_df(
        spark,
        rows,
        "user_id long, date date, converted int, impressions long, clicks long",
    )
    drift_rows = feature_drift(features_df, day("2026-01-18")).collect()
    stability_indices = {
        (str(row.week_start), row.feature): row.stability_index for row in drift_rows
    }
    assert stability_indices.pop(("2026-01-26", "clicks")) > 0.25
    assert len(stability_indices) == 8 and max(stability_indices.values()) < 0.1


def test_campaign_history_has_one_version_per_change(spark, tmp_path):
    budgets = [("01", 100.0), ("02", 100.0), ("05", 50.0), ("05", 70.0), ("09", 100.0)]
    campaign_rows = [
        campaign(1, budget=budget, loaded=day(f"2026-01-{date}"))
        for date, budget in budgets
    ]
    history_df = loads.campaign_history(
        spark, write_feeds(tmp_path, campaigns=campaign_rows)
    )
    assert_rows_equal(
        history_df.select("version", "budget_usd", "valid_from", "valid_until"),
        [
            (1, 100, day("2026-01-01"), day("2026-01-05")),
            (2, 70, day("2026-01-05"), day("2026-01-09")),
            (3, 100, day("2026-01-09"), None),
        ],
    )


@pytest.fixture(scope="module")
def lift_test(tmp_path_factory):
    """Campaign 1 has users 1-3 in treatment, 4-5 in holdout and 6 in both arms. Campaign 2 has only a holdout arm."""
    arms = {
        1: "treatment",
        2: "treatment",
        3: "treatment",
        4: "holdout",
        5: "holdout",
        6: "holdout",
    }
    return write_feeds(
        tmp_path_factory.mktemp("lift"),
        campaigns=[campaign(1, "email")],
        holdouts=[
            *(
                make_assignment(user, 1, arm, "2026-01-01")
                for user, arm in arms.items()
            ),
            make_assignment(1, 1, "treatment", "2026-01-10"),
            make_assignment(6, 1, "treatment", "2026-01-02"),
            make_assignment(4, 2, "holdout", "2026-01-01"),
        ],
        impressions=[make_event(2, 1, "2026-01-04T10:00:00")],
        clicks=[
            make_event(1, 1, "2026-01-07T10:00:00"),
            make_event(1, 9, "2026-01-14T10:00:00"),
        ],
        orders=[
            *(2 * [order(1, "2026-01-14", 30.0)]),
            order(1, "2026-01-15", 500.0),
            order(2, "2026-01-05", 15.0),
            order(4, "2026-01-01", 10.0),
            order(5, "2025-12-31", 500.0),
            order(6, "2026-01-03", 500.0),
        ],
    )


def test_incrementality_scales_holdout_to_treatment_group_size(spark, lift_test):
    assert_rows_equal(
        lift.holdout_incrementality(spark, lift_test),
        [
            (1, 3, 2, 3, 1, 75, 10, 1.5, 60, 3 * math.sqrt(1 / 3 + 0.5 / 2)),
            (2, 0, 1, 0, 1, 0, 10, None, None, None),
        ],
    )


def test_attribution_rules_are_compared_to_same_lift(spark, lift_test):
    revenue_by_rule = {
        "same_day": 0,
        "last_click": 0,
        "view_through": 15,
        "first_touch": 60,
        "linear": 30,
        "time_decay": 20,
    }
    assert_rows_equal(
        lift.attribution_lift_check(spark, lift_test),
        [
            ("email", rule, 1, 3, 60, amount, 60 / amount if amount else None)
            for rule, amount in revenue_by_rule.items()
        ],
    )


def test_daypart_performance_counts_clicks_with_same_day_orders(spark, tmp_path):
    user_minutes = [(1, 0), (1, 59), (2, 30), (None, 30)]
    monday_events = [
        make_event(user, 1, f"2026-01-05T09:{minute:02}:00")
        for user, minute in user_minutes
    ]
    source = write_feeds(
        tmp_path,
        campaigns=[campaign(1, "email")],
        impressions=[
            *monday_events,
            make_event(1, 1, "2026-01-12T09:15:00"),
            make_event(1, 1, "unreadable"),
        ],
        clicks=[*monday_events[:3], make_event(1, 7, "2026-01-04T23:59:59")],
        orders=[*(2 * [order(1, "2026-01-05", 9.0)]), order(2, "2026-01-06", 9.0)],
    )
    assert_rows_equal(
        audience.daypart_performance(spark, source),
        [
            ("email", 2, "Mon", 9, 5, 3, 2, 3 / 5, 2 / 3),
            (None, 1, "Sun", 23, 0, 1, 0, 0, 0),
        ],
    )
