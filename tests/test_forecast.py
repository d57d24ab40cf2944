"""Test forecast accuracy on noise-free series, stability on erratic series, and prediction interval coverage."""

import datetime as dt
import shutil
from collections import defaultdict

import numpy as np
import pytest

from spendtrail.models.forecast import forecast
from spendtrail.plans import forecasts
from spendtrail.plans.inputs import RUN_DATE
from spendtrail.sources.literal import create_literal_df
from tests.compare import assert_rows_equal, get_reference_rows, to_tuples
from tests.feeds import campaign, day, make_event, order, spend, write_feeds

START = day("2025-11-03")
OFFSETS = np.array([0, 10, 20, 10, 0, -150, -120])
FORECAST_JOBS = [
    forecasts.revenue_forecast,
    forecasts.channel_revenue_forecast,
    forecasts.forecast_backtest,
    forecasts.campaign_revenue_forecast,
]


def run_forecasts(spark, histories, horizon, **options):
    """Forecast each daily series in `histories`. Return results indexed by series, forecast step and output column."""
    rows = [
        (key, START + dt.timedelta(day_index), None if value is None else float(value))
        for key, history in enumerate(histories)
        for day_index, value in enumerate(history)
    ]
    series_df = create_literal_df(spark, rows[::-1], "key int, date date, value double")
    forecast_df = forecast(
        series_df, "date", "value", START + dt.timedelta(horizon), by=["key"], **options
    )
    forecasts_by_key = defaultdict(list)
    for row in sorted(forecast_df.collect()):
        forecasts_by_key[row.key].append(row[2:])
    return [
        np.array(forecasts_by_key[key], dtype=float) for key in range(len(histories))
    ]


def pattern(days, slope, level=1_000):
    return level + slope * np.arange(days) + OFFSETS[np.arange(days) % 7]


@pytest.mark.parametrize("slope", [0, 3.5, -30, 400])
def test_extrapolates_linear_trend_with_weekly_seasonality_exactly(spark, slope):
    with_gaps = [
        None if day_index in (3, 11, 12) else value
        for day_index, value in enumerate(pattern(30, slope))
    ]
    for result in run_forecasts(spark, [pattern(30, slope), with_gaps], horizon=43):
        assert result == pytest.approx(
            np.tile(pattern(44, slope)[30:, None], 3), abs=0.01
        )


def test_low_noise_forecast_is_close_to_least_squares(spark):
    history = pattern(28, 8) + np.random.default_rng(1).normal(0, 2, 28)
    design = np.column_stack([np.arange(42), np.eye(7)[np.arange(42) % 7]])
    expected = design[28:] @ np.linalg.lstsq(design[:28], history, rcond=None)[0]
    assert run_forecasts(spark, [history], horizon=41)[0][:, 0] == pytest.approx(
        expected, abs=0.1
    )


@pytest.mark.parametrize(("days", "width"), [(6, 0.9), (30, 0.9), (91, 0.9), (91, 0.5)])
def test_prediction_intervals_achieve_nominal_coverage(spark, days, width):
    actuals = pattern(days + 14, 2) + np.random.default_rng(2).normal(
        0, 80, (300, days + 14)
    )
    results = np.array(
        run_forecasts(spark, actuals[:, :days], horizon=days + 13, interval_width=width)
    )
    covered = (results[:, :, 1] <= actuals[:, days:]) & (
        actuals[:, days:] <= results[:, :, 2]
    )
    assert covered.mean() == pytest.approx(width, abs=0.05)


@pytest.mark.parametrize("days", [28, 56])
@pytest.mark.parametrize(("start", "slope"), [(100, 20), (2_000, -20)])
@pytest.mark.parametrize("noise", [1, 10])
def test_accuracy_and_coverage_on_steep_low_noise_trends(
    spark, days, start, slope, noise
):
    trend = start + slope * np.arange(days + 14)
    actuals = trend + np.random.default_rng(3).normal(0, noise, (300, days + 14))
    predicted, lower, upper = np.array(
        run_forecasts(spark, actuals[:, :days], horizon=days + 13)
    ).transpose(2, 0, 1)
    assert np.abs(predicted - trend[days:]).mean() < noise
    assert (
        (lower <= actuals[:, days:]) & (actuals[:, days:] <= upper)
    ).mean() == pytest.approx(0.9, abs=0.03)


def test_growth_and_decay_forecasts_stay_between_half_and_twice_recent_mean(spark):
    histories = [1_000 * rate ** np.arange(56) for rate in np.arange(0.8, 1.2, 0.0025)]
    for history, result in zip(histories, run_forecasts(spark, histories, horizon=69)):
        assert 0.5 <= result[:, 0].mean() / history[-28:].mean() <= 2


def test_forecasts_of_erratic_series_stay_near_recent_mean(spark):
    baseline = pattern(60, 0).astype(float)
    outlier_histories = [
        np.where(np.arange(60) == day_index, 50_000, baseline)
        for day_index in (0, 32, 59)
    ]
    histories = [
        *outlier_histories,
        np.where(np.arange(60) < 30, 20 * baseline, baseline),
        baseline * 0.85 ** np.arange(60),
    ]
    for history, result in zip(histories, run_forecasts(spark, histories, horizon=73)):
        assert 0.5 <= result[:, 0].mean() / history[-28:].mean() <= 2


def test_short_histories_fall_back_to_mean_and_need_three_days_for_bounds(spark):
    all_null, one_day, two_days, three_days, past_horizon = run_forecasts(
        spark, [[None], [5], [5, 7], [5, 7, 9], range(9)], horizon=4
    )
    assert len(all_null) == len(past_horizon) == 0
    assert one_day[:, 0].tolist() == 4 * [5] and two_days[:, 0].tolist() == 3 * [6]
    assert np.isnan(one_day[:, 1:]).all() and np.isnan(two_days[:, 1:]).all()
    assert three_days[0] == pytest.approx(
        [7, 7 - 2.92 * 2 * (4 / 3) ** 0.5, 7 + 2.92 * 2 * (4 / 3) ** 0.5], abs=0.1
    )


def test_revenue_forecast_covers_full_horizon(spark, sample_feeds):
    rows = sorted(forecasts.revenue_forecast(spark, sample_feeds).collect())
    assert [row.date for row in rows] == [
        RUN_DATE + dt.timedelta(step) for step in range(1, 15)
    ]
    assert all(
        row.revenue_usd_lower < row.revenue_usd_forecast < row.revenue_usd_upper
        for row in rows
    )


def test_channel_forecasts_are_non_negative_and_ignore_clock_skew(spark, tmp_path):
    feeds = {
        "campaigns": [campaign(1)],
        "daily_spend": [spend(1, "2026-01-26", 1.0)],
        "orders": [order(7, "2026-01-28", 70.0)],
    }
    click = make_event(7, 1, "2026-01-28T10:00:00")
    epoch_event = make_event(7, 1, "1970-01-01T00:00:00")
    baseline_rows = to_tuples(
        forecasts.channel_revenue_forecast(
            spark, write_feeds(tmp_path / "a", clicks=[click], **feeds)
        )
    )
    assert [row[2:4] for row in baseline_rows] == 14 * [(10, 0)]
    clock_skew_source = write_feeds(
        tmp_path / "b", clicks=[click, epoch_event], impressions=[epoch_event], **feeds
    )
    assert_rows_equal(
        forecasts.channel_revenue_forecast(spark, clock_skew_source), baseline_rows
    )


@pytest.mark.parametrize(
    "job", [forecasts.revenue_forecast, forecasts.forecast_backtest]
)
def test_total_forecasts_read_neither_impressions_nor_spend(
    spark, awkward_feeds, tmp_path, job
):
    source = shutil.copytree(
        awkward_feeds,
        tmp_path / "feeds",
        ignore=shutil.ignore_patterns("ad_impr*", "ad_spend*"),
    )
    assert_rows_equal(job(spark, str(source)), to_tuples(job(spark, awkward_feeds)))


@pytest.mark.parametrize("job", FORECAST_JOBS)
def test_bounds_are_ordered_on_edge_case_feeds(spark, awkward_feeds, job):
    result = job(spark, awkward_feeds).toPandas()
    with_bounds = result.dropna(subset="revenue_usd_lower")
    assert len(with_bounds) and np.isfinite(result.revenue_usd_forecast).all()
    assert with_bounds.eval(
        "revenue_usd_lower <= revenue_usd_forecast <= revenue_usd_upper"
    ).all()


@pytest.mark.parametrize("feeds", ["sample_feeds", "large_feeds"])
def test_campaign_forecast_total_is_close_to_recent_revenue(spark, request, feeds):
    source = request.getfixturevalue(feeds)
    result = forecasts.campaign_revenue_forecast(spark, source).toPandas()
    assert set(result.groupby("campaign_id").date.nunique()) == {14}
    with_bounds = result[result.history_days >= 3]
    assert with_bounds.eval(
        "0 <= revenue_usd_lower <= revenue_usd_forecast <= revenue_usd_upper"
    ).all()
    mature_campaign_totals = (
        result[result.history_days >= 28]
        .groupby("campaign_id")
        .revenue_usd_forecast.sum()
    )
    recent_revenue = sum(
        row["revenue_usd"]
        for row in get_reference_rows(source, "attribute_same_day")
        if row["revenue_usd"]
        and row["campaign_id"] in mature_campaign_totals.index
        and 0 <= (RUN_DATE - row["date"]).days < 14
    )
    assert mature_campaign_totals.sum() == pytest.approx(recent_revenue, rel=0.25)


def test_forecasts_only_active_campaigns_using_history_since_first_spend_record(
    spark, tmp_path
):
    source = write_feeds(
        tmp_path,
        daily_spend=[
            spend(1, "2026-01-26", 1.0),
            spend(2, "2026-01-25", 1.0),
            spend(2, "2026-01-30", 0.0),
            spend(2, "2026-02-02", 1.0),
            spend(3, "2025-12-01", 0.0),
            spend(3, "2026-02-01", 1.0),
            spend(None, "2026-02-01", 1.0),
        ],
        clicks=[
            make_event(7, 1, f"2026-01-{day_of_month}T10:00:00")
            for day_of_month in (20, 28)
        ],
        orders=[order(7, f"2026-01-{day_of_month}", 70.0) for day_of_month in (20, 28)],
    )
    rows = forecasts.campaign_revenue_forecast(spark, source).collect()
    assert len(rows) == 28
    assert {
        (row.campaign_id, row.history_days, row.revenue_usd_forecast) for row in rows
    } == {(1, 7, 10), (3, 63, 0)}


@pytest.mark.parametrize("job", FORECAST_JOBS)
def test_empty_history_returns_no_rows(spark, empty_feeds, job):
    assert job(spark, empty_feeds).isEmpty()
