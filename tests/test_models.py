"""Check the conversion, click-through rate and segmentation models for holdout accuracy and data leakage."""

import shutil
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spendtrail.models.propensity import MODEL_NAME, assign_holdout, lift_table
from spendtrail.models.search import CANDIDATES, Candidate, search_classifier
from spendtrail.models.segments import customer_segments
from spendtrail.plans import customers, lift, propensity
from spendtrail.sources.literal import create_literal_df
from spendtrail.sources.model_store import ModelStore
from spendtrail.sources.warehouse import Warehouse
from tests.compare import (
    area_under_roc,
    assert_rows_equal,
    get_reference_rows,
    run_sql,
    to_tuples,
)
from tests.feeds import day, make_event, order, write_feeds


def copy_feeds_with_cutoff(source, cutoff_date, output_dir, **date_columns):
    """Copy the feeds, filtering the tables in ``date_columns`` to rows dated on or before ``cutoff_date``."""
    for path in [
        *Path(source).glob("ad_*.parquet"),
        *Path(source).glob("shop_*.parquet"),
    ]:
        if column := date_columns.get(path.stem):
            pq.write_table(
                pq.read_table(path).filter(pc.field(column) < f"{cutoff_date}~"),
                output_dir / path.name,
            )
        else:
            shutil.copyfile(path, output_dir / path.name)
    return str(output_dir)


def test_training_rejects_single_class_labels(spark, tmp_path):
    source = write_feeds(
        tmp_path,
        clicks=[make_event(user_id, 1, "2026-01-01T10:00:00") for user_id in range(20)],
    )
    with pytest.raises(ValueError, match="both classes"):
        propensity.train_propensity(spark, source)
    assert propensity.conversion_drivers(spark, source).isEmpty()


@pytest.mark.parametrize("buyer", [1, 2])
def test_scores_two_row_dataset_regardless_of_holdout_row(spark, tmp_path, buyer):
    events = [make_event(user_id, 1, "2026-01-01T10:00:00") for user_id in (1, 2)]
    source = write_feeds(
        tmp_path,
        impressions=events,
        clicks=events,
        orders=[order(buyer, "2026-01-01", 5.0)],
    )
    assert (
        propensity.score_propensity(spark, source)
        .where("score BETWEEN 0 AND 1")
        .count()
        == 2
    )


@pytest.mark.parametrize("rows", [3, 4, 5, 6, 9, 50])
def test_holdout_fraction_is_within_bounds_for_small_datasets(spark, rows):
    user_days_df = spark.range(rows).select(
        col("id").alias("user_id"), lit(day("2026-01-01")).alias("date")
    )
    assert 0.1 <= assign_holdout(user_days_df).where("held_out").count() / rows <= 0.4


@pytest.fixture
def hump(spark):
    """Return examples that are not linearly separable: only mid-range values of ``x`` convert."""
    columns = (
        "id % 20 AS x",
        "int(id % 20 BETWEEN 7 AND 12) AS converted",
        "id < 900 AS held_out",
    )
    return spark.range(4_000).selectExpr(*columns)


def test_search_selects_best_model(spark, hump, tmp_path):
    invalid_candidate = Candidate(LogisticRegression, {"regParam": -1.0})
    search = search_classifier(hump, ["x"], candidates=[*CANDIDATES, invalid_candidate])
    assert (
        search.best.model_kind != "LogisticRegression" and search.best.held_out_auc == 1
    )
    assert search.trials[-1].status.startswith("failed")

    store = ModelStore(spark, str(tmp_path))
    assert store.latest(MODEL_NAME) is None
    store.save(MODEL_NAME, search.model, search.leaderboard(spark))
    (tmp_path / MODEL_NAME / "2" / "model").mkdir(parents=True)
    assert store.latest(MODEL_NAME).version == 1
    saved_model = store.save(MODEL_NAME, search.model, search.leaderboard(spark))
    assert saved_model.version == store.latest(MODEL_NAME).version == 3


def test_search_timeout_cancels_slow_trials_after_one_finishes(spark, hump):
    slow_candidates = 3 * [Candidate(GBTClassifier, {"maxIter": 100_000})]
    start_time = time.monotonic()
    search = search_classifier(
        hump,
        ["x"],
        timeout_minutes=0,
        candidates=[CANDIDATES[0], *slow_candidates],
        parallelism=2,
    )
    assert [trial.status for trial in search.trials] == [
        "finished",
        *(3 * ["out_of_time"]),
    ]
    assert time.monotonic() - start_time < 60


def test_lift_table_assigns_exact_deciles_with_many_tied_scores(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(4)
    scores = rng.choice([0.1, 0.1, 0.7], 997).tolist()
    rows = [
        (user_id, day("2026-01-01"), int(rng.random() < 0.3), score)
        for user_id, score in enumerate(scores)
    ]
    sorted_rows = sorted(rows, key=lambda row: (-row[3], row[0]))
    ranked_pdf = pd.DataFrame(
        sorted_rows, columns=["user", "date", "converted", "score"]
    )
    expected = [
        (
            decile,
            len(decile_pdf),
            decile_pdf.converted.sum(),
            decile_pdf.score.mean(),
            rate,
            rate / ranked_pdf.converted.mean(),
        )
        for decile, decile_pdf in ranked_pdf.groupby(
            1 + 10 * ranked_pdf.index // len(ranked_pdf)
        )
        for rate in [decile_pdf.converted.mean()]
    ]
    scored_df = create_literal_df(
        spark, rows, "user_id bigint, date date, converted int, score double"
    )
    assert np.array(lift_table(scored_df).collect()) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("feeds", ["large_feeds", "awkward_feeds"])
def test_lift_is_evaluated_on_out_of_time_holdout(spark, request, feeds):
    source = request.getfixturevalue(feeds)
    lift_pdf = propensity.propensity_lift_table(spark, source).toPandas()
    holdout_labels = {
        (row["user_id"], row["date"]): row["converted"]
        for row in get_reference_rows(source, "conversion_labels")
        if row["user_id"] is not None
        and row["date"]
        and row["date"] > day("2026-01-18")
    }
    assert (lift_pdf.user_days.sum(), lift_pdf.conversions.sum()) == (
        len(holdout_labels),
        sum(holdout_labels.values()),
    )
    assert lift_pdf.mean_score.is_monotonic_decreasing
    if feeds == "large_feeds":
        assert (
            lift_pdf.conversion_rate[:3].mean()
            > 1.5 * lift_pdf.conversion_rate[7:].mean()
        )


def test_next_week_scores_beat_impressions_baseline_without_leakage(
    spark, large_feeds, tmp_path
):
    result_df = propensity.next_week_purchase_model(spark, large_feeds)
    expected_sql = """
        SELECT user_id,
               (SELECT count(*) FROM ad_impressions AS i WHERE i.user_id = c.user_id
                  AND try_cast(event_ts AS TIMESTAMP)::DATE BETWEEN '2026-01-19' AND '2026-01-25'),
               (SELECT count(*) > 0 FROM shop_orders AS o WHERE o.user_id = c.user_id AND revenue_usd >= 0
                  AND try_cast(order_date AS DATE) BETWEEN '2026-01-26' AND '2026-02-01')::INTEGER
        FROM (SELECT DISTINCT user_id FROM shop_customers WHERE try_cast(signup_date AS DATE) <= '2026-01-25') AS c"""
    assert_rows_equal(
        result_df.drop("score"), to_tuples(run_sql(large_feeds, expected_sql))
    )
    scored_pdf = result_df.toPandas()
    baseline_auc = area_under_roc(scored_pdf.recent_impressions, scored_pdf.ordered)
    assert area_under_roc(scored_pdf.score, scored_pdf.ordered) > baseline_auc + 0.03

    truncated_source = copy_feeds_with_cutoff(
        large_feeds,
        "2026-01-25",
        tmp_path,
        ad_impressions="event_ts",
        ad_clicks="event_ts",
        shop_orders="order_date",
        shop_customers="signup_date",
    )
    truncated_result_df = propensity.next_week_purchase_model(spark, truncated_source)
    assert_rows_equal(
        truncated_result_df.select("user_id", "score"),
        to_tuples(result_df.select("user_id", "score")),
        tolerance=1e-12,
    )


@pytest.mark.parametrize("feeds", ["sample_feeds", "large_feeds"])
def test_predicted_ctr_beats_overall_ctr_baseline_without_leakage(
    spark, request, tmp_path, feeds
):
    source = request.getfixturevalue(feeds)
    result_df = propensity.click_probability_model(spark, source)
    events_sql = """(SELECT *, try_cast(event_ts AS TIMESTAMP)::DATE > '2026-01-18' AS is_later
                 FROM (SELECT *, 0 AS click FROM ad_impressions UNION ALL SELECT *, 1 FROM ad_clicks))"""
    holdout_sql = f"""SELECT campaign_id, device, placement, sum(1 - click)::BIGINT AS shown, sum(click)::BIGINT
                FROM {events_sql} WHERE is_later GROUP BY ALL HAVING shown > 0"""
    assert_rows_equal(
        result_df.drop("predicted_ctr"), to_tuples(run_sql(source, holdout_sql))
    )
    [(baseline_ctr,)] = to_tuples(
        run_sql(
            source,
            f"SELECT sum(click) / sum(1 - click) FROM {events_sql} WHERE NOT is_later",
        )
    )
    result_pdf = result_df.toPandas()
    observed_ctr = (result_pdf.clicks / result_pdf.impressions).clip(upper=1)
    assert result_pdf.predicted_ctr.between(0, 1).all()
    model_error, baseline_error = (
        result_pdf.impressions @ (ctr - observed_ctr) ** 2
        for ctr in (result_pdf.predicted_ctr, baseline_ctr)
    )
    assert model_error < 0.9 * baseline_error

    truncated_source = copy_feeds_with_cutoff(
        source, "2026-01-18", tmp_path, ad_clicks="event_ts"
    )
    truncated_result_df = propensity.click_probability_model(spark, truncated_source)
    assert_rows_equal(
        truncated_result_df.drop("clicks"),
        to_tuples(result_df.drop("clicks")),
        tolerance=1e-12,
    )


@pytest.mark.parametrize(
    "job",
    [
        propensity.next_week_purchase_model,
        propensity.click_probability_model,
        customers.customer_segments,
    ],
)
def test_models_handle_edge_case_and_empty_feeds(
    spark, awkward_feeds, empty_feeds, job
):
    predictions = [row[-1] for row in job(spark, awkward_feeds).collect()]
    assert predictions and all(0 <= value <= 5 for value in predictions)
    assert job(spark, empty_feeds).isEmpty()


@pytest.mark.parametrize("feeds", ["large_feeds", "awkward_feeds"])
def test_segments_are_compact_and_numbered_by_size(spark, request, feeds):
    result_pdf = customers.customer_segments(
        spark, request.getfixturevalue(feeds)
    ).toPandas()
    log_features = np.log1p(
        result_pdf[["impressions", "clicks", "order_count", "revenue_usd"]]
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result_pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(result_pdf)), result_pdf.segment - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 0.4 * (scaled_features**2).sum().sum()
    sort_keys = [
        (-len(user_ids), user_ids.min())
        for _, user_ids in result_pdf.groupby("segment").user_id
    ]
    assert len(sort_keys) == 5 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("distinct", [1, 2, 5, 6])
def test_segment_count_matches_distinct_points_up_to_limit(spark, distinct):
    rows = [
        (user_id, 10**9 + min(user_id, distinct - 1) ** 9, 0, 0, None)
        for user_id in range(200)
    ]
    schema = "user_id bigint, impressions bigint, clicks bigint, order_count bigint, revenue_usd double"
    result_pdf = customer_segments(create_literal_df(spark, rows, schema)).toPandas()
    assert sorted(result_pdf.segment.unique()) == list(range(1, min(distinct, 5) + 1))
    assert result_pdf.groupby("impressions").segment.nunique().max() == 1


def test_worse_model_is_rolled_back_and_both_versions_remain_usable(spark, tmp_path):
    """Users with two clicks convert, except in a middle period with inverted labels that only version 2 trains on."""
    conversion_rules = [
        ("2025-12-01", 2),
        *((f"2026-01-0{day_of_month}", 1) for day_of_month in (5, 6, 7)),
        ("2026-01-26", 2),
    ]
    visits = [
        (user_id, date, 1 + user_id % 2, clicks_to_convert)
        for date, clicks_to_convert in conversion_rules
        for user_id in range(60)
    ]
    clicks = [
        make_event(user_id, 1, f"{date}T10:00:00")
        for user_id, date, click_count, _ in visits
        for _ in range(click_count)
    ]
    orders = [
        order(user_id, date, 5.0)
        for user_id, date, click_count, clicks_to_convert in visits
        if click_count == clicks_to_convert
    ]
    source = write_feeds(tmp_path, impressions=clicks, clicks=clicks, orders=orders)
    warehouse = Warehouse(spark)

    result_df = propensity.promote_propensity_model(spark, source, warehouse.namespace)

    assert_rows_equal(
        result_df.groupBy("version", "serving").count(), [(1, True, 60), (2, False, 60)]
    )
    errors_df = result_df.groupBy("version", "serving").agg(
        F.sum((col("score") - col("converted")) ** 2)
    )
    assert_rows_equal(
        warehouse.table(
            propensity.PROMOTIONS_TABLE, ["version", "serving", "squared_error"]
        ),
        to_tuples(errors_df),
    )
    for requested_version, expected_version in ((None, 1), (1, 1), (2, 2)):
        scores_df = propensity.score_propensity(
            spark, source, warehouse.namespace, requested_version
        ).where("date = '2026-01-26'")
        assert_rows_equal(
            scores_df,
            to_tuples(
                result_df.where(col("version") == expected_version).select(
                    *scores_df.columns
                )
            ),
            tolerance=0,
        )
    with pytest.raises(ValueError, match="no version 3"):
        propensity.score_propensity(spark, source, warehouse.namespace, version=3)


def test_both_promotion_candidates_match_or_beat_click_count_baseline(
    spark, large_feeds
):
    result_pdf = propensity.promote_propensity_model(spark, large_feeds).toPandas()
    squared_errors = (
        ((result_pdf.score - result_pdf.converted) ** 2)
        .groupby(result_pdf.version)
        .sum()
    )
    assert set(result_pdf[result_pdf.serving].version) == {
        1 if squared_errors[1] < squared_errors[2] else 2
    }
    for _, version_pdf in result_pdf.groupby("version"):
        assert (
            area_under_roc(version_pdf.score, version_pdf.converted)
            > area_under_roc(version_pdf.clicks.fillna(0), version_pdf.converted) - 0.02
        )


def test_predicted_value_beats_recent_revenue_on_held_out_weeks(
    spark, large_feeds, tmp_path
):
    result_df = propensity.predicted_customer_value(spark, large_feeds)
    backtest_pdf, forecast_pdf = (
        cutoff_pdf for _, cutoff_pdf in result_df.toPandas().groupby("cutoff_date")
    )
    assert (
        forecast_pdf.actual_usd.isna().all()
        and 0.25 < forecast_pdf.predicted_usd.sum() / forecast_pdf.recent_usd.sum() < 2
    )
    assert 0.5 < backtest_pdf.predicted_usd.sum() / backtest_pdf.actual_usd.sum() < 2
    squared_errors = [
        ((prediction - backtest_pdf.actual_usd) ** 2).sum()
        for prediction in (backtest_pdf.predicted_usd, backtest_pdf.recent_usd.mean())
    ]
    assert squared_errors[0] < squared_errors[1]
    has_purchase = backtest_pdf.actual_usd > 0
    assert area_under_roc(backtest_pdf.predicted_usd, has_purchase) > area_under_roc(
        backtest_pdf.recent_usd, has_purchase
    )

    date_columns = {
        "ad_impressions": "event_ts",
        "ad_clicks": "event_ts",
        "shop_orders": "order_date",
    }
    truncated_source = copy_feeds_with_cutoff(
        large_feeds,
        "2026-01-04",
        tmp_path,
        shop_customers="signup_date",
        **date_columns,
    )
    expected_df, actual_df = (
        df.where("cutoff_date = '2026-01-04'").drop("actual_usd")
        for df in (
            result_df,
            propensity.predicted_customer_value(spark, truncated_source),
        )
    )
    assert_rows_equal(actual_df, to_tuples(expected_df), tolerance=1e-6)


@pytest.mark.parametrize("feeds", ["awkward_feeds", "empty_feeds"])
def test_predicted_value_has_one_row_per_customer_and_cutoff(spark, request, feeds):
    source = request.getfixturevalue(feeds)
    orders = get_reference_rows(source, "clean_orders")
    cutoffs = (day("2026-01-04"), day("2026-02-01"))

    def sum_revenue(user_id, cutoff, start_offset, end_offset):
        user_orders = (
            row for row in orders if row["user_id"] == user_id and row["order_date"]
        )
        return sum(
            row["revenue_usd"]
            for row in user_orders
            if start_offset <= (row["order_date"] - cutoff).days <= end_offset
        )

    signups = [
        (row["user_id"], row["signup_date"])
        for row in get_reference_rows(source, "upsert_customers")
    ]
    expected = [
        (
            cutoff,
            user_id,
            sum_revenue(user_id, cutoff, -27, 0),
            sum_revenue(user_id, cutoff, 1, 28) if cutoff == cutoffs[0] else None,
        )
        for cutoff in cutoffs
        for user_id, signup_date in signups
        if signup_date and signup_date <= cutoff
    ]
    result_df = propensity.predicted_customer_value(spark, source)
    assert_rows_equal(
        result_df.where("predicted_usd BETWEEN 0 AND 1e300").drop("predicted_usd"),
        expected,
    )


def test_uplift_ranks_users_by_treatment_effect(spark, large_feeds):
    scored_pdf = (
        lift.uplift_targeting_model(spark, large_feeds)
        .dropna(subset="ordered")
        .toPandas()
    )

    def compute_observed_uplift(pdf):
        order_rates = pdf.groupby("arm").ordered.mean()
        return order_rates["treatment"] - order_rates["holdout"]

    is_high_uplift = scored_pdf.uplift > scored_pdf.uplift.median()
    assert scored_pdf.uplift.mean() == pytest.approx(
        compute_observed_uplift(scored_pdf), abs=0.03
    )
    assert compute_observed_uplift(
        scored_pdf[is_high_uplift]
    ) > compute_observed_uplift(scored_pdf[~is_high_uplift])


@pytest.mark.parametrize("feeds", ["awkward_feeds", "empty_feeds"])
def test_uplift_scores_all_post_cutoff_subjects_without_leakage(
    spark, request, tmp_path, feeds
):
    source = request.getfixturevalue(feeds)
    orders = [
        (row["user_id"], row["order_date"])
        for row in get_reference_rows(source, "clean_orders")
        if row["order_date"]
    ]

    def get_order_label(subject):
        days_to_order = (
            (date - subject["assigned_date"]).days
            for user_id, date in orders
            if user_id == subject["user_id"]
        )
        return (
            int(any(0 <= days < 14 for days in days_to_order))
            if subject["assigned_date"] <= day("2026-01-19")
            else None
        )

    post_cutoff_subjects = [
        row
        for row in get_reference_rows(source, "_lift_subjects")
        if row["assigned_date"] > day("2026-01-04")
    ]
    result_df = lift.uplift_targeting_model(spark, source)
    valid_df = result_df.where(
        "treated_score BETWEEN 0 AND 1 AND holdout_score BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        valid_df.select(result_df.columns[:5]),
        [(*row.values(), get_order_label(row)) for row in post_cutoff_subjects],
    )

    date_columns = {
        "ad_impressions": "event_ts",
        "ad_clicks": "event_ts",
        "shop_orders": "order_date",
    }
    truncated_result_df = lift.uplift_targeting_model(
        spark, copy_feeds_with_cutoff(source, "2026-01-19", tmp_path, **date_columns)
    )
    expected_df, actual_df = (
        df.where("assigned_date <= '2026-01-20'").drop("ordered")
        for df in (result_df, truncated_result_df)
    )
    assert_rows_equal(actual_df, to_tuples(expected_df), tolerance=1e-5)
