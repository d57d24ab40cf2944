"""Compare Markov chain attribution with reference journeys built in Python and a dense linear solve."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from spendtrail.operators import chains
from spendtrail.operators.chains import conversion_probabilities
from spendtrail.plans import attribution
from spendtrail.scratch import checkpoint
from spendtrail.sources.literal import create_literal_df
from tests.compare import assert_rows_equal, get_reference_rows
from tests.feeds import campaign, make_event, write_feeds

ALL_FEEDS = ["sample_feeds", "awkward_feeds", "empty_feeds"]


def build_journeys(source, campaign_to_state):
    """Return each user's ordered states and whether they converted."""
    order_dates_by_user = defaultdict(list)
    clicks_by_user = defaultdict(list)
    for row in get_reference_rows(source, "clean_orders"):
        if row["order_date"]:
            order_dates_by_user[row["user_id"]].append(row["order_date"])
    for row in get_reference_rows(source, "clean_clicks"):
        user_id, state = row["user_id"], campaign_to_state(row["campaign_id"])
        if None not in (user_id, state, row["event_ts"]) and all(
            row["event_date"] <= date for date in order_dates_by_user[user_id]
        ):
            clicks_by_user[user_id].append((row["event_ts"], state))
    return [
        (
            [state for state, _ in groupby(state for _, state in sorted(visits))],
            bool(order_dates_by_user[user_id]),
        )
        for user_id, visits in clicks_by_user.items()
    ]


def solve_conversion_probabilities(journeys, removed_state=None):
    states = sorted({state for path, _ in journeys for state in path})
    state_index = {state: index for index, state in enumerate(states)}
    coefficients = np.zeros((len(states), len(states)))
    conversions = np.zeros(len(states))
    for path, converted in journeys:
        for state, next_state in zip(path, [*path[1:], None]):
            coefficients[state_index[state], state_index[state]] += 1
            if state != removed_state and next_state is None:
                conversions[state_index[state]] += converted
            elif state != removed_state:
                coefficients[state_index[state], state_index[next_state]] -= 1
    return dict(zip(states, np.linalg.solve(coefficients, conversions)))


def make_transitions_df(spark, journeys):
    steps, converting_steps = Counter(), Counter()
    for path, converted in journeys:
        for transition in zip(path, [*path[1:], None]):
            steps[transition] += 1
            converting_steps[transition] += converted
    schema = "state bigint, next_state bigint, steps bigint, converting_steps bigint"
    return create_literal_df(
        spark,
        [
            (*transition, steps[transition], converting_steps[transition])
            for transition in steps
        ],
        schema,
    )


@pytest.mark.parametrize("feeds", ALL_FEEDS)
def test_campaign_journey_value(spark, request, feeds):
    source = request.getfixturevalue(feeds)
    journeys = build_journeys(source, lambda campaign_id: campaign_id)
    visits = Counter(state for path, _ in journeys for state in path)
    last_touch_conversions = Counter(
        path[-1] for path, converted in journeys if converted
    )
    expected = [
        (state, visits[state], last_touch_conversions[state], probability)
        for state, probability in solve_conversion_probabilities(journeys).items()
    ]
    assert_rows_equal(attribution.campaign_journey_value(spark, source), expected)


def test_campaign_graph_solver_distributes_states_across_partitions(
    spark, monkeypatch, sample_feeds
):
    checkpoints = []
    monkeypatch.setattr(
        chains,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    attribution.campaign_journey_value(spark, sample_feeds)
    solution_df = checkpoints[-1].dropna(subset="chance")
    partition_sizes = [
        row[1] for row in solution_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 2 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


@pytest.mark.parametrize("feeds", ALL_FEEDS)
def test_markov_attribution(spark, request, feeds):
    source = request.getfixturevalue(feeds)
    channel_by_campaign = {
        row["campaign_id"]: row["channel"]
        for row in get_reference_rows(source, "upsert_campaigns")
    }
    journeys = build_journeys(source, channel_by_campaign.get)

    def get_conversion_probability(removed_channel=None):
        probabilities = solve_conversion_probabilities(journeys, removed_channel)
        return np.mean([probabilities[path[0]] for path, _ in journeys])

    removal_effects = {
        channel: 1 - get_conversion_probability(channel) / get_conversion_probability()
        for channel in solve_conversion_probabilities(journeys)
    }
    conversion_count = sum(converted for _, converted in journeys)
    expected = [
        (channel, effect, conversion_count * effect / sum(removal_effects.values()))
        for channel, effect in removal_effects.items()
    ]
    assert_rows_equal(attribution.markov_attribution(spark, source), expected)


def test_removal_effect_is_zero_without_conversions(spark, tmp_path):
    source = write_feeds(
        tmp_path,
        campaigns=[campaign(1)],
        clicks=[make_event(1, 1, "2026-01-01T00:00:00")],
    )
    assert_rows_equal(attribution.markov_attribution(spark, source), [("search", 0, 0)])


def random_journeys():
    rng = np.random.default_rng(5)
    paths = (
        rng.choice(40, rng.integers(1, 6), replace=False).tolist() for _ in range(300)
    )
    return [(path, bool(rng.random() < 0.3)) for path in paths]


# Bot traffic that cycles many times through campaigns that other users rarely click.
CYCLIC_JOURNEYS = [
    ([100, 101] * 100_000, True),
    ([100, 101, 3], False),
    (list(range(200, 230)) * 2_000, False),
    ([200], True),
]


@pytest.mark.parametrize(
    ("journeys", "edges_per_block"),
    [
        (random_journeys(), 100),
        (random_journeys() + CYCLIC_JOURNEYS, 10_000),
        (random_journeys() + CYCLIC_JOURNEYS[:2], 100),
    ],
    ids=["many blocks", "slow to mix", "slow to mix across blocks"],
)
def test_conversion_probabilities_converge(spark, journeys, edges_per_block):
    probabilities_df = conversion_probabilities(
        make_transitions_df(spark, journeys),
        edges_per_block=edges_per_block,
        max_sweeps=150,
    )
    assert_rows_equal(
        probabilities_df,
        solve_conversion_probabilities(journeys).items(),
        tolerance=1e-6,
    )


def test_raises_when_solver_does_not_converge(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        conversion_probabilities(
            make_transitions_df(spark, random_journeys()),
            edges_per_block=100,
            max_sweeps=2,
        )
