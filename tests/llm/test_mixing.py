"""Tests for source mixing: targets match a pure-Python reference, and sampling is balanced and unbiased."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from spendtrail.llm.jobs import source_mix
from spendtrail.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpora import (
    make_edge_case_documents,
    make_doc,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    split_words,
)


def reference_targets(word_counts):
    weights = dict(
        zip(
            sorted(word_counts, key=lambda source: (source is None, source)),
            itertools.cycle((5, 2, 1)),
        )
    )
    targets = {}
    while True:
        remaining_words, remaining_weight = sum(word_counts.values()) - sum(
            targets.values()
        ), sum(weights.values())
        allocations = {
            source: remaining_words * weight / remaining_weight
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 3 * word_counts[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * word_counts[source]
            del weights[source]


def group_by_source(plan_df, docs):
    """Validate the mix plan against the documents and return its rows grouped by source."""
    rows_by_source = defaultdict(list)
    word_counts = Counter()
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for row in docs:
        word_counts[row["source"]] += len(split_words(row["text"]))
    assert_rows_equal(
        plan_df.select("doc_id", "size"),
        [(row["doc_id"], len(split_words(row["text"]))) for row in docs],
    )
    for source, target in reference_targets(word_counts).items():
        for row in rows_by_source[source]:
            assert (row.source_size, row.target) == (
                word_counts[source],
                pytest.approx(target),
            )
            assert (
                abs(row.copies - target / max(word_counts[source], 1)) < 1
                and row.taken == row.copies * row.size
            )
    return rows_by_source.values()


@pytest.mark.parametrize(
    "sizes",
    [[70, 40, 40, 40, 39, 38, 36, 36, 35, 35], [125, *np.repeat(range(60, 30, -1), 6)]],
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    probabilities = np.linspace(0.3, 0.7, len(sizes))
    results = np.array(
        [
            run_flight_phase(probabilities, sizes, np.random.default_rng(seed))
            for seed in range(4_000)
        ]
    )
    assert np.allclose(results @ sizes, probabilities @ sizes) and np.allclose(
        results.sum(axis=1), probabilities.sum()
    )
    assert ((0 < results) & (results < 1)).sum(axis=1).max() <= 2
    assert np.allclose(results.mean(axis=0), probabilities, atol=0.03)


@pytest.mark.parametrize("chance", [0.05, 0.95])
def test_word_total_takes_priority_when_one_document_dominates(chance):
    sizes = [900, 40, 40, 40, 17, 9, 5, 5, 1, 0]
    probabilities = np.array([chance, *np.linspace(0.15, 0.95, 9)])
    results = np.array(
        [
            run_flight_phase(probabilities, sizes, np.random.default_rng(seed))
            for seed in range(100)
        ]
    )
    assert (
        np.allclose(results @ sizes, probabilities @ sizes)
        and (results[:, 0] == round(chance)).all()
    )


def test_landing_phase_minimizes_word_count_error():
    assert run_landing_phase([1.0, 0.4, 0.0, 0.45], [7, 100, 5, 80]) == [1, 0, 0, 1]


def test_sample_sources_are_within_tolerance_of_targets(
    spark, sample_feeds, sample_documents
):
    for rows in group_by_source(source_mix(spark, sample_feeds), sample_documents):
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.05)


def test_skewed_source_is_balanced_in_blocks_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["A tiny one"] * 20 + ["b"] * 300 + ["é hot"] * 1_500 + [None] * 180
    docs = [
        make_doc(doc_id, random_text(rng, int(rng.lognormvariate(3, 1))), source=source)
        for doc_id, source in enumerate(sources)
    ]
    docs += 500 * docs[400:401]
    plan_df = plan_mix(make_documents_df(spark, docs), block_rows=50)
    for rows in group_by_source(plan_df, docs):
        assert abs(sum(row.taken for row in rows) - rows[0].target) < 100
        assert (
            abs(
                sum(row.copies for row in rows)
                - len(rows) * rows[0].target / rows[0].source_size
            )
            < 2
        )
    assert_rows_equal(
        plan_mix(make_documents_df(spark, docs[::-1]).repartition(3), block_rows=50),
        to_tuples(plan_df),
    )


def test_edge_case_documents_are_mixed_as_planned(spark):
    docs = [*make_edge_case_documents(), make_doc(100, "", source="no words")]
    docs_df = with_conflicting_columns(make_documents_df(spark, docs))
    plan_rows = [
        row
        for source_rows in group_by_source(plan_mix(docs_df), docs)
        for row in source_rows
    ]
    mixed_df = mix_sources(docs_df)
    assert mixed_df.columns == docs_df.columns and set(to_tuples(mixed_df)) <= set(
        to_tuples(docs_df)
    )
    assert_rows_equal(
        mixed_df.select("doc_id", "source"),
        [row[:2] for row in plan_rows for _ in range(row.copies)],
    )


def test_empty_input(spark):
    assert plan_mix(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("total_words", "expected"),
    [
        (800, {"web": 200, "books": 400, None: 200}),
        (2_000, {"web": 700, "books": 600, None: 700}),
        (10**12, {"web": 6_000, "books": 600, None: 1_500}),
    ],
)
def test_named_weights_allocate_budget_and_exclude_unlisted_sources(
    spark, total_words, expected
):
    rng = random.Random(2)
    sources = Counter({"web": 200, "books": 20, None: 50, "forum": 30}).elements()
    docs_df = make_documents_df(
        spark,
        [
            make_doc(doc_id, random_text(rng, 10), source=source)
            for doc_id, source in enumerate(sources)
        ],
    )
    mixed_df = mix_sources(
        docs_df, {"web": 1, "books": 2, None: 1, "absent": 9}, total_words=total_words
    )
    assert {
        source: 10 * count
        for source, count in mixed_df.groupBy("source").count().collect()
    } == expected
