"""Tests for multi-index hashing and nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from spendtrail.llm.jobs import embedding_neighbours
from spendtrail.llm.neighbours import MultiIndex, nearest_neighbours
from spendtrail.sources.literal import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def recall(neighbours_df, vectors, k=20):
    """Validate scores and ranking, then return recall@k with every twentieth vector as a query."""
    rows = neighbours_df.orderBy("query_id", "rank").collect()
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1)
        for query_id in range(0, len(vectors), 20)
        for rank in range(k)
    ]
    for query_rows in (rows[start : start + k] for start in range(0, len(rows), k)):
        scores = vectors @ vectors[query_rows[0].query_id]
        scores[query_rows[0].query_id] = -np.inf
        neighbour_ids = [row.vec_id for row in query_rows]
        assert (
            np.allclose(
                [row.score for row in query_rows], scores[neighbour_ids], rtol=1e-12
            )
            and len(set(neighbour_ids)) == k
        )
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        hits += len(
            set(neighbour_ids) & set(np.argsort(-scores.round(9), kind="stable")[:k])
        )
    return hits / len(rows)


@pytest.mark.parametrize("size", [1, 300, 5_000])
def test_probing_retrieves_all_codes_within_hamming_radius(size):
    rng = np.random.default_rng(size)
    codes = np.packbits(rng.random((size, 64)) < rng.random((size, 1)) / 2).view(
        np.uint64
    ) ^ np.uint64(0xF0F0 << 48)
    index = MultiIndex(codes)
    for radius in (0, 1, 4, 7, 13, 30, 64):
        for code in codes[:10]:
            expected = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
            assert index.within(code, radius).tolist() == expected.tolist()


def test_recall_on_sample_embeddings(spark, large_feeds):
    embeddings = pq.read_table(f"{large_feeds}/embeddings.parquet").sort_by("vec_id")
    assert (
        recall(
            embedding_neighbours(spark, large_feeds),
            np.array(embeddings["embedding"].to_pylist()),
        )
        >= 0.9
    )


@pytest.mark.parametrize("width", [8, 100])
def test_recall_across_shards_with_varying_norms_and_duplicates(spark, width):
    rng = np.random.default_rng(width)
    vectors = (
        rng.normal(size=(30, width))[rng.integers(30, size=1_500)]
        + rng.normal(size=(1_500, width)) / 3
    )
    vectors *= rng.uniform(0.5, 2, (1_500, 1))
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors_df = create_literal_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        training_rows=400,
        shard_rows=400,
        block_queries=30,
    )
    assert recall(neighbours_df, vectors) >= 0.9


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -1]),
        (2, [2, -1]),
        (2, [9, 9]),
        (4, [-1]),
    ]
    invalid_rows = [(5, None), (6, []), (7, [0, 0]), (8, [1, None])]
    invalid_rows += [(9, [math.nan, 1]), (10, [math.inf, 1]), (None, [1, 1])]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, valid_rows + invalid_rows, SCHEMA)
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id > 4")
    )
    assert_rows_equal(neighbours_df, [(0, 1, 2, 2), (0, 2, 3, 2), (0, 3, 4, -1)])


def test_rounding_error_does_not_affect_ranking_of_duplicates(spark):
    query_vector, duplicate_vector = (
        np.random.default_rng(0).normal(size=(2, 67)).tolist()
    )
    vectors_df = create_literal_df(
        spark,
        [(0, query_vector), *((vec_id, duplicate_vector) for vec_id in range(1, 204))],
        SCHEMA,
    )
    neighbours = (
        nearest_neighbours(vectors_df, vectors_df.where("vec_id = 0"), k=3)
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in neighbours] == [1, 2, 3]
    assert len({row.score for row in neighbours}) == 1


def test_near_equal_scores_are_ranked_in_double_precision(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=32) + 1e-8 * rng.normal(size=(200, 32))
    vectors_df = create_literal_df(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    neighbours = (
        nearest_neighbours(vectors_df, vectors_df.where("vec_id = 0"), k=5, recall=1)
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in neighbours] == (
        1 + np.argsort(-vectors[1:] @ vectors[0])[:5]
    ).tolist()


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    vectors_df = create_literal_df(spark, rows, SCHEMA)
    neighbours_df = nearest_neighbours(vectors_df, vectors_df)
    assert (neighbours_df.collect(), neighbours_df.columns) == (
        [],
        ["query_id", "rank", "vec_id", "score"],
    )
