"""Approximate maximum inner product search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as 64-bit codes using a rotation learned by iterative quantisation (Gong and Lazebnik, 2011). The
index is partitioned into shards of bounded size, regardless of data skew, and each shard is queried in blocks.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    hypot,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from spendtrail.llm.batches import list_sizes
from spendtrail.llm.frames import materialize
from spendtrail.operators.combine import get_shuffle_partitions, union_by_name

log = logging.getLogger(__name__)

CODE_BITS = 64
_TABLES = CODE_BITS // 8
_KEYS = np.arange(256, dtype=np.uint8)
_ROTATION_STEPS = 20
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "distance": pa.int32(),
    }
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double, distance int"


@dataclass(frozen=True)
class BinaryQuantizer:
    """Maps vectors to binary codes such that large inner products give small Hamming distances.

    Indexed vectors are scaled into the unit ball and lifted onto the unit sphere with an extra dimension. Queries are
    L2-normalised and are zero in that dimension, so the nearest neighbour has the largest inner product.
    """

    longest: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float) -> BinaryQuantizer:
        """Fit the quantizer by alternately updating the binary codes and the rotation."""
        points = _lift_to_unit_sphere(sample / max_norm)
        centre = points.mean(axis=0)
        points -= centre
        principal_axes = np.linalg.eigh(points.T @ points)[1][:, -CODE_BITS:]
        points = points @ principal_axes
        rotation = _nearest_orthogonal(
            np.random.default_rng(0).normal(size=(principal_axes.shape[1], CODE_BITS))
        )
        for _ in range(_ROTATION_STEPS):
            rotation = _nearest_orthogonal(points.T @ np.sign(points @ rotation))
        return cls(max_norm, centre, principal_axes @ rotation)

    def unpack(
        self, table: pa.Table, are_queries: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Return the ids, original vectors, float32 vectors scaled into the unit ball, and codes, sorted by id."""
        table = table.sort_by("vec_id")
        vectors = _to_matrix(table, len(self.centre) - 1)
        scaled = vectors / (
            np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)
            if are_queries
            else self.longest
        )
        signs = (_lift_to_unit_sphere(scaled) - self.centre) @ self.rotation > 0
        return (
            table["vec_id"].to_numpy(),
            vectors,
            scaled.astype(np.float32),
            np.packbits(signs).view(np.uint64),
        )


class MultiIndex:
    """Hamming index with one hash table per code byte. Each bucket is a bitmap of the codes with that byte value.

    Queries with the same byte probe the same buckets, so the union of the buckets around each key is cached for each
    Hamming distance. A query then costs one lookup per table, regardless of its radius.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        substrings = np.ascontiguousarray(codes[:, None].view(np.uint8).T)
        self._united = [np.packbits(substrings[:, None] == _KEYS[:, None], axis=2)]

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes within Hamming distance ``radius`` of ``code``.

        A budget of ``radius + 1`` bits is split across the tables. By the pigeonhole principle, any code within the
        radius is under budget in at least one table.
        """
        keys = enumerate(code.tobytes()[: radius + 1])
        bitmaps = [
            self._around((radius - table) // _TABLES)[table, key] for table, key in keys
        ]
        candidates = np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(bitmaps)).view(bool)
        )
        return candidates.compress(
            np.bitwise_count(self.codes.take(candidates) ^ code) <= radius
        )

    def _around(self, radius: int) -> np.ndarray:
        """Return, for each table and key, the union of the buckets within Hamming distance ``radius`` of the key."""
        while len(self._united) <= radius:
            previous = self._united[-1]
            self._united.append(
                reduce(
                    np.bitwise_or,
                    (previous[:, _KEYS ^ (1 << bit)] for bit in range(8)),
                    previous,
                )
            )
        return self._united[radius]


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    training_rows: int = 4096,
    calibration_queries: int = 128,
    shard_rows: int = 8000,
    block_queries: int = 8000,
) -> DataFrame:
    """Find the approximate top ``k`` embeddings by inner product for each query, excluding self-matches.

    Both inputs have ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``, the exact inner product in double precision; ties go to the smaller id. All valid rows are indexed,
    and the rotation is fitted on ``training_rows`` of them. The Hamming radius is the smallest that reaches ``recall``
    against a brute-force search of ``calibration_queries`` queries. It is increased for queries with too few
    candidates, so each gets ``k`` rows if that many exist. Embeddings are shuffled once per block and queries once per
    shard, which is cheapest when ``block_queries`` equals ``shard_rows``. Block size does not affect the result.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the smallest vector. Short vectors are zero-padded, extra columns are ignored, and
    empty input returns no rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1.")
    corpus = materialize(_clean_embeddings(embeddings), "vectors")
    queries = materialize(_clean_embeddings(queries), "query_vectors")
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    num_vectors, dim, max_norm = corpus.agg(
        count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    num_shards = math.ceil(num_vectors / shard_rows)
    num_blocks = math.ceil(queries.count() / block_queries)
    if not (num_shards and num_blocks):
        return _select_top_k(
            corpus.sparkSession.createDataFrame(_RESULT_ARROW_SCHEMA.empty_table()), k
        ).drop("distance")
    quantizer = BinaryQuantizer.fit(
        _to_matrix(_sample(corpus, training_rows), dim), max_norm
    )
    radius = _calibrate_radius(
        corpus, _sample(queries, calibration_queries), quantizer, k, recall
    )

    def search_shard(group: pa.Table) -> pa.Table:
        is_query = np.asarray(group["is_query"])
        shard = ids, *_, codes = quantizer.unpack(group.filter(~is_query))
        index, results = MultiIndex(codes), []
        # Collect at least k + 1 candidates across all shards, since one may be the query itself.
        min_candidates = min(len(ids), math.ceil((k + 1) * len(ids) / num_vectors))
        for query in zip(
            *quantizer.unpack(group.filter(is_query), are_queries=True), strict=True
        ):
            candidate_sets = (
                index.within(query[-1], search_radius)
                for search_radius in itertools.count(radius)
            )
            candidates = next(
                hits for hits in candidate_sets if len(hits) >= min_candidates
            )
            results.append(_rerank(query, shard, candidates, k))
        return _to_result_table(results)

    replicated = union_by_name(
        corpus.withColumns(
            {
                "shard": _hash_bucket(num_shards),
                "block": _explode_buckets(num_blocks),
                "is_query": lit(False),
            }
        ),
        queries.withColumns(
            {
                "shard": _explode_buckets(num_shards),
                "block": _hash_bucket(num_blocks),
                "is_query": lit(True),
            }
        ),
    ).repartition(get_shuffle_partitions(corpus), "shard", "block")
    return _select_top_k(
        replicated.groupBy("shard", "block").applyInArrow(search_shard, _RESULT_SCHEMA),
        k,
    ).drop("distance")


def _clean_embeddings(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return (
        vectors.where(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _sample(df: DataFrame, size: int) -> pa.Table:
    return df.orderBy(xxhash64(lit("sample"), "vec_id")).limit(size).toArrow()


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _calibrate_radius(
    corpus: DataFrame,
    queries: pa.Table,
    quantizer: BinaryQuantizer,
    k: int,
    recall: float,
) -> int:
    """Return the smallest Hamming radius that reaches the target ``recall`` on the sampled queries."""
    sample = quantizer.unpack(queries, are_queries=True)

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shard, all_indices = quantizer.unpack(pa.table(batch)), np.arange(
                len(batch)
            )
            results = [
                _rerank(query, shard, all_indices, k)
                for query in zip(*sample, strict=True)
            ]
            yield from _to_result_table(results).to_batches()

    ground_truth = _select_top_k(
        corpus.mapInArrow(brute_force_search, _RESULT_SCHEMA), k
    )
    distances = np.sort(
        ground_truth.select("distance").toArrow()["distance"].to_numpy()
    )
    if not len(distances):
        return 0
    radius = int(distances[math.ceil(recall * len(distances)) - 1])
    log.info(
        "Hamming radius %d has recall %.3f on %d queries.",
        radius,
        np.mean(distances <= radius),
        len(queries),
    )
    return radius


def _rerank(
    query: tuple, shard: tuple, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Rerank one query's candidates by exact inner product and return the result columns for the top ``k``.

    A float32 matrix product is fast but imprecise, so it only prunes candidates that miss the top ``k`` by more than
    the rounding error. The remaining scores are summed in a fixed order so that identical vectors tie exactly.
    """
    (query_id, query_vector, unit_query, query_code), (ids, vectors, scaled, codes) = (
        query,
        shard,
    )
    candidates = candidates[ids[candidates] != query_id]
    if len(candidates) > k:
        approx_scores = scaled.take(candidates, axis=0) @ unit_query
        tolerance = 4 * (len(query_vector) + 1) * np.finfo(np.float32).eps
        candidates = candidates[
            ~(approx_scores < np.partition(approx_scores, -k)[-k] - tolerance)
        ]
    scores = (vectors[candidates] * query_vector).sum(axis=1)
    top_k = np.argsort(-scores, kind="stable")[:k]
    neighbours = candidates[top_k]
    return (
        np.full(len(top_k), query_id),
        ids[neighbours],
        scores[top_k],
        np.bitwise_count(codes[neighbours] ^ query_code),
    )


def _to_result_table(results: list[tuple[np.ndarray, ...]]) -> pa.Table:
    if not results:
        return _RESULT_ARROW_SCHEMA.empty_table()
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        schema=_RESULT_ARROW_SCHEMA,
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "distance"
    ).where(col("rank") <= k)


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    sizes = list_sizes(vectors)
    matrix = np.zeros((len(vectors), sizes.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    # Truncating is safe: query components beyond the index dimension would only be multiplied by zero.
    return matrix[:, :dim]


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [points, np.sqrt((1 - np.square(points).sum(axis=1)).clip(0))]
    )


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
