"""Distributed connected components for graphs whose edges may not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from spendtrail.llm.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in the edge list (``a``, ``b``) with the ``root`` of its connected component.

    Each iteration relabels every node with the minimum of itself and its neighbours, then merges nodes that share a
    label. Alternate iterations order by a newly seeded hash, which shrinks even long chains by a constant factor.
    High-degree nodes add no extra cost, as their neighbours are aggregated map-side and Spark splits skewed joins.
    """
    mappings = []
    while not (edges := _contract_edges(edges)).isEmpty():
        endpoints = array("a", "b")
        candidates = edges.withColumn("node", explode(endpoints)).withColumn(
            "root", explode(endpoints)
        )
        sort_key = xxhash64(lit(len(mappings)), "root") if len(mappings) % 2 else "root"
        mapping = candidates.groupBy("node").agg(min_by("root", sort_key).alias("root"))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "root"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )
    labels = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("root", "later"), "root", "left")
        labels = joined.select("node", coalesce("later", "root").alias("root"))
    return labels


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each batch-local component into a star around its smallest node, preserving connectivity.

    Batch boundaries are nondeterministic across task retries, so the result is materialized before any shuffle.
    """

    def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                [batch["a"].to_numpy(), batch["b"].to_numpy()], return_inverse=True
            )
            roots = np.arange(len(nodes))
            union_sets(roots, *endpoints.reshape(2, -1))
            is_leaf = nodes[roots] != nodes
            yield pa.record_batch({"a": nodes[roots][is_leaf], "b": nodes[is_leaf]})

    normalized = (
        edges.where(col("a") != col("b"))
        .select(least("a", "b"), greatest("a", "b"))
        .toDF("a", "b")
    )
    return materialize(
        normalized.distinct()
        .sortWithinPartitions("b")
        .mapInArrow(contract_batches, "a long, b long"),
        "edges",
    )


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Run local, in-place union-find on the ``a``, ``b`` pairs. ``roots`` maps each node to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
