"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within the Hamming radius share a variant at most half the radius from each. To reduce shuffle size,
a fingerprint is replicated once per cell (byte prefix) that its Hamming ball overlaps, and the receiving task
enumerates the suffix bits. At radius 3 this shuffles 37 rows instead of 2,081. Cells too large for one task are split
on the next byte.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
)

from spendtrail.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    hamming_ball,
    segment_ids,
    concat_ranges,
    runs,
    map_slices,
    split_words,
    start_offsets,
)
from spendtrail.llm.components import connected_components, union_sets
from spendtrail.llm.frames import (
    limit_arrow_batch_size,
    materialize,
    row_key,
    replicate_by_key,
)
from spendtrail.operators.combine import join_dimension, union_by_name

# Small enough that the per-bit counts cannot overflow 16-bit counters.
_SHINGLE_BATCH_SIZE = 1 << 15
_VARIANT_BATCH_SIZE = 1 << 17


def simhash(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash of a text: each bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle is counted. A text
    shorter than ``shingle_words`` words is treated as one shingle. A null or blank text has fingerprint 0.
    """

    def fingerprint(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda chunk: _compute_fingerprints(chunk, shingle_words, seed), texts
        )

    return arrow_udf(fingerprint, "long")(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest id in the connected
    component. Null and blank texts are linked like any others, and long texts are not truncated. Duplicate rows are
    preserved. Rows with null ids are included, but ``component_id`` is null only if the component has no other id.
    Extra columns are ignored, and empty input returns no rows.
    """
    components = _assign_components(docs, shingle_words, radius)
    return components.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text.
    """
    canonical_keys = (
        _assign_components(docs, shingle_words, radius)
        .where(col("key") == col("first"))
        .select("key")
        .distinct()
    )
    return replicate_by_key(
        docs, row_key("text"), canonical_keys.withColumn("copies", lit(1))
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 3, cell_variants: int = 1 << 20
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges yield the same connected components as linking all pairs within ``radius``. ``cell_variants`` is the
    approximate maximum number of variants a task holds in memory; it does not affect the result.
    """
    if radius < 0:
        raise ValueError("radius must not be negative.")
    inner_radius = radius // 2
    outer_radius = radius - radius // 2
    prefix_distance = bit_count(col("variant").bitwiseXOR(col("fingerprint")))
    pending = fingerprints.select("fingerprint", col("fingerprint").alias("variant"))
    edges = []
    for suffix_bits in range(56, -1, -8):
        masks = [
            (hamming_ball(8, outer_radius - distance) << np.uint64(suffix_bits)).view(
                np.int64
            )
            for distance in range(outer_radius + 1)
        ]
        pending = (
            pending.withColumn(
                "mask", explode(array(*map(lit, masks))[prefix_distance])
            )
            .select(
                "fingerprint", col("variant").bitwiseXOR(col("mask")).alias("variant")
            )
            .withColumn("cell", shiftrightunsigned("variant", suffix_bits))
        )
        variant_count = lit(
            [
                1 + len(hamming_ball(suffix_bits, inner_radius - distance))
                for distance in range(outer_radius + 1)
            ]
        )[prefix_distance]
        cell_loads = pending.groupBy("cell").agg(F.sum(variant_count).alias("load"))
        oversized_cells = materialize(
            cell_loads.where(col("load") > cell_variants), "crowded_cells"
        )
        if not suffix_bits or oversized_cells.isEmpty():
            break
        with_load = join_dimension(pending, oversized_cells, "cell")
        edges.append(
            _link_colliding_variants(
                with_load.where(isnull("load")), suffix_bits, radius
            )
        )
        pending = with_load.where(isnotnull("load"))
    return union_by_name(*edges, _link_colliding_variants(pending, suffix_bits, radius))


def _compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    word_counts, words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    all_row_idx = segment_ids(shingle_counts)
    all_starts = concat_ranges(start_offsets(word_counts), shingle_counts)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(all_row_idx), _SHINGLE_BATCH_SIZE):
        row_idx = all_row_idx[offset : offset + _SHINGLE_BATCH_SIZE]
        starts = all_starts[offset : offset + _SHINGLE_BATCH_SIZE]
        sizes = np.minimum(word_counts[row_idx], shingle_words)
        shingles = pc.binary_join(
            to_list_array(words.take(concat_ranges(starts, sizes)), sizes), " "
        ).cast(pa.binary())
        digests = map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            itertools.repeat(seed),
        )
        bits = np.unpackbits(
            np.fromiter(digests, "<u8").view(np.uint8), bitorder="little"
        )
        run_starts, _ = runs(row_idx)
        # Pack four 16-bit counters into each uint64 to sum them in one operation.
        counters = bits.astype(np.uint16).view(np.uint64).reshape(-1, 16)
        bit_counts[row_idx[run_starts]] += np.add.reduceat(counters, run_starts).view(
            np.uint16
        )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first``, the smallest key in its connected component."""
    fingerprints = limit_arrow_batch_size(docs).select(
        row_key("text"), simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = struct(isnull("key.doc_id").alias("has_no_id"), "key")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    distinct = materialize(distinct, "distinct_fingerprints")
    roots = connected_components(link_fingerprints(distinct, radius)).toDF(
        "fingerprint", "root"
    )
    duplicates = (
        distinct.join(roots, "fingerprint", "left")
        .where(isnotnull("root") | (col("rows") > 1))
        .select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    duplicates = materialize(duplicates, "shared_fingerprints")
    canonical_keys = duplicates.groupBy("root").agg(
        F.min("first")["key"].alias("first")
    )
    canonical_keys = duplicates.drop("first").join(canonical_keys, "root").drop("root")
    return join_dimension(fingerprints, canonical_keys, "fingerprint").withColumn(
        "first", coalesce("first", "key")
    )


def _link_colliding_variants(
    cells: DataFrame, suffix_bits: int, radius: int
) -> DataFrame:
    """Enumerate the variants in each cell and link the fingerprints whose variants collide.

    The radius is split into an inner half (rounded down) and an outer half (rounded up). Every fingerprint that
    generates a variant is within ``radius`` of any fingerprint within the inner radius of that variant. One of the
    latter is therefore chosen as the variant's representative, and the rest are compared only with it.
    """
    inner_radius = radius // 2
    outer_radius = radius - radius // 2
    balls = [
        hamming_ball(suffix_bits, distance) for distance in range(outer_radius + 1)
    ]

    def link_cell(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        fingerprints = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        base_variants = fingerprints & np.uint64((1 << suffix_bits) - 1) | np.uint64(
            (key[0].as_py() << suffix_bits) % (1 << 64)
        )
        prefix_distances = np.bitwise_count(fingerprints ^ base_variants)

        def generate_variants(
            max_distance: int,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for suffix_radius, ball in enumerate(balls[: max_distance + 1]):
                row_idx = np.flatnonzero(
                    prefix_distances == max_distance - suffix_radius
                )
                for batch_idx in np.array_split(
                    row_idx, 1 + len(row_idx) * len(ball) // _VARIANT_BATCH_SIZE
                ):
                    yield batch_idx, base_variants[batch_idx, None] ^ ball

        inner_batches = list(generate_variants(inner_radius))
        inner_variants, first_idx = np.unique(
            np.concatenate([variants.ravel() for _, variants in inner_batches]),
            return_index=True,
        )
        representatives = np.concatenate(
            [
                np.repeat(row_idx, variants.shape[1])
                for row_idx, variants in inner_batches
            ]
        )[first_idx]
        shift = np.uint64(60 - len(inner_variants).bit_length())
        bloom_filter = np.zeros(1 << (64 - int(shift)), bool)
        bloom_filter[(inner_variants * GOLDEN_RATIO_64) >> shift] = True
        roots = np.arange(len(fingerprints))
        for row_idx, variants in generate_variants(outer_radius):
            candidate_idx = np.flatnonzero(
                bloom_filter[((variants * GOLDEN_RATIO_64) >> shift).view(np.int64)]
            )
            candidates = variants.ravel()[candidate_idx]
            positions = np.searchsorted(inner_variants, candidates).clip(
                max=len(inner_variants) - 1
            )
            collisions = (
                representatives[positions] * len(fingerprints)
                + row_idx[candidate_idx // variants.shape[1]]
            )[inner_variants[positions] == candidates]
            a, b = np.divmod(np.unique(collisions), len(fingerprints))
            is_within_radius = (
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= radius
            )
            union_sets(roots, a[is_within_radius], b[is_within_radius])
        non_root_idx = np.flatnonzero(roots != np.arange(len(fingerprints)))
        return pa.table(
            {
                "a": fingerprints[roots[non_root_idx]].view(np.int64),
                "b": fingerprints[non_root_idx].view(np.int64),
            }
        )

    return (
        cells.select("cell", "fingerprint")
        .groupBy("cell")
        .applyInArrow(link_cell, "a long, b long")
    )
