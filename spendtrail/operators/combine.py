"""Join, union and partitioning helpers that handle data skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from spendtrail.functions.columns import all_not_null
from spendtrail.functions.dates import explode_int_range
from spendtrail.functions.numeric import clamp
from spendtrail.scratch import checkpoint

BROADCAST_BYTES = 64 << 20
# Per-row overhead in a broadcast hash table, and the size of each fixed-width value.
_ROW_BYTES, _VALUE_BYTES = 32, 8
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
# Minimum share of rows for a key to count as hot, so a table has at most 1,000 hot keys.
HOT_KEY_SHARE = 0.001
_COUNTING_BUCKETS = 1 << 14
ROWS_PER_CHUNK = 100_000
ROWS_PER_TASK = 1_000_000
# Minimum row count for skew handling. Fewer rows fit easily in one task, even if they dominate a small table.
MIN_CROWD_ROWS = 10_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by can replace a full outer join, using one shuffle with map-side aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_hot_keys(rows: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return ``key`` values that account for at least ``min_share`` of all rows, with exact ``rows`` and ``total_rows``.

    The first pass counts rows in a fixed number of hash buckets. A hot key can only be in a hot bucket, so the second
    pass counts only the keys in those buckets. Neither pass shuffles the long tail of rare keys.
    """
    bucket = pmod(xxhash64(key), lit(_COUNTING_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size / total_rows >= min_share
    ]
    return (
        rows.where(bucket.isin(hot_buckets))
        .groupBy(key)
        .agg(
            count("*").alias("rows"), lit(total_rows).cast("bigint").alias("total_rows")
        )
        .where(try_divide("rows", "total_rows") >= min_share)
    )


def split_by_hot_keys(
    dfs: Sequence[DataFrame], key: str, counted: DataFrame
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split each DataFrame on the same hot keys, returning the non-skewed parts followed by the skewed parts.

    Skew is measured on ``counted`` using a fixed number of hash buckets, which bounds the broadcast size. A bucket and
    all its keys are hot if it exceeds the average size by ``HOT_KEY_SHARE`` of the rows or by ``ROWS_PER_TASK``, and
    by at least ``MIN_CROWD_ROWS``. If no bucket is hot, adaptive query execution skips work on the skewed parts.
    """
    # Cast to a common type, since equal keys of different types can hash differently.
    bucket = pmod(
        xxhash64(col(key).try_cast(counted.schema[key].dataType)),
        lit(_COUNTING_BUCKETS),
    )
    bucket_sizes = (
        counted.where(all_not_null(key)).groupBy(bucket.alias("key_bucket")).count()
    )
    total_rows = F.sum("count").over(Window.partitionBy())
    skew_threshold = total_rows / _COUNTING_BUCKETS + clamp(
        total_rows * HOT_KEY_SHARE, MIN_CROWD_ROWS, ROWS_PER_TASK
    )
    hot_buckets = broadcast(
        bucket_sizes.withColumn("crowded", col("count") > skew_threshold)
        .where("crowded")
        .select("key_bucket")
    )
    join_condition = bucket == col("key_bucket")
    return (
        [df.join(hot_buckets, join_condition, "anti") for df in dfs],
        [df.join(hot_buckets, join_condition, "semi") for df in dfs],
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    *keys: str,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a dimension table to a large fact table.

    The dimension is checkpointed, then broadcast if its estimated size is within ``BROADCAST_BYTES``. Otherwise both
    sides are shuffled, and hot keys are salted to spread their rows across tasks.
    """
    dimension = checkpoint(dimension)
    attribute_columns = [name for name in dimension.columns if name not in keys]
    if _size_in_bytes(dimension) <= BROADCAST_BYTES:
        left, right, join_keys = facts, broadcast(dimension), keys
    else:
        (left, right), join_keys = _salt_hot_keys(facts, dimension, keys), (
            *keys,
            "salt",
        )
    equality_op = "<=>" if nulls_match else "="
    join_conditions = [
        expr(f"fact.{name} {equality_op} dimension.{name}") for name in join_keys
    ]
    joined = left.alias("fact").join(right.alias("dimension"), join_conditions, how)
    return joined.select(
        *(f"fact.{name}" for name in facts.columns), *attribute_columns
    )


def _size_in_bytes(rows: DataFrame) -> int:
    variable_width_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    byte_lengths = (
        coalesce(octet_length(col(name).cast("string")), lit(0))
        for name in variable_width_columns
    )
    row_bytes = sum(
        byte_lengths, lit(_ROW_BYTES + _VALUE_BYTES * len(rows.columns)).cast("bigint")
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, keys: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Salt fact rows that have a hot key, and replicate the matching dimension rows for every salt value."""
    num_salts = min(get_shuffle_partitions(facts), round(1 / HOT_KEY_SHARE))
    if facts.isStreaming:
        # A stream's hot keys are not known in advance, so salt every key but use fewer salt values.
        is_hot = lit(True)
        num_salts = min(num_salts, 16)
    else:
        hot_keys = find_hot_keys(
            facts.select(xxhash64(*keys).alias("key_hash")), "key_hash", HOT_KEY_SHARE
        )
        is_hot = xxhash64(*keys).isin([row.key_hash for row in hot_keys.collect()])
    # Use a deterministic salt so that a retried task sends each row to the same partition.
    salt = pmod(F.hash(*facts.columns, spark_partition_id()), lit(num_salts))
    return (
        facts.withColumn("salt", when(is_hot, salt).otherwise(0)),
        dimension.withColumn(
            "salt", explode_int_range(0, when(is_hot, num_salts - 1).otherwise(0))
        ),
    )


def prefilter_by_keys(
    events: DataFrame, lookup_keys: DataFrame, unless: Column | None = None
) -> DataFrame:
    """Drop most events with no match in ``lookup_keys`` to reduce the size of a downstream shuffle.

    ``lookup_keys`` must contain only key columns, and matching is null-safe. Each distinct key sets one bit in a
    fixed-size bitmap (a single-hash Bloom filter), which can be broadcast at any key cardinality. More keys mean more
    false positives, which affects cost but not correctness. Events where ``unless`` is true are always kept.
    """
    key_hash = xxhash64(*lookup_keys.columns)
    num_words = max(1, BROADCAST_BYTES // (_ROW_BYTES + 2 * _VALUE_BYTES))
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = broadcast(
        lookup_keys.groupBy(word_index.alias("wanted_word")).agg(
            bit_or(bit_mask).alias("wanted_bits")
        )
    )
    is_set = getbit("wanted_bits", bit_index) == 1
    joined = events.join(bitmap, word_index == col("wanted_word"), "left")
    return joined.where(is_set if unless is None else is_set | unless).drop(
        *bitmap.columns
    )


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, which must be at least 1, then drop that column.

    Large counts are first split into chunks so that the explode is distributed across tasks.
    """
    chunks = rows.withColumn(
        "written", explode(sequence(lit(0), col(copies) - 1, lit(ROWS_PER_CHUNK)))
    )
    return (
        chunks.repartition(get_shuffle_partitions(rows), *chunks.columns)
        .withColumn(
            "copy",
            explode_int_range(
                1, least(col(copies) - col("written"), lit(ROWS_PER_CHUNK))
            ),
        )
        .drop(copies, "written", "copy")
    )


def repartition_by_keys(
    rows: DataFrame,
    keys: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repartition by ``keys``, targeting at most about ``ROWS_PER_TASK`` rows per partition.

    Rows are first counted in a fixed number of hash buckets. Buckets too large for one task are passed to
    ``pre_aggregate``, which reduces hot keys map-side. The remaining rows avoid the cost of a map-side hash table.
    """
    bucket = pmod(xxhash64(*keys), lit(_COUNTING_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    if hot_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > ROWS_PER_TASK
    ]:
        rows = union_by_name(
            rows.where(~bucket.isin(hot_buckets)),
            pre_aggregate(rows.where(bucket.isin(hot_buckets))),
        )
    return rows.repartition(
        max(
            get_shuffle_partitions(rows),
            math.ceil(sum(bucket_sizes.values()) / ROWS_PER_TASK),
        ),
        *keys,
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
