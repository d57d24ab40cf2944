"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    explode,
    lit,
    struct,
    translate,
    xxhash64,
)

from spendtrail.llm.batches import map_slices, split_words
from spendtrail.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Prepare a text DataFrame for Python UDFs by capping the Arrow batch size and repartitioning single-file input.

    Sets a session-wide batch limit of 4 MiB unless one is already configured. Each batch is copied several times
    off-heap, so Spark's default of 64 MiB would use most of an executor's memory overhead.
    Single-file input is repartitioned across all cores because it often has one row group and would run as one task.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    if len(df.inputFiles()) != 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so the result survives executor loss.

    Shuffle file cleanup is enabled for the write because the upstream shuffles will not be read again.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def row_key(*content_cols: str) -> Column:
    """Build a key from ``doc_id``, which may be null or duplicated, and a hash of ``content_cols``."""
    digests = (xxhash64(name) for name in content_cols)
    # Cast to the type the key has after a Parquet round trip. Mismatched join key types cause an extra shuffle.
    return (
        struct("doc_id", xxhash64(*digests))
        .cast("struct<doc_id: long, digest: long>")
        .alias("key")
    )


def replicate_by_key(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``key`` in ``copy_counts``, repeated ``copies`` times."""
    return (
        docs.select(key, struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(copy_counts.select("key", "copies"), "key")
        .select("row", explode(array_repeat(lit(True), col("copies").cast("int"))))
        .select("row.*")
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""

    def count_words(texts: pa.Array) -> pa.Array:
        return map_slices(lambda chunk: pa.array(split_words(chunk)[0]), texts)

    return arrow_udf(count_words, "long")(text)
