"""Read and parse CSV deliveries, which may have inconsistent headers and malformed records.

Spark's CSV reader applies one column order to all files and tolerates invalid quoting, so records are parsed here with
built-in expressions instead. A delivery is read as rows of ``feed``, ``file``, ``header`` (an array of column names)
and ``record`` (one raw line). A file with no records still produces a row with a null ``record``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    explode_outer,
    get,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from spendtrail.functions.columns import any_of, all_not_null
from spendtrail.functions.parsing import parse_amount, parse_id, split_csv_line
from spendtrail.operators.combine import join_dimension, union_by_name
from spendtrail.sources.feeds import AMOUNT, FEEDS, ID, TEXT, Feed
from spendtrail.sources.folders import Folder

BUNDLE_FILE = "csv_files.parquet"
_LINES_PER_CHUNK = 10_000
_PARSERS = {ID: parse_id, AMOUNT: parse_amount}


def read_delivery(
    spark: SparkSession, source: str, feed: Feed | None = None
) -> DataFrame:
    """Read the raw CSV records for ``feed``, or for all feeds if none is given.

    Uses the bundle table in ``source`` (one CSV file per row) if it exists. Otherwise, each feed is read from
    ``<feed>.csv`` or the ``<feed>`` directory under ``source``.
    """
    folder = Folder(spark, source)
    if BUNDLE_FILE in folder:
        files_df = spark.read.schema(
            "file_id bigint, feed string, body string"
        ).parquet((folder / BUNDLE_FILE).path)
        return _split_into_lines(
            files_df.where(col("feed") == feed.name) if feed else files_df
        )

    def read_feed_files(feed_name: str) -> DataFrame:
        location = folder / (
            f"{feed_name}.csv" if f"{feed_name}.csv" in folder else feed_name
        )
        return _read_files(spark, location.path).select(
            lit(feed_name).alias("feed"), "*"
        )

    return union_by_name(
        *(
            read_feed_files(selected_feed.name)
            for selected_feed in ([feed] if feed else FEEDS)
        )
    )


def _split_into_lines(files_df: DataFrame) -> DataFrame:
    """Split file contents into non-empty lines. Large files are chunked and rebalanced across tasks."""
    lines = array_remove(split(replace("body", lit("\r\n"), lit("\n")), "\n"), "")
    chunk_starts = sequence(
        lit(2), greatest(size("lines"), lit(2)), lit(_LINES_PER_CHUNK)
    )
    chunks = transform(
        chunk_starts, lambda start: F.slice("lines", start, _LINES_PER_CHUNK)
    )
    return (
        files_df.select(
            "feed", col("file_id").cast("string").alias("file"), lines.alias("lines")
        )
        .withColumn("header_line", get("lines", 0))
        .select(
            "feed", "file", "header_line", posexplode(chunks).alias("piece", "records")
        )
        .hint("rebalance", "file", "piece")
        .withColumn("header", split_csv_line("header_line"))
        .select("feed", "file", "header", explode_outer("records").alias("record"))
    )


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size in parallel. Any line identical to its file's header is treated as a header."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block_start"),
        regexp_replace("value", r"\r\z", "").alias("record"),
    )
    lines_df = lines_df.where(col("record") != "")
    headers_df = (
        lines_df.where(col("block_start") == 0)
        .withColumn("position", monotonically_increasing_id())
        .groupBy("file")
        .agg(min_by("record", "position").alias("header_line"))
        .withColumn("header", split_csv_line("header_line"))
    )
    with_headers_df = join_dimension(lines_df.drop("block_start"), headers_df, "file")
    return with_headers_df.select(
        "file", "header", nullif("record", "header_line").alias("record")
    )


def parse_records(delivery_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse records into the feed's schema, matching fields by header name. Missing columns and empty fields are null.

    Malformed records get a rejection ``reason`` and retain their ``file`` and raw ``record`` text.
    """
    field_exprs = (
        f"nullif(get(fields, int(array_position(header, '{name}')) - 1), '') AS {name}"
        for name in feed.columns
    )
    raw_fields_df = (
        delivery_df.where(all_not_null("record"))
        .withColumn("fields", split_csv_line("record"))
        .selectExpr("*", *field_exprs)
    )
    numeric_exprs = {
        name: _PARSERS[data_type](name)
        for name, data_type in feed.columns.items()
        if data_type != TEXT
    }
    typed_df = raw_fields_df.withColumns(
        {f"{name}_value": expr for name, expr in numeric_exprs.items()}
    )

    def has_parse_error(data_type: str) -> Column:
        return any_of(
            all_not_null(name) & isnull(f"{name}_value")
            for name in feed.columns_of(data_type)
        )

    rejection_reason = (
        when(~all_not_null("header", "fields"), "broken_quoting")
        .when(size("fields") != size("header"), "field_count")
        .when(has_parse_error(ID), "bad_id")
        .when(has_parse_error(AMOUNT), "bad_amount")
    )
    return typed_df.withColumn("reason", rejection_reason).select(
        *(
            col(f"{name}_value" if name in numeric_exprs else name).alias(name)
            for name in feed.columns
        ),
        *(
            when(all_not_null("reason"), col(name)).alias(name)
            for name in ("file", "record", "reason")
        ),
    )
