"""Schema inference for CSV deliveries and column profiling for loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    when,
)

from spendtrail.functions.columns import any_of, all_not_null, fill_nulls_with_zero
from spendtrail.functions.parsing import is_decimal, parse_id, split_csv_line
from spendtrail.operators.combine import union_by_name
from spendtrail.sources.feeds import AMOUNT, ID, TEXT, Feed

_COLUMN_TYPES = (ID, AMOUNT, TEXT)
_TYPE_WIDENING_ORDER = ["empty", "bigint", "double", "string"]


def profile_load(load_results: dict[Feed, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Compute per-column statistics for a load, given each feed's stored and rejected rows."""

    def unpivot_columns(feed: Feed, stored: DataFrame) -> DataFrame:
        # Unpivot into three value columns, one per type, so that a single aggregation covers every source column.
        stack_args = (
            f"'{name}', "
            + ", ".join(
                name if dtype == column_type else f"{dtype}(NULL)"
                for dtype in _COLUMN_TYPES
            )
            for name, column_type in feed.columns.items()
        )
        stack_expr = f"stack({len(feed.columns)}, {', '.join(stack_args)}) AS (column_name, {', '.join(_COLUMN_TYPES)})"
        return stored.selectExpr(f"'{feed.name}' AS feed", stack_expr)

    def count_rejected_rows(feed: Feed, rejected: DataFrame) -> DataFrame:
        names = explode(lit(list(feed.columns))).alias("column_name")
        return rejected.agg(count("*").alias("rejected_rows")).select(
            lit(feed.name).alias("feed"), names, "*"
        )

    values = union_by_name(
        *(unpivot_columns(feed, stored) for feed, (stored, _) in load_results.items())
    )
    has_value = any_of(all_not_null(dtype) for dtype in _COLUMN_TYPES)
    return (
        union_by_name(
            values.groupBy(*values.columns).count(),
            *(
                count_rejected_rows(feed, rejected)
                for feed, (_, rejected) in load_results.items()
            ),
        )
        .groupBy("feed", "column_name")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.max("rejected_rows").alias("rejected_rows"),
            F.sum(when(has_value, col("count"))).alias("non_null_values"),
            count_if(has_value).alias("distinct_values"),
            F.sum(col(AMOUNT) * col("count")).alias("amount_sum"),
        )
        .select(
            "feed",
            "column_name",
            *fill_nulls_with_zero(
                "stored_rows", "rejected_rows", "non_null_values", "distinct_values"
            ),
            "amount_sum",
        )
    )


def infer_schemas(delivery: DataFrame) -> DataFrame:
    """Infer each file's column types from all its parseable records, and count the files per feed, column and type.

    ``feed_type`` is the widest type inferred for the column across the feed's files.
    """
    value = nullif(get("fields", "position"), lit(""))
    type_names = lit(_TYPE_WIDENING_ORDER)
    type_rank = (
        when(isnull("value"), 0)
        .when(~is_decimal("value"), 3)
        .when(isnull(parse_id("value")), 2)
        .otherwise(1)
    )
    position_stats = (
        delivery.withColumn("fields", split_csv_line("record"))
        .withColumn("fields", when(size("fields") == size("header"), col("fields")))
        .select(
            "feed",
            "file",
            "fields",
            posexplode("header").alias("position", "column_name"),
        )
        .withColumn("value", value)
        .groupBy("feed", "file", "column_name", "position")
        .agg(F.max(type_rank).alias("width"), count("value").alias("values"))
    )
    first_occurrences = position_stats.groupBy("feed", "file", "column_name").agg(
        *(min_by(name, "position").alias(name) for name in ("width", "values"))
    )
    return (
        first_occurrences.groupBy("feed", "column_name", "width")
        .agg(count("*").alias("file_count"), F.sum("values").alias("value_count"))
        .select(
            "feed",
            "column_name",
            get(type_names, "width").alias("inferred_type"),
            "file_count",
            "value_count",
            get(
                type_names,
                F.max("width").over(Window.partitionBy("feed", "column_name")),
            ).alias("feed_type"),
        )
    )
