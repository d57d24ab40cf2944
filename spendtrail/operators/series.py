"""Gap filling for sparse daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lead, lit, when

from spendtrail.functions.columns import all_not_null
from spendtrail.functions.dates import explode_date_range


def billed_date() -> Column:
    """Return ``date`` if the row has a non-null ``spend_usd``, otherwise null."""
    return when(all_not_null("spend_usd"), col("date"))


def fill_billed_days(
    daily: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Fill date gaps in each series, setting missing measures to 0.

    Each series runs from its first billed date to ``through`` (default: its last billed date). Rows outside that range
    are dropped. ``daily`` must have a ``spend_usd`` column and at most one row per series and date.
    The result stays partitioned by series, so downstream windows on the same keys need no shuffle.
    """
    series_window = Window.partitionBy(*by)
    end_date = F.max(billed_date()).over(series_window) if through is None else through
    fill_end_date = coalesce(
        date_sub(lead("date").over(series_window.orderBy("date")), 1), "last"
    )
    is_original_row = col("day") == col("date")
    return (
        daily.withColumns(
            {"first": F.min(billed_date()).over(series_window), "last": end_date}
        )
        .where(col("date").between(col("first"), col("last")))
        .withColumn("until", fill_end_date)
        .withColumn("day", explode_date_range("date", "until"))
        .select(
            *by,
            col("day").alias("date"),
            *(
                coalesce(when(is_original_row, col(name)), lit(0)).alias(name)
                for name in measures
            ),
        )
    )
