"""Running totals over tables that are too large for one window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, isnull, lit, spark_partition_id

from spendtrail.functions.columns import ColumnOrName
from spendtrail.operators.combine import union_by_name
from spendtrail.scratch import checkpoint


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum for each entry in ``totals``, from the start of the ``by`` group through the current row.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned evenly and each
    partition is summed independently, offset by the total of the preceding partitions. Only the offsets, one row per
    partition and group, need a window over the whole group.
    """
    # Checkpoint to fix the sampled range boundaries, so that both branches below see the same partitions.
    partitioned = checkpoint(
        df.withColumns(dict(totals))
        .repartitionByRange(*by, *order_by)
        .withColumn("range", spark_partition_id())
    )
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*by, "range")
        .agg(*(F.sum(name).alias(name) for name in totals))
        .withColumns({name: F.sum(name).over(offset_window) for name in totals})
        .withColumn("is_opening", lit(True))
    )
    cumulative_window = (
        Window.partitionBy(*by, "range")
        .orderBy(desc_nulls_last("is_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name(partitioned, offsets)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in totals})
        .where(isnull("is_opening"))
        .drop("range", "is_opening")
    )
