"""Incremental Parquet tables with exactly-once loads whose cost scales with load size rather than table size.

A load is a nightly delivery or a micro-batch, identified by an increasing ID. Every step is safe to retry after an
interruption. Each table expects a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, from_json, lit
from pyspark.sql.types import StructType

from spendtrail.operators.combine import prefilter_by_keys, union_by_name
from spendtrail.scratch import checkpoint
from spendtrail.sources.folders import Folder, Revisions
from spendtrail.sources.literal import create_literal_df
from spendtrail.sources.warehouse import Warehouse, partitioned_writer

# An existing delta is compacted into a new one unless it has more than this many times the new delta's rows.
_GROWTH_FACTOR = 2

# Maps each day to its active slots, and each slot to its input row count.
Slots = dict[str, dict[str, int]]


def read_if_present(folder: Folder, schema: str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist yet."""
    if not folder.exists():
        return create_literal_df(folder.spark, [], schema)
    return folder.spark.read.schema(schema).parquet(folder.path)


class AppendOnlyTable:
    """A small append-only table. Each append writes a single file, so it is atomic."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        self._spark = warehouse.spark
        self._schema = schema
        self._folder = Folder(self._spark, warehouse.path(name))

    def add(self, rows: Sequence[tuple]) -> None:
        create_literal_df(self._spark, rows, self._schema).coalesce(1).write.parquet(
            self._folder.path, mode="append"
        )

    def read(self) -> DataFrame:
        return read_if_present(self._folder, self._schema)


class MergedTable:
    """A merge-on-read table that stores each load as one delta per day partition.

    ``combine`` reduces any mix of existing and new rows to the rows to store. It must not merge rows that differ in the
    date column ``by_day``; without that column the table has one partition. Without ``combine``, rows are stored as is.

    A new delta is compacted with same-day deltas that are not much larger. A day of n rows thus has at most log2(n) + 1
    deltas, a row is rewritten O(log n) times, and a few late rows never rewrite a large partition. Each delta is stored
    in a numbered slot. A load writes only to inactive slots and then commits the list of active ones, so a failure
    before the commit leaves the table unchanged. Later loads overwrite inactive slots.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        by_day: str | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = warehouse.spark
        self.schema = StructType.fromDDL(schema)
        self.folder = Folder(self.spark, warehouse.path(name))
        self._day = (
            coalesce(col(by_day).cast("string"), lit("none")) if by_day else lit("all")
        )
        self._combine = combine
        self._commits = Folder(self.spark, warehouse.path(f"{name}_commits"))
        self.last_load, slots_json = Revisions(self._commits).newest()
        self._slots: Slots = json.loads(slots_json or "{}")

    def read(self, days_of: DataFrame | None = None) -> DataFrame:
        """Read the committed rows, optionally pruned to the days in ``days_of``. No other directories are listed."""
        days = set(self._slots)
        if days and days_of is not None:
            days &= set(self._rows_per_day(days_of))
        days_to_merge = {day for day in days if len(self._slots[day]) > 1}
        compacted_df, deltas_df = (
            self._read((day, slot) for day in subset for slot in self._slots[day])
            for subset in (days - days_to_merge, days_to_merge)
        )
        return (
            union_by_name(compacted_df, self._folded(deltas_df))
            if days_to_merge
            else compacted_df
        )

    def merge(self, load_id: int, df: DataFrame) -> None:
        """Merge a load into the table. Do nothing if this load or a later one is already committed."""
        if load_id > self.last_load:
            self.commit(load_id, self.prepare(df))

    def prepare(self, df: DataFrame) -> Slots:
        """Stage a load without making it visible to readers, and return the slots to ``commit``."""
        if self._slots:
            return self._add_deltas(checkpoint(self._folded(df)))
        # There are no existing deltas to compact, so the rows can be counted after the write.
        self._write(self._folded(df), {})
        staged_df = self._read(
            (name.removeprefix("day="), "0")
            for name in self.folder.names()
            if "day=" in name
        )
        return {
            day: {"0": count} for day, count in self._rows_per_day(staged_df).items()
        }

    def commit(self, load_id: int, slots: Slots) -> None:
        """Commit the most recently staged rows, making them visible to readers."""
        self._commits.write_text(str(load_id), json.dumps(slots))
        self._slots, self.last_load = slots, load_id

    def append_unseen(self, load_id: int, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows whose ``keys`` are not in the table yet. Matching is null-safe; equal keys must share a day."""
        if self._slots:
            df = checkpoint(df)
            existing_df = prefilter_by_keys(self.read(days_of=df), df.select(*keys))
            join_conditions = [expr(f"new.{key} <=> seen.{key}") for key in keys]
            df = df.alias("new").join(
                existing_df.alias("seen"), join_conditions, "left_anti"
            )
        self.merge(load_id, df)

    def _add_deltas(self, changes_df: DataFrame) -> Slots:
        """Write one delta for each day in ``changes_df`` and return the updated active slots."""
        slots = dict(self._slots)
        target_slots = {}
        deltas_to_compact = []
        for day, row_count in self._rows_per_day(changes_df).items():
            active_slots = dict(slots.get(day, {}))
            target_slots[day] = next(
                str(slot)
                for slot in range(len(active_slots) + 1)
                if str(slot) not in active_slots
            )
            while (
                active_slots
                and active_slots[smallest := min(active_slots, key=active_slots.get)]
                <= _GROWTH_FACTOR * row_count
            ):
                row_count += active_slots.pop(smallest)
                deltas_to_compact.append((day, smallest))
            slots[day] = active_slots | {target_slots[day]: row_count}
        self._write(
            (
                self._folded(union_by_name(changes_df, self._read(deltas_to_compact)))
                if deltas_to_compact
                else changes_df
            ),
            target_slots,
        )
        return slots

    def _folded(self, df: DataFrame) -> DataFrame:
        return self._combine(df).select(*self.schema.names).to(self.schema)

    def _rows_per_day(self, df: DataFrame) -> dict[str, int]:
        return dict(df.groupBy(self._day.alias("day")).count().collect())

    def _read(self, deltas: Iterable[tuple[str, str]]) -> DataFrame:
        paths = sorted(
            f"{self.folder.path}/day={day}/slot={slot}" for day, slot in deltas
        )
        if not paths:
            return create_literal_df(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, slot_by_day: dict[str, str]) -> None:
        """Overwrite one slot for each day in ``df``. The initial load uses slot 0 and replaces any earlier attempt."""
        slot = from_json(lit(json.dumps(slot_by_day)), "map<string, string>")[
            col("day")
        ]
        output_df = df.withColumn("day", self._day).withColumn(
            "slot", coalesce(slot, lit("0"))
        )
        writer = partitioned_writer(output_df, ["day", "slot"]).mode("overwrite")
        writer.option(
            "partitionOverwriteMode", "dynamic" if self._slots else "static"
        ).parquet(self.folder.path)
