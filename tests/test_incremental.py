"""Merge cost scales with batch size, and an interrupted merge leaves the table unchanged."""

import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from spendtrail.functions.columns import sum_columns
from spendtrail.sources.folders import Folder
from spendtrail.sources.incremental import MergedTable
from spendtrail.sources.literal import create_literal_df
from spendtrail.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal
from tests.feeds import day

SCHEMA = "date date, user_id bigint, amount bigint"
FIRST_DAY = day("2025-12-01")


def make_totals_table(warehouse):
    def aggregate_amounts(df):
        return df.groupBy("date", "user_id").agg(*sum_columns("amount"))

    return MergedTable(warehouse, "totals", SCHEMA, "date", aggregate_amounts)


def test_late_arriving_rows_keep_write_amplification_and_file_count_low(
    spark, tmp_path
):
    table = make_totals_table(Warehouse(spark, location=str(tmp_path)))
    expected = Counter()
    rows_per_file = {}
    historical_dates = [FIRST_DAY + dt.timedelta(offset) for offset in range(5)]
    history = [
        (date, user_id, 1) for date in historical_dates for user_id in range(5_000)
    ]
    batches = [
        [
            (FIRST_DAY + dt.timedelta(35 + batch_index // 6), 50 * batch_index + i, 1)
            for i in range(100)
        ]
        + [
            (date, 7 * batch_index + i, 1)
            for date in historical_dates
            for i in range(3)
        ]
        for batch_index in range(24)
    ]
    for batch_id, rows in enumerate([history, *batches]):
        table.merge(batch_id, create_literal_df(spark, rows, SCHEMA))
        expected.update(row[:2] for row in rows)
        rows_per_file |= {
            path: pq.read_metadata(path).num_rows
            for path in tmp_path.rglob("*.parquet")
        }

    assert_rows_equal(
        table.read(), [(*key, amount) for key, amount in expected.items()]
    )
    assert sum(rows_per_file.values()) - len(history) < 3 * sum(map(len, batches))
    files_per_partition = Counter(
        path.parents[1] for path in tmp_path.rglob("*.parquet")
    )
    assert max(files_per_partition.values()) <= math.log2(len(batches)) + 2


@pytest.mark.parametrize("stopped_load", [0, 1])
def test_merge_failure_before_commit_leaves_table_unchanged(
    spark, monkeypatch, stopped_load
):
    def fail_commit(*_):
        raise OSError("stopped")

    warehouse = Warehouse(spark)
    rows = [(FIRST_DAY, 1, 10), (None, 1, 30)]
    for batch_id in range(3):
        if batch_id == stopped_load:
            uncommitted_df = create_literal_df(
                spark, [(FIRST_DAY, 1, 5), (day("2020-01-01"), 1, 5)], SCHEMA
            )
            with monkeypatch.context() as patch, pytest.raises(OSError):
                patch.setattr(Folder, "write_text", fail_commit)
                make_totals_table(warehouse).merge(batch_id, uncommitted_df)
        assert_rows_equal(
            make_totals_table(warehouse).read(),
            [(*key, batch_id * amount) for *key, amount in rows if batch_id],
        )
        for _ in range(2):
            make_totals_table(warehouse).merge(
                batch_id, create_literal_df(spark, rows, SCHEMA)
            )
    make_totals_table(warehouse).merge(3, create_literal_df(spark, [], SCHEMA))
    assert_rows_equal(
        make_totals_table(warehouse).read(), [(FIRST_DAY, 1, 30), (None, 1, 90)]
    )


def test_read_prunes_partitions_to_requested_dates(spark):
    table = make_totals_table(Warehouse(spark))
    table.merge(
        0,
        create_literal_df(
            spark,
            [(FIRST_DAY + dt.timedelta(offset), 1, 1) for offset in range(9)],
            SCHEMA,
        ),
    )
    (path,) = table.read(
        days_of=create_literal_df(spark, [(FIRST_DAY, 2, 2), (None, 2, 2)], SCHEMA)
    ).inputFiles()
    assert f"={FIRST_DAY}" in path
