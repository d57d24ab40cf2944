"""Helpers for comparing a job's output with its SQL definition or a plain Python reference implementation."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql.pandas.types import from_arrow_type

from spendtrail.definitions import build_job_sql
from spendtrail.sources.feeds import FEEDS, HOLDOUTS


@contextmanager
def changed_settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(source, query):
    """Run a DuckDB query over the raw tables in ``source`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in (
            Path(source) / f"{feed.raw_table}.parquet" for feed in (*FEEDS, HOLDOUTS)
        ):
            if path.exists():
                # Read via Arrow: DuckDB's own Parquet reader infers from the column statistics that there are no NaNs.
                connection.register(path.stem, ds.dataset(path))
        return pa.table(connection.sql(query))


def get_reference_rows(source, job_name):
    """Run a job's SQL definition and return the rows as dictionaries."""
    return run_sql(source, build_job_sql(job_name)).to_pylist()


def _column_to_list(column):
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    ).to_pylist()


def to_tuples(table):
    """Return the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*map(_column_to_list, table.columns)))


def _sort_key(row):
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _coerce_value(value, data_type):
    return float(value) if data_type == "double" and value is not None else value


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the DataFrame ``actual`` matches the ``expected`` tuples, ignoring order but counting duplicates."""
    types = [data_type for _, data_type in actual.dtypes]
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(map(tuple, expected))
    # Exact matches are removed first; only the remaining rows are paired and compared within the tolerance.
    missing_rows = (
        tuple(_coerce_value(*pair) for pair in zip(row, types, strict=True))
        for row in (expected_counts - actual_counts).elements()
    )
    actual, expected = sorted(
        (actual_counts - expected_counts).elements(), key=_sort_key
    ), sorted(missing_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{actual_counts.total()} rows instead of {expected_counts.total()}"


def assert_matches_reference(result_df, source, job_name):
    expected = run_sql(source, build_job_sql(job_name))
    assert result_df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_rows_equal(result_df, to_tuples(expected))


def area_under_roc(scores, labels):
    """Compute ROC AUC: the probability that a positive example outranks a negative one, with ties counting as half."""
    ranks = pd.Series(list(scores)).rank()
    is_positive = pd.Series(list(labels)) == 1
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )
