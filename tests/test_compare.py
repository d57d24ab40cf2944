"""Test that the shared row comparison helper detects every kind of mismatch."""

import pytest

from spendtrail.sources.literal import create_literal_df
from tests.compare import assert_rows_equal

ROWS = [("a", 0.3), ("a", 0.3), (None, None)]


@pytest.fixture
def rows(spark):
    return create_literal_df(spark, ROWS, "name string, amount double")


def test_ignores_row_order_and_floating_point_error(rows):
    assert_rows_equal(rows, [(None, None), ("a", 0.1 + 0.2), ("a", 0.3)])


@pytest.mark.parametrize(
    "expected",
    [
        ROWS[1:],
        [*ROWS, ROWS[0]],
        [*ROWS[:2], (None, 0)],
        [*ROWS[:2], ("", None)],
        [("a", 0.301), *ROWS[1:]],
    ],
)
def test_detects_mismatched_duplicate_counts_nulls_and_values(rows, expected):
    with pytest.raises(AssertionError):
        assert_rows_equal(rows, expected)
