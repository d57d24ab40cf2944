"""Strict parsers for string fields in the feeds. Malformed input returns null instead of raising an error.

Spark's casts accept far more than the feeds allow (``2025-1-3``, padding, zone offsets, ``NaN``), so the format is
validated first and the cast then validates the value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_seconds, unix_timestamp, when

_INTEGER_PATTERN = r"^-?\d++\z"
_DECIMAL_PATTERN = r"^[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\z"
# Matches an RFC 4180 CSV field. Possessive quantifiers prevent a stack overflow on very long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _parse_fixed_width(
    column: str, width: int, separators: dict[int, str], data_type: str
) -> Column:
    """Cast strings that have the given width and separators, start with a year >= 0001 and end in a digit.

    After these checks, the cast accepts only the fully zero-padded format. This runs on every log row, and comparing
    individual bytes is several times faster than a regular expression.
    """

    def byte_at(position: int) -> str:
        return f"substr(binary(`{column}`), {position}, 1)"

    checks = [
        f"octet_length(`{column}`) = {width}",
        f"`{column}` >= '0001'",
        f"{byte_at(width)} >= binary('0') AND {byte_at(width)} <= binary('9')",
    ]
    for position, allowed in separators.items():
        checks.append(
            " OR ".join(
                f"{byte_at(position)} = binary('{character}')" for character in allowed
            )
        )
    return expr(
        f"if(({') AND ('.join(checks)}), try_cast(`{column}` AS {data_type}), NULL)"
    )


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _parse_fixed_width(column, 10, {5: "-", 8: "-"}, "date")


def _parse_timestamp_ntz(column: str) -> Column:
    return _parse_fixed_width(column, 19, {5: "-", 11: "T ", 17: ":"}, "timestamp_ntz")


def parse_timestamp(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (space or ``T`` separator) as UTC, regardless of the session's time zone."""
    return timestamp_seconds(unix_timestamp(_parse_timestamp_ntz(column)))


def parse_timestamp_date(column: str) -> Column:
    """Return the UTC date of a string in the format accepted by :func:`parse_timestamp`."""
    return _parse_timestamp_ntz(column).cast("date")


def parse_id(column: str) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return when(col(column).rlike(_INTEGER_PATTERN), col(column).try_cast("bigint"))


def is_decimal(column: str) -> Column:
    """Check whether a string is a decimal number with an optional exponent."""
    return col(column).rlike(_DECIMAL_PATTERN)


def parse_amount(column: str) -> Column:
    """Parse a decimal number as a finite double."""
    amount = col(column).try_cast("double")
    return when(is_decimal(column) & (F.abs(amount) < math.inf), amount)


def split_csv_line(column: str) -> Column:
    """Split a CSV line into unquoted fields, or return null for invalid quoting. Quote-free lines skip the regex."""
    return expr(f"""
        CASE WHEN NOT contains(`{column}`, '"') THEN split(`{column}`, ',')
             WHEN `{column}` RLIKE r'^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\\z' THEN transform(
                 regexp_extract_all(`{column}` || ',', r'({_CSV_FIELD_PATTERN}),'),
                 field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
        END""")
