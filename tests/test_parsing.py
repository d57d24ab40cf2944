"""Tests that the string parsers match strict Python parsers on synthetic, often deliberately malformed input."""

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, overlay

from spendtrail.functions.dates import explode_int_range
from spendtrail.functions.parsing import (
    parse_amount,
    parse_date,
    parse_id,
    parse_timestamp,
    parse_timestamp_date,
)
from spendtrail.sources.literal import create_literal_df
from tests.compare import to_tuples


def read(spark, texts, *parsers):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return to_tuples(df.select(*(parser("text") for parser in parsers)))


def parse_iso_strict(text, pattern, target_type):
    try:
        return (
            target_type.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


@st.composite
def nearly_times(draw):
    text = draw(st.datetimes()).isoformat(draw(st.sampled_from("T ")), "seconds")[
        : draw(st.sampled_from([10, 19]))
    ]
    start = draw(st.integers(0, len(text)))
    return (
        text[:start]
        + draw(st.text("0369 -:TZ+.\n٣", max_size=2))
        + text[start + draw(st.integers(0, 2)) :]
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(nearly_times(), min_size=30, max_size=60))
def test_dates_and_timestamps_are_parsed_strictly(spark, texts):
    for text, row in zip(
        texts,
        read(spark, texts, parse_date, parse_timestamp, parse_timestamp_date),
        strict=True,
    ):
        ts = parse_iso_strict(
            text, r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d", dt.datetime
        )
        assert row == (
            parse_iso_strict(text, r"\d{4}-\d\d-\d\d", dt.date),
            ts,
            ts and ts.date(),
        ), text


def test_parsers_accept_only_valid_strings_after_up_to_three_substitutions(spark):
    patterns = {
        "2025-11-03": r"\d{4}-\d\d-\d\d",
        "2025-11-03T10:20:30": r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d",
    }
    for (valid_text, pattern), parser in zip(
        patterns.items(), (parse_date, parse_timestamp)
    ):
        mutations_df = spark.range(1).select(
            lit(valid_text).alias("text"), lit(1).alias("at")
        )
        for _ in range(3):
            mutations_df = (
                mutations_df.withColumn(
                    "at", explode_int_range(col("at"), len(valid_text))
                )
                .withColumn("character", explode(lit(list("01 -:TZ+.\n"))))
                .withColumn("text", overlay("text", "character", "at"))
            )
        is_valid = (
            col("text").rlike(f"^(?!0000){pattern}$")
            & col("text").try_cast("timestamp_ntz").isNotNull()
        )
        assert mutations_df.where(parser("text").isNotNull() != is_valid).take(5) == []


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_timestamps_are_parsed_as_utc_even_in_dst_gap(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    assert read(
        spark, ["2025-03-09T02:30:00"], parse_timestamp, parse_timestamp_date
    ) == [(dt.datetime(2025, 3, 9, 2, 30), dt.date(2025, 3, 9))]


def test_parses_ids_and_amounts(spark):
    invalid_texts = [
        "",
        " 1",
        "1\n",
        "$14.20",
        "1,000",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1",
        "٣",
    ]
    expected = {
        "007": (7, 7.0),
        "-9223372036854775808": (-(2**63), -(2.0**63)),
        "9223372036854775808": (None, 2.0**63),
        "1.0": (None, 1.0),
        "-.5e1": (None, -5.0),
        **dict.fromkeys(invalid_texts, (None, None)),
    }
    assert read(spark, expected, parse_id, parse_amount) == list(expected.values())
