"""Test CSV ingestion, schema inference and export. File contents are synthetic and intentionally malformed."""

import csv
import io
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from spendtrail.functions.parsing import split_csv_line
from spendtrail.operators.cleaning import clean_daily_spend
from spendtrail.plans import ingest
from spendtrail.sources.csv_tables import read_csv, write_csv
from spendtrail.sources.feeds import AMOUNT, CAMPAIGNS, FEEDS
from spendtrail.sources.literal import create_literal_df
from spendtrail.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, to_tuples
from tests.feeds import MALFORMED_FILES, day, write_feeds
from tests.plain_csv import DECIMAL_PATTERN, read_bundled_files, load, read_id, split


@pytest.fixture(scope="module")
def broken_feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("broken"), csv_files=MALFORMED_FILES)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(st.text('a,""\\ 🎁', max_size=9), min_size=40, max_size=80))
def test_line_splitting_follows_csv_standard(spark, lines):
    lines_df = create_literal_df(spark, [(line,) for line in lines], "line string")
    assert to_tuples(lines_df.select(split_csv_line("line"))) == [
        (split(line),) for line in lines
    ]


@pytest.mark.parametrize("feeds", ["sample_feeds", "broken_feeds"])
def test_bronze_load_matches_reference_reader(spark, request, feeds):
    source = request.getfixturevalue(feeds)
    warehouse = Warehouse(spark)
    profile_df = ingest.load_bronze_tables(spark, source, warehouse.namespace)
    expected = []
    for feed in FEEDS:
        valid_rows, rejected_rows = load(source, feed)
        assert_rows_equal(warehouse.table(feed.name), valid_rows)
        assert_rows_equal(
            warehouse.table(f"{feed.name}_rejected", ["file", "record"]), rejected_rows
        )
        for position, (name, dtype) in enumerate(feed.columns.items()):
            values = [row[position] for row in valid_rows if row[position] is not None]
            total = sum(values) if values and dtype == AMOUNT else None
            expected.append(
                (
                    feed.name,
                    name,
                    len(valid_rows),
                    len(rejected_rows),
                    len(values),
                    len(set(values)),
                    total,
                )
            )
    assert_rows_equal(profile_df, expected)


def test_load_overwrites_rows_and_schema_and_records_rejection_reasons(
    spark, broken_feeds
):
    warehouse = Warehouse(spark)
    warehouse.overwrite_table("daily_spend", spark.range(50))
    ingest.load_bronze_tables(spark, broken_feeds, warehouse.namespace)
    assert_rows_equal(
        warehouse.table("daily_spend"),
        2 * [(1, "2026-01-01", 2.5)] + [(None, None, None), (2, None, 100)],
    )
    assert dict(
        warehouse.table("daily_spend_rejected", ["record", "reason"]).collect()
    ) == {
        "$3,v1,2": "bad_amount",
        "NaN,,1": "bad_amount",
        "3,v1,two": "bad_id",
        "3,v1": "field_count",
        "3,v1,2,": "field_count",
    }


def test_loads_csv_files_until_first_missing_feed(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    campaign_records = "".join(f'{i},"name, {i}"\r\n' for i in range(1_000))
    (tmp_path / "campaigns.csv").write_bytes(
        f"\ufeffcampaign_id,campaign_name\r\n{campaign_records}".encode()
    )
    (tmp_path / "daily_spend").mkdir()
    for i, (_, body) in enumerate(MALFORMED_FILES[:4]):
        (tmp_path / "daily_spend" / f"{i}.csv").write_bytes(body.encode())
    (tmp_path / "orders.csv").write_text("user_id\n1\n")
    warehouse = Warehouse(spark)

    with pytest.raises(AnalysisException, match="impressions"):
        ingest.load_bronze_tables(spark, str(tmp_path), warehouse.namespace)

    names_df = warehouse.table("campaigns", ["campaign_id", "campaign_name"])
    assert_rows_equal(names_df, [(i, f"name, {i}") for i in range(1_000)])
    assert (
        warehouse.table("daily_spend").count(),
        warehouse.table("daily_spend_rejected").count(),
    ) == (4, 5)
    assert not spark.catalog.tableExists(f"{warehouse.namespace}.orders")


@pytest.mark.parametrize("feeds", ["sample_feeds", "broken_feeds", "empty_feeds"])
def test_inferred_types_match_reference_reader(spark, request, feeds):
    source = request.getfixturevalue(feeds)
    types = ["empty", "bigint", "double", "string"]
    file_counts = Counter()
    value_counts = Counter()
    max_type_rank = defaultdict(int)
    for _, feed, header, lines in read_bundled_files(source):
        records = [
            fields
            for fields in map(split, lines)
            if header and fields and len(fields) == len(header)
        ]
        for name in set(header or []):
            raw_values = [
                text for fields in records if (text := fields[header.index(name)])
            ]
            type_ranks = (
                (
                    1
                    if read_id(text) is not None
                    else 2 if re.fullmatch(DECIMAL_PATTERN, text) else 3
                )
                for text in raw_values
            )
            type_rank = max(type_ranks, default=0)
            file_counts[feed, name, types[type_rank]] += 1
            value_counts[feed, name, types[type_rank]] += len(raw_values)
            max_type_rank[feed, name] = max(max_type_rank[feed, name], type_rank)
    expected = [
        (*key, file_counts[key], value_counts[key], types[max_type_rank[key[:2]]])
        for key in file_counts
    ]
    assert_rows_equal(ingest.infer_csv_schemas(spark, source), expected)


@pytest.mark.parametrize("feeds", ["sample_feeds", "awkward_feeds", "empty_feeds"])
def test_export_overwrites_previous_export_and_preserves_all_rows(
    spark, request, tmp_path, feeds
):
    source = request.getfixturevalue(feeds)
    ingest.export_feeds_csv(
        spark, request.getfixturevalue("awkward_feeds"), str(tmp_path)
    )
    round_trip_df = ingest.export_feeds_csv(spark, source, str(tmp_path))
    for feed in FEEDS:
        raw_rows = to_tuples(
            pq.read_table(
                Path(source) / f"{feed.raw_table}.parquet", columns=list(feed.columns)
            )
        )
        if feed is CAMPAIGNS:
            assert_rows_equal(
                round_trip_df,
                [
                    tuple(None if value == "" else value for value in row)
                    for row in raw_rows
                ],
            )
        exported_rows = []
        for path in (tmp_path / feed.name).glob("*.csv"):
            header, *records = csv.reader(
                io.StringIO(path.read_bytes().decode(), newline=""), strict=True
            )
            assert header == list(feed.columns)
            exported_rows += records
        non_amount_positions = [
            position
            for position, dtype in enumerate(feed.columns.values())
            if dtype != AMOUNT
        ]
        assert Counter(
            tuple(row[i] for i in non_amount_positions) for row in exported_rows
        ) == Counter(
            tuple("" if row[i] is None else str(row[i]) for i in non_amount_positions)
            for row in raw_rows
        )


def test_infers_types_from_csv_files(spark, tmp_path):
    for feed in FEEDS:
        (tmp_path / f"{feed.name}.csv").write_text(
            "a,b\n1,1.5\n" if feed is CAMPAIGNS else "a\n"
        )
    expected_header_only = [
        (feed.name, "a", "empty", 1, 0, "empty")
        for feed in FEEDS
        if feed is not CAMPAIGNS
    ]
    expected_campaigns = [
        ("campaigns", "a", "bigint", 1, 1, "bigint"),
        ("campaigns", "b", "double", 1, 1, "double"),
    ]
    assert_rows_equal(
        ingest.infer_csv_schemas(spark, str(tmp_path)),
        expected_campaigns + expected_header_only,
    )


@pytest.mark.parametrize("name", ["notes.txt", "part-0.snappy.parquet"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / name).exists()


def test_round_trip_preserves_special_characters_and_infers_types(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        '""',
        "end\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "\n",
        " ",
        " pad ",
        "#1",
        "null",
        "\\N",
        "é🎁",
    ]
    rows = [(text, 2**40 + i, i / 4) for i, text in enumerate(texts)]
    write_csv(
        create_literal_df(spark, rows, "text string, id bigint, amount double"),
        str(tmp_path),
    )
    round_trip_df = read_csv(spark, str(tmp_path))
    assert round_trip_df.dtypes == [
        ("text", "string"),
        ("id", "bigint"),
        ("amount", "double"),
    ]
    assert_rows_equal(round_trip_df, rows)


@pytest.mark.parametrize(
    "schema", [None, "campaign_id string, date string, spend_usd string"]
)
def test_cleaning_casts_inferred_or_string_columns_to_declared_types(
    spark, tmp_path, schema
):
    (tmp_path / "spend.csv").write_text(
        "campaign_id,date,spend_usd\n1,2026-01-05,50\n2,2026-01-05,-1\n"
    )
    cleaned_df = clean_daily_spend(read_csv(spark, str(tmp_path), schema))
    assert cleaned_df.dtypes == [
        ("campaign_id", "bigint"),
        ("date", "date"),
        ("spend_usd", "double"),
    ]
    assert_rows_equal(cleaned_df, [(1, day("2026-01-05"), 50)])
