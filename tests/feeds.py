"""Builders for small raw feeds. All rows are synthetic, including the deliberately corrupted text."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendtrail.sources.feeds import CHANNELS, FEEDS, HOLDOUTS

DEFAULT_LOAD_DATE = dt.date(2026, 1, 1)
_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_BUNDLE_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "feed": pa.string(), "body": pa.string()}
)

MALFORMED_FILES = [
    (
        "daily_spend",
        "campaign_id,date,spend_usd\r\n1,2026-01-01,2.5\r\n\r\n1,2026-01-01,2.5\r\n,,\r\n\r\n",
    ),
    (
        "daily_spend",
        '\n"spend_usd",export_version,campaign_id\n"1e2",v1,"2"\n$3,v1,2\n3,v1,two\n3,v1\n3,v1,2,\nNaN,,1',
    ),
    ("daily_spend", "campaign_id,date,spend_usd"),
    ("daily_spend", ""),
    ("campaigns", 'campaign_id,campaign_name\n1,"a ""b"", c\\"\n2, pad \n3,""\n'),
    ("campaigns", 'campaign_id,campaign_name\n4,"open\n5,mid"dle\n6,"a"b\n7,a\rb\n \n'),
    ("campaigns", 'campaign_id,"broken\n1,2\n'),
    ("campaigns", 'campaign_id,campaign_name\n8,"' + 'x"",' * 20_000 + '"\n'),
    (
        "customers",
        "user_id,user_id,Signup_date\n5,x,2026-01-01\n99999999999999999999,1,\n",
    ),
    *(
        ("orders", "user_id\n" + "\n".join(map(str, range(num_records))))
        for num_records in (10_000, 20_001)
    ),
    ("returns", "user_id\n1\n"),
]


def day(text):
    return dt.date.fromisoformat(text)


def campaign(
    campaign_id,
    channel="search",
    budget=100.0,
    start=None,
    end=None,
    name="sale",
    loaded=DEFAULT_LOAD_DATE,
):
    return (campaign_id, name, channel, start, end, budget, "traffic", loaded)


def spend(campaign_id, date, amount, loaded=DEFAULT_LOAD_DATE):
    return (campaign_id, date, amount, loaded)


def make_event(
    user_id, campaign_id, event_time, loaded=DEFAULT_LOAD_DATE, device="mobile"
):
    return (user_id, campaign_id, device, "US", "feed", event_time, loaded)


def make_customer(user_id, signup_date, channel="search", loaded=DEFAULT_LOAD_DATE):
    return (user_id, signup_date, channel, loaded)


def order(user_id, date, amount, loaded=DEFAULT_LOAD_DATE):
    return (user_id, date, "mobile", amount, loaded)


def make_assignment(user_id, campaign_id, arm, date, loaded=DEFAULT_LOAD_DATE):
    return (user_id, campaign_id, arm, date, loaded)


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def raw_table(feed, rows):
    columns = {name: _ARROW_TYPES[dtype] for name, dtype in feed.columns.items()}
    return _to_arrow_table(rows, pa.schema({**columns, "load_date": pa.date32()}))


def write_feeds(data_dir, csv_files=(), **rows):
    """Write all raw tables from rows keyed by feed name. ``csv_files`` holds (feed name, file body) pairs."""
    data_dir = Path(data_dir)
    data_dir.mkdir(exist_ok=True)
    for feed in (*FEEDS, HOLDOUTS):
        pq.write_table(
            raw_table(feed, rows.pop(feed.name, [])),
            data_dir / f"{feed.raw_table}.parquet",
        )
    assert not rows, f"unknown feeds: {list(rows)}"
    bundle_rows = [(file_id, *csv_file) for file_id, csv_file in enumerate(csv_files)]
    pq.write_table(
        _to_arrow_table(bundle_rows, _BUNDLE_SCHEMA), data_dir / "csv_files.parquet"
    )
    return str(data_dir)


def append_feed_file(data_dir, feed, table):
    """Append a Parquet part file to a raw table stored as a directory."""
    table_dir = Path(data_dir) / f"{feed.raw_table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_edge_case_feeds(data_dir, seed=1):
    """Write small feeds with frequent nulls, duplicates, ties, malformed strings and boundary values.

    The keys are skewed: one user and one campaign each account for a third of the events.
    """
    rng = random.Random(seed)
    start_date = day("2025-12-01")
    user_ids = [3_000_000_000 + i for i in range(60)] + [-5, 0, 2**63 - 1]
    campaign_ids = [7_000_000_000 + i for i in range(24)] + [-(2**63), 0]
    channels = [
        *CHANNELS,
        *CHANNELS,
        "Search",
        "social ",
        "",
        "Ünïcode",
        "🎁",
        "ﬀ",
        "a > b",
        None,
    ]
    invalid_dates = [
        None,
        "",
        "n/a",
        "2025-11-31",
        "12/24/2025",
        "2026-1-5",
        " 2026-01-05",
        "2026-01-05\n",
        "0000-01-01",
    ]
    invalid_times = [
        None,
        "",
        "2026-01-05",
        "2026-01-05T24:00:00",
        "2026-01-05T10:00:60",
        "2026-01-05T10:00:00Z",
    ]
    outlier_times = [
        "1970-01-01T00:00:00",
        "1969-12-31T23:59:59",
        "1500-03-01T12:00:00",
        "2099-01-01T00:00:00",
    ]
    times_of_day = "00:00:00 00:10:00 10:00:00 10:00:30 10:00:59 10:01:00 10:31:00 11:01:01 23:59:59".split()

    def maybe_replace(value, replacements, probability=0.08):
        return rng.choice(replacements) if rng.random() < probability else value

    def random_date():
        return start_date + dt.timedelta(
            days=rng.choice([rng.randrange(66), rng.randrange(50, 66)])
        )

    def random_date_str():
        return maybe_replace(random_date().isoformat(), invalid_dates)

    def random_load_date():
        return rng.choice(
            [
                day("2025-11-10"),
                min(random_date(), day("2026-02-01")),
                min(random_date(), day("2026-02-01")),
            ]
        )

    def random_amount(unit):
        return maybe_replace(
            unit * rng.randrange(1, 12), [None, math.nan, 0.0, -unit], 0.15
        )

    def random_user_id():
        return maybe_replace(
            maybe_replace(rng.choice(user_ids), user_ids[:1], 0.33), [None, 42, 43]
        )

    def random_campaign_id():
        return maybe_replace(
            maybe_replace(rng.choice(campaign_ids), campaign_ids[:1], 0.33), [None, 99]
        )

    def random_event():
        event_time = maybe_replace(
            f"{random_date()}{rng.choice('TT ')}{rng.choice(times_of_day)}",
            invalid_times + outlier_times,
        )
        segment = (
            rng.choice(values)
            for values in (
                ["mobile", "", None],
                ["US", "us", None],
                ["feed", "feed, top"],
            )
        )
        return (random_user_id(), random_campaign_id(), *segment, event_time)

    def random_arm():
        return maybe_replace(
            rng.choice(["treatment", "treatment", "holdout"]), [None, "", "Holdout"]
        )

    def add_duplicates_and_load_dates(rows):
        return [
            (*row, random_load_date())
            for row in rows + rng.choices(rows, k=len(rows) // 8)
        ]

    def random_campaign(campaign_id):
        name = rng.choice(
            [None, "", " plain ", 'a "big", day\\', "two\r\nlines\n", "雑貨 🎁"]
        )
        return (
            campaign_id,
            name,
            rng.choice(channels),
            random_date_str(),
            random_date_str(),
            random_amount(20.0),
            rng.choice(["a", None]),
        )

    impressions = [random_event() for _ in range(3_000)]
    clicks = rng.sample(impressions, 700) + [random_event() for _ in range(600)]
    campaign_rows = add_duplicates_and_load_dates(
        [
            random_campaign(campaign_id)
            for campaign_id in campaign_ids + rng.choices(campaign_ids, k=12)
        ]
    )
    tied_rows = [
        campaign(campaign_ids[1], budget=budget, loaded=day("2026-02-01"))
        for budget in (math.nan, None, 14.0)
    ]
    return write_feeds(
        data_dir,
        campaigns=campaign_rows + tied_rows,
        daily_spend=add_duplicates_and_load_dates(
            [
                (random_campaign_id(), random_date_str(), random_amount(0.7))
                for _ in range(900)
            ]
        ),
        impressions=add_duplicates_and_load_dates(impressions),
        clicks=add_duplicates_and_load_dates(clicks + 4 * clicks[:15]),
        customers=add_duplicates_and_load_dates(
            [
                (user_id, random_date_str(), rng.choice(channels))
                for user_id in user_ids + rng.choices(user_ids, k=25)
            ]
        ),
        orders=add_duplicates_and_load_dates(
            [
                (
                    maybe_replace(rng.choice(user_ids[::2]), [None, 42]),
                    random_date_str(),
                    rng.choice(["mobile", None]),
                    random_amount(10.1),
                )
                for _ in range(200)
            ]
        ),
        holdouts=add_duplicates_and_load_dates(
            [
                (
                    random_user_id(),
                    random_campaign_id(),
                    random_arm(),
                    random_date_str(),
                )
                for _ in range(1_500)
            ]
        ),
    )
