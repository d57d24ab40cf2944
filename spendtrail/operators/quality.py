"""Data quality checks for the feeds: validation rules, late-arriving data and the resulting KPI restatements."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from spendtrail.functions.columns import any_of, all_not_null
from spendtrail.functions.numeric import cents, is_valid_amount
from spendtrail.functions.parsing import parse_date, parse_timestamp_date
from spendtrail.operators.combine import (
    join_dimension,
    prefilter_by_keys,
    union_by_name,
)
from spendtrail.operators.kpis import MEASURES
from spendtrail.sources.feeds import (
    AMOUNT,
    CAMPAIGNS,
    CLICKS,
    CUSTOMERS,
    ID,
    IMPRESSIONS,
    ORDERS,
    SPEND,
    Feed,
)

# Each feed's date and timestamp columns, mapped to the function that parses them as dates.
_DATE_PARSERS: dict[Feed, dict[str, Callable[[str], Column]]] = {
    CAMPAIGNS: {"start_date": parse_date, "end_date": parse_date},
    SPEND: {"date": parse_date},
    IMPRESSIONS: {"event_ts": parse_timestamp_date},
    CLICKS: {"event_ts": parse_timestamp_date},
    CUSTOMERS: {"signup_date": parse_date},
    ORDERS: {"order_date": parse_date},
}
# Referential integrity: each dimension's primary key, and the dimension that each fact feed references.
_PRIMARY_KEYS = {CAMPAIGNS: "campaign_id", CUSTOMERS: "user_id"}
_REFERENCED_FEEDS = {
    SPEND: CAMPAIGNS,
    IMPRESSIONS: CAMPAIGNS,
    CLICKS: CAMPAIGNS,
    ORDERS: CUSTOMERS,
}
_UNKNOWN_ID_RULE = {CAMPAIGNS: "unknown_campaign", CUSTOMERS: "unknown_customer"}


def _parse_date_columns(feed: Feed) -> list[Column]:
    return [parser(name) for name, parser in _DATE_PARSERS[feed].items()]


def _record_to_json(feed: Feed) -> Column:
    return to_json(struct(*feed.columns), {"ignoreNullFields": "false"})


def _row_failure_conditions(feed: Feed) -> dict[str, Column]:
    """Map each of a feed's row-level rules to its failure condition."""
    conditions = {
        "missing_id": ~all_not_null(*feed.columns_of(ID)),
        "bad_date": any_of(map(isnull, _parse_date_columns(feed))),
    }
    for amount_col in feed.columns_of(AMOUNT):
        conditions["bad_amount"] = ~is_valid_amount(amount_col).eqNullSafe(True)
    if dimension := _REFERENCED_FEEDS.get(feed):
        conditions[_UNKNOWN_ID_RULE[dimension]] = all_not_null(
            _PRIMARY_KEYS[dimension]
        ) & isnull("is_listed")
    return conditions


def _failure_counts_by_rule(feed: Feed) -> dict[str, Column]:
    """Map each of a feed's rules to the number of a distinct record's ``copies`` that fail it."""
    copies = col("copies")
    failure_counts = {
        rule: when(condition, copies)
        for rule, condition in _row_failure_conditions(feed).items()
    }
    failure_counts["repeated_row"] = copies - 1
    if feed in _PRIMARY_KEYS:
        failure_counts["repeated_id"] = copies - (
            struct(*feed.columns) == col("first_listing")
        ).cast("int")
    return failure_counts


def find_failing_rows(feed: Feed, raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per distinct ``record`` of a raw feed and ``rule`` that it fails.

    ``failed_rows`` counts the record's failing copies, and the two load dates give its first and last arrival.
    Duplicates are detected by hash, so full rows are shuffled and compared only if they are invalid or share a hash.
    """
    hash_cols = [_PRIMARY_KEYS[feed]] if feed in _PRIMARY_KEYS else feed.columns
    df = raw_feeds[feed].withColumn("row_hash", xxhash64(*hash_cols))
    duplicate_hashes = (
        df.groupBy("row_hash").count().where(col("count") > 1).select("row_hash")
    )
    if dimension := _REFERENCED_FEEDS.get(feed):
        key = _PRIMARY_KEYS[dimension]
        df = join_dimension(
            df,
            raw_feeds[dimension].select(key, lit(True).alias("is_listed")).distinct(),
            key,
        )
    candidates = prefilter_by_keys(
        df, duplicate_hashes, unless=any_of(_row_failure_conditions(feed).values())
    )
    records = candidates.groupBy(*df.drop("load_date", "row_hash").columns).agg(
        F.count("*").alias("copies"),
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
    )
    if key := _PRIMARY_KEYS.get(feed):
        records = join_dimension(
            records, _get_first_per_duplicate_id(feed, raw_feeds[feed], key), key
        )
    failure_counts = _failure_counts_by_rule(feed)
    results = [
        struct(lit(rule).alias("rule"), count.alias("failed_rows"))
        for rule, count in failure_counts.items()
    ]
    return (
        records.where(any_of(count > 0 for count in failure_counts.values()))
        .select("*", inline(array(*results)))
        .where(col("failed_rows") > 0)
        .select(
            lit(feed.raw_table).alias("table_name"),
            "rule",
            _record_to_json(feed).alias("record"),
            "failed_rows",
            "first_load_date",
            "last_load_date",
        )
    )


def _get_first_per_duplicate_id(feed: Feed, df: DataFrame, key: str) -> DataFrame:
    earliest_record = F.min(struct("load_date", struct(*feed.columns).alias("record")))[
        "record"
    ]
    first_records = df.groupBy(key).agg(
        earliest_record.alias("first_listing"), F.count("*").alias("listings")
    )
    return first_records.where(col("listings") > 1).drop("listings")


def count_rule_failures(
    raw_feeds: Mapping[Feed, DataFrame], quarantine: DataFrame
) -> DataFrame:
    """Count quarantined rows per table and rule, including rules with no failures."""
    checks = (
        df.agg(F.count("*").alias("total_rows")).select(
            lit(feed.raw_table).alias("table_name"),
            explode(lit(list(_failure_counts_by_rule(feed)))).alias("rule"),
            "total_rows",
            lit(0).alias("failed_rows"),
        )
        for feed, df in raw_feeds.items()
    )
    return (
        union_by_name(*checks, quarantine.select("table_name", "rule", "failed_rows"))
        .groupBy("table_name", "rule")
        .agg(
            F.max("total_rows").alias("total_rows"),
            F.sum("failed_rows").alias("failed_rows"),
        )
    )


def late_arrival_profile(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each raw feed's rows by the delay in days from event date to load date (null for unparseable dates).

    ``cumulative_share`` is the fraction of rows with a valid date that arrived within that delay.
    """
    delays = (
        df.select(
            lit(feed.raw_table), datediff("load_date", _parse_date_columns(feed)[0])
        ).toDF("table_name", "delay_days")
        for feed, df in raw_feeds.items()
    )
    window = Window.partitionBy("table_name")
    dated_count = F.sum(when(all_not_null("delay_days"), col("row_count")))
    return (
        union_by_name(*delays)
        .groupBy("table_name", "delay_days")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "cumulative_share",
            dated_count.over(window.orderBy("delay_days")) / dated_count.over(window),
        )
    )


def kpi_restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows that differ between two versions of the channel-day table. Amounts are compared in whole cents."""
    versions = (
        df.select(
            "date",
            "channel",
            *(col(name).alias(f"{version}_{name}") for name in MEASURES),
        )
        for version, df in (("old", old), ("new", new))
    )
    measure_cols = [
        f"{version}_{name}" for name in MEASURES for version in ("old", "new")
    ]

    def has_changed(name: str) -> Column:
        normalize = cents if name.endswith("_usd") else col
        return ~normalize(f"old_{name}").eqNullSafe(normalize(f"new_{name}"))

    change_kind = (
        when(isnull("old_clicks"), "added")
        .when(isnull("new_clicks"), "removed")
        .when(any_of(has_changed(name) for name in MEASURES), "revised")
    )
    return (
        union_by_name(*versions)
        .groupBy("date", "channel")
        .agg(*(F.max(name).alias(name) for name in measure_cols))
        .select("date", "channel", change_kind.alias("change_kind"), *measure_cols)
        .where(all_not_null("change_kind"))
    )
