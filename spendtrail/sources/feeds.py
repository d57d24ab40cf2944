"""Schemas of the six marketing feeds and readers for their raw Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendtrail.sources.folders import Folder

ID, AMOUNT, TEXT = "bigint", "double", "string"


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a raw source feed. Dates and timestamps are still strings at this stage."""

    name: str
    raw_table: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        """DDL schema of the source columns."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def raw_schema(self) -> str:
        """DDL schema of the source columns plus the date of the nightly load that ingested the row."""
        return f"{self.schema}, load_date date"

    @property
    def silver_table(self) -> str:
        return f"{self.name}_silver"

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast columns to their declared types, e.g. after schema inference. Values that fail to cast become null."""
        for name, data_type in df.dtypes:
            if self.columns.get(name, data_type) != data_type:
                df = df.withColumn(name, df[name].try_cast(self.columns[name]))
        return df

    def columns_of(self, data_type: str) -> list[str]:
        return [
            name
            for name, declared_type in self.columns.items()
            if declared_type == data_type
        ]


_EVENT_COLUMNS = {
    "user_id": ID,
    "campaign_id": ID,
    "device": TEXT,
    "country": TEXT,
    "placement": TEXT,
    "event_ts": TEXT,
}
_CAMPAIGN_COLUMNS = {
    "campaign_id": ID,
    "campaign_name": TEXT,
    "channel": TEXT,
    "start_date": TEXT,
    "end_date": TEXT,
    "budget_usd": AMOUNT,
    "objective": TEXT,
}

CAMPAIGNS = Feed("campaigns", "ad_campaigns", _CAMPAIGN_COLUMNS)
SPEND = Feed(
    "daily_spend", "ad_spend", {"campaign_id": ID, "date": TEXT, "spend_usd": AMOUNT}
)
IMPRESSIONS = Feed("impressions", "ad_impressions", _EVENT_COLUMNS)
CLICKS = Feed("clicks", "ad_clicks", _EVENT_COLUMNS)
CUSTOMERS = Feed(
    "customers",
    "shop_customers",
    {"user_id": ID, "signup_date": TEXT, "first_touch_channel": TEXT},
)
ORDERS = Feed(
    "orders",
    "shop_orders",
    {"user_id": ID, "order_date": TEXT, "device": TEXT, "revenue_usd": AMOUNT},
)
FEEDS = (CAMPAIGNS, SPEND, IMPRESSIONS, CLICKS, CUSTOMERS, ORDERS)
# User arm assignments for campaign lift tests. Only shops that run such tests have this table, and it has no CSV files.
HOLDOUTS = Feed(
    "holdouts",
    "ad_holdouts",
    {"user_id": ID, "campaign_id": ID, "arm": TEXT, "assigned_date": TEXT},
)

# Canonical campaign channels. The feeds may also contain other spellings.
CHANNELS = ("search", "social", "email", "display", "affiliate")


def read_raw(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    """Read ``<source>/<raw table>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(feed.raw_schema).parquet(
        f"{source}/{feed.raw_table}.parquet"
    )


def stream_raw(
    spark: SparkSession, source: str, feed: Feed, max_bytes_per_batch: int
) -> DataFrame:
    """Read a raw table as a stream that picks up new files."""
    name = f"{feed.raw_table}.parquet"
    reader = spark.readStream.schema(feed.raw_schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    if Folder(spark, f"{source}/{name}").is_file():
        # The file source can only monitor a directory, so read a single-file table from its parent with a glob filter.
        return reader.option("pathGlobFilter", name).parquet(str(source))
    return reader.parquet(f"{source}/{name}")
