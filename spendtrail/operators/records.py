"""Deduplication and version history for campaign and customer records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, row_number, struct

# Tie-breakers for records of one campaign within the same load, compared in descending order with nulls last.
_CAMPAIGN_ATTRIBUTES = (
    "budget_usd",
    "end_date",
    "start_date",
    "channel",
    "objective",
    "campaign_name",
)


def latest_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return the record with the latest ``load_date`` for each campaign.

    Every attribute is used as a tie-breaker, so the result is deterministic regardless of input order.
    """
    return _deduplicate_by_precedence(
        campaigns, ["campaign_id"], ["load_date", *_CAMPAIGN_ATTRIBUTES]
    )


def campaign_history(campaigns: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each campaign, with validity ranges based on load date.

    ``valid_until`` is the first day of the next version, and null for the current one. Redelivering an unchanged
    record does not create a new version.
    """
    campaign_window = Window.partitionBy("campaign_id").orderBy("load_date")
    attributes = struct(*_CAMPAIGN_ATTRIBUTES)
    return (
        _deduplicate_by_precedence(
            campaigns, ["campaign_id", "load_date"], _CAMPAIGN_ATTRIBUTES
        )
        .withColumn(
            "is_change", ~attributes.eqNullSafe(lag(attributes).over(campaign_window))
        )
        .where("is_change")
        .select(
            *campaigns.drop("load_date").columns,
            row_number().over(campaign_window).alias("version"),
            col("load_date").alias("valid_from"),
            lead("load_date").over(campaign_window).alias("valid_until"),
        )
    )


def _deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    deduplicated = df.groupBy(*keys).agg(F.max(struct(*precedence)).alias("winner"))
    return deduplicated.select(*keys, "winner.*").select(*df.columns)


def first_signups(customers: DataFrame) -> DataFrame:
    """Return each customer's earliest signup record, breaking ties by ascending channel. Nulls sort last in both."""
    precedence = struct(
        isnull("signup_date"),
        "signup_date",
        isnull("first_touch_channel"),
        "first_touch_channel",
    )
    deduplicated = customers.groupBy("user_id").agg(F.min(precedence).alias("winner"))
    return deduplicated.select(
        "user_id", "winner.signup_date", "winner.first_touch_channel"
    )
