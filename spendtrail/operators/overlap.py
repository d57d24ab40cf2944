"""Find campaigns with similar audiences without an all-pairs comparison.

Each audience is sketched by the users whose hash falls below a threshold, so sampling is consistent across campaigns
and small audiences are retained in full. Sketches are matched by prefix filtering (Bayardo, Ma and Srikant, 2007): with
users sorted by ascending frequency, two similar audiences must share a user in their prefixes. Crawlers and shared
devices sort into the suffix, so they generate no candidate pairs but still count towards every similarity score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spendtrail.functions.columns import evaluate_once, all_not_null
from spendtrail.functions.dates import explode_int_range
from spendtrail.operators.combine import join_dimension
from spendtrail.scratch import checkpoint

# Report pairs down to this fraction of the requested similarity, so sampling error rarely causes a false negative.
_SAFETY_MARGIN = 0.8
_CAMPAIGNS_PER_TILE = 256


def campaign_overlap(
    impressions: DataFrame,
    similarity: float = 0.1,
    min_users: int = 50,
    summary_size: int = 2_048,
) -> DataFrame:
    """Return campaign pairs whose audiences have a Jaccard similarity of approximately ``similarity`` or more.

    Audience sizes are exact. ``jaccard`` is exact when neither audience exceeds ``summary_size``; otherwise its
    standard error is at most ``0.5 / sqrt(summary_size)``.
    """
    threshold = _SAFETY_MARGIN * similarity
    sketches = checkpoint(build_audience_sketches(impressions, min_users, summary_size))
    audiences = sketches.select(
        "campaign", "users", "rate", col("members.user_hash").alias("hashes")
    )
    # The larger audience may have a lower sampling rate, in which case the smaller is downsampled to match.
    downsampled = F.filter(
        "hashes_a", lambda user_hash: _is_sampled(user_hash, col("rate_b"))
    )
    size_a = when(col("rate_b") < col("rate_a"), F.size(downsampled)).otherwise(
        F.size("hashes_a")
    )
    sides = (
        struct(col(f"campaign_{side}").alias("id"), col(f"users_{side}").alias("users"))
        for side in "ab"
    )
    first = col("by_id")[0]
    second = col("by_id")[1]
    return (
        _filter_candidate_pairs(
            find_prefix_matches(sketches, threshold, summary_size), threshold
        )
        .join(_add_column_suffix(audiences, "a"), "campaign_a")
        .join(_add_column_suffix(audiences, "b"), "campaign_b")
        .withColumn(
            "shared", evaluate_once(F.size(array_intersect("hashes_a", "hashes_b")))
        )
        .withColumn(
            "jaccard", col("shared") / (size_a + F.size("hashes_b") - col("shared"))
        )
        .where(col("jaccard") >= threshold)
        .withColumn("by_id", sort_array(array(*sides)))
        .select(first.id, second.id, first.users, second.users, "jaccard")
        .toDF("campaign_a", "campaign_b", "users_a", "users_b", "jaccard")
    )


def _is_sampled(user_hash: Column, rate: Column) -> Column:
    return user_hash / 2.0**64 + 0.5 <= rate


def _add_column_suffix(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.toDF(*(f"{name}_{suffix}" for name in rows.columns))


def build_audience_sketches(
    impressions: DataFrame, min_users: int, summary_size: int
) -> DataFrame:
    """Return each campaign's ``users`` count, sampling ``rate`` and sampled ``members``, least frequent first."""
    # xxhash64 is collision-free on 64-bit integers, so counting hashes gives an exact user count.
    memberships = checkpoint(
        impressions.where(all_not_null("user_id", "campaign_id"))
        .select(
            col("campaign_id").alias("campaign"), xxhash64("user_id").alias("user_hash")
        )
        .distinct()
    )
    audience_sizes = (
        memberships.groupBy("campaign")
        .agg(count("*").alias("users"))
        .where(col("users") >= min_users)
        .withColumn("rate", least(summary_size / col("users"), lit(1.0)))
    )
    return (
        join_dimension(memberships, audience_sizes, "campaign", how="inner")
        .where(_is_sampled(col("user_hash"), col("rate")))
        .withColumn("spread", count("*").over(Window.partitionBy("user_hash")))
        .groupBy("campaign", "users", "rate")
        .agg(sort_array(collect_list(struct("spread", "user_hash"))).alias("members"))
    )


def _explode_prefixes(sketches: DataFrame, suffix_length: Column) -> DataFrame:
    """Explode all but the last ``suffix_length`` members, replicating frequent members once per campaign tile."""
    num_tiles = ceil(col("spread") / _CAMPAIGNS_PER_TILE).cast("int")
    prefix = F.slice("members", 1, F.size("members") - col("skipped"))
    return (
        sketches.withColumn("skipped", suffix_length.cast("int"))
        .select("campaign", "users", "rate", "skipped", inline(prefix))
        .where(col("spread") > 1)
        .select(
            "*",
            pmod(F.hash("campaign"), num_tiles).alias("tile"),
            explode_int_range(0, num_tiles - 1).alias("facing"),
        )
    )


def find_prefix_matches(
    sketches: DataFrame, threshold: float, summary_size: int
) -> DataFrame:
    """Return one row per user shared by the prefixes of a smaller audience ``a`` and a larger audience ``b``.

    The larger audience can skip just under a ``threshold`` fraction of its members. The smaller needs nearly twice that
    fraction to overlap, so it can skip more, but does so only for high-frequency users. Any that remain in the prefix
    are joined tile by tile to spread the skew across tasks.
    """
    size = F.size("members")
    base_skip = ceil(threshold * size) - 1
    max_skip = (
        ceil(
            least(2 * threshold / (1 + threshold) * size, lit(threshold * summary_size))
        )
        - 1
    )
    frequent_user_count = F.size(
        F.filter("members.spread", lambda frequency: frequency > _CAMPAIGNS_PER_TILE)
    )
    prefixes_a = _explode_prefixes(
        sketches, greatest(base_skip, least(frequent_user_count, max_skip))
    )
    join_conditions = [
        col("user_hash_a") == col("user_hash_b"),
        col("tile_a") == col("facing_b"),
        col("facing_a") == col("tile_b"),
        array("users_a", "campaign_a") < array("users_b", "campaign_b"),
        col("users_a") >= threshold * col("users_b"),
    ]
    return _add_column_suffix(prefixes_a, "a").join(
        _add_column_suffix(_explode_prefixes(sketches, base_skip), "b"), join_conditions
    )


def _filter_candidate_pairs(matches: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs that could reach the threshold if all their skipped members also matched."""
    combined_sample_size = col("rate_b") * (col("users_a") + col("users_b"))
    min_matches = threshold / (1 + threshold) * combined_sample_size - greatest(
        "skipped_a", "skipped_b"
    )
    pairs = matches.groupBy("campaign_a", "campaign_b").agg(
        (count("*") >= F.min(min_matches)).alias("is_promising")
    )
    return pairs.where("is_promising").drop("is_promising")
