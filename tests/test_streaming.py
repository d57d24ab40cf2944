"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from spendtrail.definitions import list_sql_jobs
from spendtrail.jobs import get_all_jobs
from spendtrail.operators import combine
from spendtrail.plans import propensity
from spendtrail.scratch import checkpoint
from spendtrail.sources.feeds import CAMPAIGNS, CLICKS, FEEDS, IMPRESSIONS
from spendtrail.sources.folders import Folder
from spendtrail.sources.warehouse import Warehouse
from spendtrail.streaming.runner import MicroBatchConfig
from spendtrail.streaming.sessions import merge_sessions, stream_user_sessions
from spendtrail.streaming.users import stream_propensity_scores
from tests.compare import assert_matches_reference, assert_rows_equal, to_tuples
from tests.feeds import append_feed_file, make_event, raw_table

ONE_FILE_PER_BATCH = MicroBatchConfig(max_bytes_per_batch=1)
NUM_CHUNKS = 3


def append_feed_chunk(source, chunk_index, target_dir):
    """Append a random third of each feed. All campaigns go in the first chunk because streams read them only once."""
    for feed in FEEDS:
        table = pq.read_table(Path(source) / f"{feed.raw_table}.parquet")
        shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
        if feed is not CAMPAIGNS:
            append_feed_file(
                target_dir, feed, table.take(shuffled_indices[chunk_index::NUM_CHUNKS])
            )
        elif chunk_index == 0:
            append_feed_file(target_dir, feed, table)


def fail_before_batch_commit(spark, monkeypatch, job, source, namespace):
    """Run a stream and inject a failure after a micro-batch writes its rows but before it commits them."""

    def raise_write_error(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, "write_text", raise_write_error)
        job(spark, source, namespace, ONE_FILE_PER_BATCH)


def remove_last_checkpoint_commit(warehouse):
    """Delete the latest commit log entry to simulate a crash between the sink commit and the checkpoint commit."""
    (commits_dir,) = Path(urlparse(warehouse.location).path).glob("*_stream/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name", [name for name in list_sql_jobs() if name.startswith("stream_")]
)
def test_stream_matches_reference_after_restarts_and_replays(
    spark, monkeypatch, awkward_feeds, tmp_path, name
):
    warehouse = Warehouse(spark)
    job = get_all_jobs()[name]
    source = str(tmp_path)
    namespace = warehouse.namespace
    append_feed_chunk(awkward_feeds, 0, tmp_path)
    assert_matches_reference(
        job(spark, source, namespace, ONE_FILE_PER_BATCH), source, name
    )

    for chunk_index in range(1, NUM_CHUNKS):
        append_feed_chunk(awkward_feeds, chunk_index, tmp_path)
    # Spark's file sink commits the impression log, so that job is only tested with a missing checkpoint commit.
    if name != "stream_impression_ingest":
        fail_before_batch_commit(spark, monkeypatch, job, source, namespace)
    job(spark, source, namespace, ONE_FILE_PER_BATCH)
    remove_last_checkpoint_commit(warehouse)

    for feed in FEEDS:
        append_feed_file(tmp_path, feed, raw_table(feed, []))
    assert_matches_reference(
        job(spark, source, namespace, ONE_FILE_PER_BATCH), source, name
    )


def test_late_event_merges_sessions_across_midnight(spark, tmp_path):
    namespace = Warehouse(spark).namespace

    def ingest_and_sessionize(feed, *times):
        append_feed_file(
            tmp_path,
            feed,
            raw_table(feed, [make_event(1, 1, f"2026-01-{time}") for time in times]),
        )
        rows = sorted(to_tuples(stream_user_sessions(spark, str(tmp_path), namespace)))
        return [
            (f"{start:%d %X}", f"{end:%d %X}", *counts)
            for _, start, end, *counts in rows
        ]

    append_feed_file(tmp_path, CLICKS, raw_table(CLICKS, []))
    assert (
        len(
            ingest_and_sessionize(
                IMPRESSIONS, "01T23:29:00", "02T00:29:00", "02T00:59:01"
            )
        )
        == 3
    )
    assert ingest_and_sessionize(CLICKS, "01T23:59:00") == [
        ("01 23:29:00", "02 00:29:00", 2, 1),
        ("02 00:59:01", "02 00:59:01", 1, 0),
    ]
    hours = [f"{day:02}T{hour:02}" for day in (2, 3, 4) for hour in range(24)]
    half_hourly_times = [f"{hour}:{minute}:00" for hour in hours for minute in (15, 45)]
    assert ingest_and_sessionize(IMPRESSIONS, *half_hourly_times) == [
        ("01 23:29:00", "04 23:45:00", 147, 1)
    ]
    assert ingest_and_sessionize(CLICKS, "03T12:00:00") == [
        ("01 23:29:00", "04 23:45:00", 147, 2)
    ]


def test_exact_30_minute_gap_across_midnight_does_not_split_session(spark, tmp_path):
    time_pairs = [
        ("23:30:00", "00:00:00"),
        ("23:29:59", "00:00:00"),
        ("23:59:59", "00:29:59"),
        ("23:59:59", "00:30:00"),
    ]
    for i, feed in enumerate((IMPRESSIONS, CLICKS)):
        events = [
            make_event(user, 1, f"2026-01-0{i + 1}T{times[i]}")
            for user, times in enumerate(time_pairs)
        ]
        append_feed_file(tmp_path, feed, raw_table(feed, events))
    sessions_df = stream_user_sessions(spark, str(tmp_path))
    assert_rows_equal(
        sessions_df.groupBy("user_id").count(), [(0, 1), (1, 2), (2, 1), (3, 2)]
    )


def make_per_second_impressions(spark, num_seconds, user_id_expr):
    ts_exprs = (
        f"timestamp_seconds(id) AS {name}" for name in ("session_start", "session_end")
    )
    return spark.range(num_seconds).selectExpr(
        f"{user_id_expr} AS user_id", *ts_exprs, "1L AS impressions", "0L AS clicks"
    )


@pytest.mark.parametrize("users", [10_000, 40_000])
def test_partition_size_stays_bounded_as_session_count_grows(spark, monkeypatch, users):
    monkeypatch.setattr(combine, "ROWS_PER_TASK", 1_000)
    sessions_df = checkpoint(
        merge_sessions(make_per_second_impressions(spark, users, "id"))
    )
    partition_sizes = [
        size for _, size in sessions_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == users
    assert max(partition_sizes) < 1_200


def test_hot_user_key_is_preaggregated_without_losing_counts(spark, monkeypatch):
    monkeypatch.setattr(combine, "ROWS_PER_TASK", 1_000)
    events_df = make_per_second_impressions(spark, 10_000, "if(id % 10 = 0, id, -1)")
    repartitioned_df = combine.repartition_by_keys(
        events_df.select("user_id"), ["user_id"], lambda df: df.distinct()
    )
    assert repartitioned_df.count() == 1_001
    expected = [(-1, 9_000), *((user, 1) for user in range(0, 10_000, 10))]
    assert_rows_equal(
        merge_sessions(events_df).select("user_id", "impressions"), expected
    )


def test_streaming_scores_match_batch_scores_after_failures(
    spark, monkeypatch, awkward_feeds, tmp_path
):
    warehouse = Warehouse(spark)
    expected = to_tuples(
        propensity.score_propensity(spark, awkward_feeds, warehouse.namespace).where(
            "clicks > 0"
        )
    )
    for chunk_index in range(NUM_CHUNKS):
        append_feed_chunk(awkward_feeds, chunk_index, tmp_path)
        if chunk_index == 1:
            fail_before_batch_commit(
                spark,
                monkeypatch,
                stream_propensity_scores,
                str(tmp_path),
                warehouse.namespace,
            )
        if chunk_index == 2:
            remove_last_checkpoint_commit(warehouse)
        scores_df = stream_propensity_scores(spark, str(tmp_path), warehouse.namespace)
    assert_rows_equal(scores_df, expected, tolerance=0)


@pytest.mark.parametrize(
    "name", ["stream_impression_ingest", "stream_dedup_clicks", "stream_user_sessions"]
)
def test_output_file_count_scales_with_date_partition_size(
    spark, configure, tmp_path, name
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "50",
        }
    )
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"})
    for feed in (IMPRESSIONS, CLICKS):
        for file_index in range(6):
            peak_events = [
                make_event(6 * user + file_index, 1, "2026-01-01T10:00:00")
                for user in range(4_000)
            ]
            append_feed_file(
                tmp_path,
                feed,
                raw_table(
                    feed,
                    [*peak_events, make_event(file_index, 1, "2026-01-02T10:00:00")],
                ),
            )
    warehouse = Warehouse(spark, location=str(tmp_path / "tables"))
    get_all_jobs()[name](spark, str(tmp_path), warehouse.namespace)
    files = [str(path) for path in (tmp_path / "tables").rglob("*.parquet")]
    assert sum("=2026-01-01" in path for path in files) > 2
    assert sum("=2026-01-02" in path for path in files) == 1
