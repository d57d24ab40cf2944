"""Test that the CLI exposes every job and its parameters."""

import inspect
from pathlib import Path

import pytest

from spendtrail import cli
from spendtrail.jobs import get_all_jobs
from spendtrail.plans import reports
from tests.compare import assert_rows_equal, to_tuples
from tests.feeds import day


def test_every_job_is_documented_and_requires_only_a_source():
    parser = cli.build_parser()
    usage = parser.format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in get_all_jobs().items():
        assert parser.parse_args([name, "feeds"]).job is job
        assert name in usage and f"| `{name}` |" in readme
        inspect.signature(job).bind("spark", "source")


def test_passes_options_to_job_and_writes_output(spark, awkward_feeds, tmp_path):
    output_path = str(tmp_path / "totals")
    cli.main(
        [
            "recent_channel_totals",
            awkward_feeds,
            "--run-date",
            "2026-01-10",
            "--days",
            "3",
            "--output",
            output_path,
        ]
    )
    expected_df = reports.recent_channel_totals(
        spark, awkward_feeds, day("2026-01-10"), 3
    )
    assert_rows_equal(spark.read.parquet(output_path), to_tuples(expected_df))


def test_streaming_job_accepts_batch_size_and_list_options(
    spark, awkward_feeds, capsys
):
    cli.main(
        [
            "stream_budget_alerts",
            awkward_feeds,
            "--max-bytes-per-batch",
            "1",
            "--thresholds-pct",
            "17",
            "23",
        ]
    )
    stdout = capsys.readouterr().out
    assert " 17|" in stdout and " 23|" in stdout and " 50|" not in stdout


def test_invalid_date_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        cli.main(["budget_pacing", "feeds", "--run-date", "yesterday"])
    assert "invalid date value" in capsys.readouterr().err
