"""End-to-end nightly pipeline: CSV files to bronze, silver and gold tables, views and a revenue forecast."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendtrail.models.forecast import revenue_forecast
from spendtrail.operators.trends import daily_totals
from spendtrail.plans.ingest import write_bronze_tables
from spendtrail.plans.inputs import CHANNEL_GOLD_TABLE, RUN_DATE
from spendtrail.plans.layers import (
    CHANNEL_VIEW,
    VIEWS,
    publish_view,
    write_all_silver_tables,
    write_gold_tables,
)
from spendtrail.sources.incremental import AppendOnlyTable
from spendtrail.sources.warehouse import Warehouse

FORECAST_TABLE = "revenue_forecast"
RUN_LOG_TABLE = "run_log"
_RUN_LOG_SCHEMA = "run_date date, attempt_started_at timestamp, stage string, outcome string, error string, finished_at timestamp"

logger = logging.getLogger(__name__)


def csv_to_dashboard_run(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    run_date: dt.date = RUN_DATE,
    resume: bool = False,
    by_day: bool = False,
) -> DataFrame:
    """Run all stages of the nightly pipeline in order and return the published channel KPI view.

    Each stage overwrites its output, so reruns are idempotent. With ``resume``, stages that the last attempt completed
    for this run date are skipped, which assumes the input files are unchanged. Each stage's outcome is appended to the
    run log, and the pipeline stops at the first failure.
    """
    warehouse = Warehouse(spark, namespace)

    def publish_views() -> None:
        for name in VIEWS:
            publish_view(warehouse, name)

    def write_forecast() -> None:
        totals_df = daily_totals(warehouse.table(CHANNEL_GOLD_TABLE))
        warehouse.overwrite_table(FORECAST_TABLE, revenue_forecast(totals_df, run_date))

    stages: dict[str, Callable[[], object]] = {
        "bronze": lambda: write_bronze_tables(warehouse, source),
        "silver": lambda: write_all_silver_tables(
            warehouse, lambda feed: warehouse.table(feed.name), by_day
        ),
        "gold": lambda: write_gold_tables(warehouse),
        "views": publish_views,
        "forecast": write_forecast,
    }
    finished_stages = _get_finished_stages(warehouse, run_date) if resume else set()
    attempt_started_at = _now()

    def log_outcome(stage: str, outcome: str, error: str | None = None) -> None:
        logger.info("Stage %s of the run for %s: %s", stage, run_date, outcome)
        run_log(warehouse).add(
            [(run_date, attempt_started_at, stage, outcome, error, _now())]
        )

    # Log the start, or a resume would use the previous attempt's progress if this one is killed in its first stage.
    log_outcome("start", "succeeded")
    for stage, run_stage in stages.items():
        if stage in finished_stages:
            log_outcome(stage, "skipped")
            continue
        try:
            run_stage()
        except Exception as error:
            log_outcome(stage, "failed", f"{type(error).__name__}: {error}")
            raise
        log_outcome(stage, "succeeded")
    return warehouse.table(CHANNEL_VIEW)


def run_log(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the run log table, which records the outcome of each stage per attempt."""
    return AppendOnlyTable(warehouse, RUN_LOG_TABLE, _RUN_LOG_SCHEMA)


def _get_finished_stages(warehouse: Warehouse, run_date: dt.date) -> set[str]:
    log_df = run_log(warehouse).read()
    is_last_attempt = (
        col("attempt_started_at") == log_df.agg(F.max("attempt_started_at")).scalar()
    )
    finished_df = log_df.where(
        is_last_attempt & (col("run_date") == run_date) & (col("outcome") != "failed")
    )
    return {entry.stage for entry in finished_df.collect()}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)
