"""CLI entry point for the corpus jobs: ``python -m spendtrail.llm JOB SOURCE [options]``."""

from spendtrail.cli import main
from spendtrail.jobs import discover_jobs
from spendtrail.llm import jobs

main(jobs=discover_jobs([jobs]))
