"""CLI entry point for ``python -m spendtrail`` and ``spark-submit``."""

from spendtrail.cli import main

main()
