"""CLI entry point for `python -m tamis` and `spark-submit`."""

from tamis.cli import main

main()
