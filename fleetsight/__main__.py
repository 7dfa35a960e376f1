"""CLI entry point for `python -m fleetsight` and `spark-submit`."""

from fleetsight.cli import main

main()
