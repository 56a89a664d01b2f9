"""CLI entry point for `python -m rotorwatch` and `spark-submit`."""

from rotorwatch.cli import main

main()
