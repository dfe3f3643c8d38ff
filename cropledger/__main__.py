"""CLI entry point for ``python -m cropledger`` and spark-submit."""

from cropledger.cli import main

main()
