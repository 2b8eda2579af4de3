"""CLI entry point for ``python -m chartlake`` and ``spark-submit``."""

from chartlake.cli import main

main()
