"""CLI entry point for ``python -m carimbo`` and ``spark-submit``."""

from carimbo.cli import main

main()
