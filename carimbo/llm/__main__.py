"""Entry point for running the corpus CLI with ``python -m carimbo.llm`` or ``spark-submit``."""

from carimbo.llm.cli import main

main()
