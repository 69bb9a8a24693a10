"""CLI entry point for ``python -m fairrent`` and ``spark-submit``."""

from fairrent.cli import main

main()
