"""Entry point for ``python -m celltide`` and ``spark-submit``."""

from celltide.cli import main

main()
