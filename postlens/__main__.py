"""Entry point for ``python -m postlens`` and spark-submit."""

from postlens.cli import main

main()
