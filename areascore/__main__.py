"""CLI entry point. Run with ``python -m areascore``, or pass this file to ``spark-submit``."""

from areascore.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
