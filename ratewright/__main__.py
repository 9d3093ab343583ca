"""CLI entry point for both ``python -m ratewright`` and ``spark-submit``."""

from ratewright.cli import main

if __name__ == "__main__":
    main()
