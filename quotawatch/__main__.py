"""CLI entry point for ``python -m quotawatch`` and ``spark-submit``."""

from quotawatch.cli import main

if __name__ == "__main__":
    main()
