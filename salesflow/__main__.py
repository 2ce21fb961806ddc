"""CLI entry point for ``python -m salesflow`` and ``spark-submit``."""

from salesflow.cli import main

if __name__ == "__main__":
    main()
