"""CLI entry point for ``python -m casetrends`` and ``spark-submit``."""

from casetrends.cli import main

if __name__ == "__main__":
    main()
