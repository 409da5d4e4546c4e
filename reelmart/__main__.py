"""CLI entry point for both `python -m reelmart` and spark-submit."""

from reelmart.cli import main

if __name__ == "__main__":
    main()
