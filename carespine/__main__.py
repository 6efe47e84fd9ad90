"""CLI entry point for `python -m carespine` and spark-submit."""

from carespine.cli import main

if __name__ == "__main__":
    main()
