"""CLI entry point. Run with `python -m motorbook` or pass this file to `spark-submit`."""

from motorbook.cli import main

if __name__ == "__main__":
    main()
