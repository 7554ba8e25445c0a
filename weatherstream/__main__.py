"""CLI entry point for `python -m weatherstream` and `spark-submit`."""

from weatherstream.cli import main

if __name__ == "__main__":
    main()
