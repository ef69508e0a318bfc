"""Entry point for `python -m tierwatch` and for spark-submit."""

from tierwatch.cli import main

if __name__ == "__main__":
    main()
