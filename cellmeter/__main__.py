"""CLI entry point for ``python -m cellmeter`` and ``spark-submit``."""

from cellmeter.cli import main

if __name__ == "__main__":
    main()
