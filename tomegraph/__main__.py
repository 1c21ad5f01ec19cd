"""CLI entry point for ``python -m tomegraph`` and ``spark-submit``."""

from tomegraph.cli import main

if __name__ == "__main__":
    main()
