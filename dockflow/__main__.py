"""CLI entry point for ``python -m dockflow`` and ``spark-submit``."""

from dockflow.cli import main

if __name__ == "__main__":
    main()
