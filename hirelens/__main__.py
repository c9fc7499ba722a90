"""CLI entry point for ``python -m hirelens`` and ``spark-submit``."""

from hirelens.cli import main

if __name__ == "__main__":
    main()
