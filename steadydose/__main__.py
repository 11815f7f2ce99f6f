"""CLI entry point for ``python -m steadydose`` and ``spark-submit``."""

from steadydose.cli import main

if __name__ == "__main__":
    main()
