"""CLI entry point for the corpus jobs: ``python -m steadydose.llm``."""

from steadydose.catalog import discover_jobs
from steadydose.cli import main
from steadydose.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs([queries]))
