"""CLI entry point for the corpus jobs: ``python -m lendhall.llm JOB DATA_DIR [options]``."""

from lendhall import cli
from lendhall.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs))
