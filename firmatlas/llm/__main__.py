"""CLI entry point for the corpus jobs: ``python -m firmatlas.llm JOB SOURCE_DIR [options]``."""

from firmatlas.cli import main
from firmatlas.jobs import discover_jobs
from firmatlas.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
