"""Entry point for ``python -m studyhall.llm``, which runs the CLI with the corpus jobs."""

from studyhall.cli import main
from studyhall.definitions import discover_jobs
from studyhall.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
