"""Run a corpus query from the command line."""

from salesfolio.catalog import discover_jobs
from salesfolio.cli import main
from salesfolio.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs(queries))
