"""Run a job or query on a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from salesfolio.catalog import Jobs, jobs
from salesfolio.errors import SourceError
from salesfolio.session import session_builder

# CLI options. Each is added to a job's subcommand only if the job function has a parameter of the same name.
_OPTIONS = {
    "source": {
        "required": True,
        "help": "folder of the Parquet tables, or catalog:SCHEMA for a sales warehouse",
    },
    "output": {"required": True, "help": "folder in which the job keeps its tables"},
    "length": {"type": int, "help": "length of the lists"},
    "page_size": {"type": int, "help": "lines per page"},
    "month": {"help": "the only fiscal month to rebuild, as yyyymm"},
    "schema": {"help": "catalog schema in which the tables get their names"},
    "run_day": {
        "type": date.fromisoformat,
        "help": "the day to advance to, as yyyy-mm-dd",
    },
    "delivery": {
        "help": "name under which the new rows count once; without it their business day and content"
    },
    "landing": {
        "help": "folder in which new files arrive; without it the warehouse's history is replayed"
    },
}


def _build_parser(offered: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesfolio", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            command.add_argument(
                f"--{parameter.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter],
            )
        command.add_argument(
            "--save",
            help="new folder for the result as Parquet; without it the first rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Parse the command line and run a job from ``offered``, which defaults to the sales warehouse jobs."""
    offered = offered or jobs()
    options = vars(_build_parser(offered).parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    try:
        result = offered[job_name](session_builder(job_name).getOrCreate(), **options)
    except SourceError as error:
        raise SystemExit(f"{job_name}: {error}") from error
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
