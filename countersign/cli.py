"""Run any job from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from countersign import catalog
from countersign.session import build_session

_OPTION_HELP = {
    "output_dir": "where the job keeps its tables from run to run (default: a new scratch folder)",
    "batch_bytes": "input per micro-batch (default: %(default)s)",
    "requested": "version to deploy on all targets (default: each target's own request)",
    "url": "JDBC address (default: an embedded database that ends with the job)",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, catalog.Job] | None = None
) -> None:
    """Run the job named in ``argv``, then save its result or show the first rows."""
    options = vars(build_parser(jobs or catalog.jobs()).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    save_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("countersign").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if save_dir:
        result.write.parquet(save_dir)
    else:
        result.show()


def build_parser(jobs: Mapping[str, catalog.Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(prog="countersign", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("source", help="folder of the input tables")
        command.add_argument(
            "--save", metavar="DIR", help="new folder for the result, as Parquet"
        )
        command.add_argument(
            "--master", help="Spark master, if spark-submit does not set one"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    match parameter.default:
        case int():
            arg_type = int
        case Mapping():
            arg_type = json.loads
        case _:
            arg_type = str
    flag = "--" + parameter.name.replace("_", "-")
    help_text = _OPTION_HELP.get(parameter.name, "default: %(default)s")
    command.add_argument(flag, type=arg_type, default=parameter.default, help=help_text)
