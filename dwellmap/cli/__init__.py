"""Command-line interface with one subcommand per job.

Every public function in the command modules is a subcommand that opens its inputs, runs a job and
optionally returns a report. Parameters after the session become CLI options (see ``options``).
"""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from dwellmap.cli import data, scoring, state, streams, topics, training
from dwellmap.cli.options import OPTIONS
from dwellmap.discovery import get_public_functions
from dwellmap.runtime import build_session

COMMANDS = get_public_functions(training, scoring, state, topics, data, streams)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per function in ``COMMANDS`` and an option per parameter."""
    parser = argparse.ArgumentParser(
        "dwellmap", description="Reader segments and article scores."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command in COMMANDS.values():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report as JSON. Exits with a non-zero status on failure."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dwellmap").setLevel(logging.INFO)
    report = command(build_session(f"dwellmap {command.__name__}"), **arguments)
    if report is not None:
        print(json.dumps(report, default=str))
