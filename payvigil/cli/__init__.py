"""Command-line interface to run the monitor, query and maintain its tables, or run a built-in job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from payvigil.cli.commands import COMMANDS
from payvigil.cli.options import Options, add_key_value_option


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run a command, reusing the active Spark session if there is one."""
    parser = ArgumentParser(prog="payvigil", description=__doc__)
    add_key_value_option(parser, "--conf", "a setting for the Spark session")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for action, option_groups in COMMANDS.items():
        subparser = subparsers.add_parser(action.__name__, help=action.__doc__)
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)

    options = parser.parse_args(argv, Options())
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("payvigil").setLevel(logging.INFO)
    options.action(options)
