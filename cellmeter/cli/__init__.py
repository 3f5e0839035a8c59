"""The `cellmeter` CLI, with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from cellmeter.cli import batch, live, reports
from cellmeter.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="cellmeter",
        description="Meter mobile network traffic and check quotas on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (live, batch, reports):
        module.register(subparsers)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cellmeter").setLevel(logging.INFO)
    args.run(build_session(), args)
