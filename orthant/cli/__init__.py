"""The ``orthant`` command-line interface."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orthant.cli.options import build_parser
from orthant.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orthant").setLevel(
        logging.DEBUG if args.verbose else logging.WARNING
    )
    return args.run(SparkSession.getActiveSession() or build_session(), args)
