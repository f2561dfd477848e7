"""Check that the number of messages leaving a flow matches the number that entered it.

A topic location is either kafka://host:port or a Parquet file or folder of envelopes. A streaming job stores its
checkpoint and tables in its folder; rerun the job with the same folder to resume from the checkpoint.
"""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flowtally.cli import batch, streams, tables
from flowtally.model import InvalidMonitor
from flowtally.session import build_session
from flowtally.sources.scratch import scratch_scope

COMMANDS = {**streams.commands, **batch.commands, **tables.commands}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowtally", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        help="how many result rows to print (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name, options in arguments:
            subparser.add_argument(name, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 2 for an invalid monitor."""
    args = build_parser().parse_args(argv)
    try:
        with scratch_scope():
            result_df = args.run(
                SparkSession.getActiveSession() or build_session(), args
            )
            if result_df is not None:
                result_df.show(args.show, truncate=False)
    except InvalidMonitor as exc:
        print(f"flowtally: {exc}", file=sys.stderr)
        return 2
    return 0
