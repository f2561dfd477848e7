"""Apply one of the corpus queries to a data folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flowtally.llm import queries
from flowtally.session import build_session
from flowtally.sources.scratch import scratch_scope

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m flowtally.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="folder with the input tables, each as <name>.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope():
        QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
