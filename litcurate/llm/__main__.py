"""Run a query on a directory of corpus tables. See `python -m litcurate.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from litcurate.llm import queries
from litcurate.scratch import discarding_scratch
from litcurate.session import build_session
from litcurate.sinks.tables import save_table

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and save its result as a table."""
    parser = argparse.ArgumentParser(
        "litcurate.llm", description="Prepare a corpus for training."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds documents.parquet"
        )
        subparser.add_argument("output", help="the table to replace with the result")
    args = parser.parse_args(argv)
    spark = build_session(f"litcurate {args.query}", args.master)
    with discarding_scratch(spark):
        save_table(QUERIES[args.query](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
