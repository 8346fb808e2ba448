"""Run a corpus query on a folder of tables, and show or write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelmill.llm import queries
from reelmill.queries import collect_queries
from reelmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = collect_queries([queries])
    parser = argparse.ArgumentParser(prog="python -m reelmill.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents.parquet and the other tables",
    )
    parser.add_argument("--output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
