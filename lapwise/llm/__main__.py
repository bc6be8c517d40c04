"""Run a corpus operator with its production parameters, and save the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from lapwise.llm import queries
from lapwise.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m lapwise.llm", description=__doc__)
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of %(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--save", required=True, help="new folder to write the result to"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
