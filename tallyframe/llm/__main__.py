"""`python -m tallyframe.llm QUERY --data-dir ... --output-dir ...` writes one query as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tallyframe.llm import queries
from tallyframe.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyframe.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument("--data-dir", required=True)
            subparser.add_argument(
                "--output-dir", required=True, help="must not exist yet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"tallyframe {args.query.__name__}")
    args.query(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
