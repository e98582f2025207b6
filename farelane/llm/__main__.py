"""Run a corpus query on a data directory: `python -m farelane.llm <query> --data-dir <dir> --output <dir>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from farelane.llm.queries import QUERIES
from farelane.session import build_session
from farelane.storage.versions import publish


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m farelane.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder with one <table>.parquet per input table",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder to write the result to, as a new version",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    publish(args.query(build_session(), args.data_dir), args.output).show(truncate=40)


if __name__ == "__main__":
    main()
