"""Run one corpus query on a data folder, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tellermart.catalog import discover_package_queries
from tellermart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="tellermart.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in discover_package_queries("llm").items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument("result_dir", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
