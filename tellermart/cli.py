"""Command-line interface. Each named query is a subcommand, with its parameters as options."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tellermart.catalog import (
    PACKAGES,
    Query,
    discover_all_queries,
    discover_package_queries,
)
from tellermart.mart import Mart
from tellermart.measures.model import Between, Selection
from tellermart.operators.reshape import sort_by_columns
from tellermart.plans.csv_load import export_extracts
from tellermart.session import build_session
from tellermart.sources.csv import write_csv
from tellermart.sources.store import TableStore

_ARG_PARSERS = {
    str: str,
    int: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tellermart").setLevel(logging.INFO)
    arguments.run(arguments)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="tellermart",
        description="Retail-bank KPI, risk and fraud analytics on Apache Spark.",
        epilog="Every named query is a command too; 'list' shows them.",
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)
    commands.add_parser("list", help="list the named queries").set_defaults(
        run=_list_queries
    )

    show = commands.add_parser(
        "show", help="list the tables of an output folder, or show one"
    )
    show.add_argument("output_dir")
    show.add_argument("table", nargs="?")
    _add_result_options(show)
    show.set_defaults(run=_show_output)

    export = commands.add_parser(
        "export-csv", help="write a mart's seven tables as CSV extracts"
    )
    export.add_argument("data_dir")
    export.add_argument("csv_dir")
    export.set_defaults(run=_export_csv)

    sql = commands.add_parser(
        "sql", help="run a Spark SQL query over the cleaned tables"
    )
    sql.add_argument("data_dir")
    sql.add_argument("statement")
    _add_result_options(sql)
    sql.set_defaults(run=_run_sql)

    for name, query in discover_all_queries().items():
        command = commands.add_parser(name, description=inspect.getdoc(query))
        command.add_argument("data_dir", help="folder with the input tables")
        for parameter in _get_query_parameters(query):
            _add_option(command, parameter)
        _add_result_options(command)
        command.set_defaults(run=_run_query, query=query)
    return parser


def _list_queries(_: Namespace) -> None:
    lines = []
    for package in PACKAGES:
        lines.append(package)
        for name, query in discover_package_queries(package).items():
            lines.append(f"  {name:<37}{inspect.getdoc(query).splitlines()[0]}")
    print("\n".join(lines))


def _show_output(arguments: Namespace) -> None:
    store = TableStore(build_session(), arguments.output_dir)
    if arguments.table:
        _output_result(store.read(arguments.table), arguments)
        return
    for name in sorted(store.tables):
        print(name, *store.paths(name), sep="\n  ")


def _export_csv(arguments: Namespace) -> None:
    export_extracts(Mart.open(build_session(), arguments.data_dir), arguments.csv_dir)


def _run_sql(arguments: Namespace) -> None:
    spark = build_session()
    Mart.open(spark, arguments.data_dir).cleaned().create_views()
    _output_result(spark.sql(arguments.statement), arguments)


def _run_query(arguments: Namespace) -> None:
    query_kwargs = {
        parameter.name: _resolve_option_value(
            parameter, getattr(arguments, parameter.name)
        )
        for parameter in _get_query_parameters(arguments.query)
    }
    _output_result(
        arguments.query(build_session(), arguments.data_dir, **query_kwargs), arguments
    )


def _output_result(result: DataFrame, arguments: Namespace) -> None:
    if arguments.order_by:
        result = sort_by_columns(result, arguments.order_by)
    if arguments.save_csv:
        write_csv(result, arguments.save_csv)
    elif arguments.save_parquet:
        result.write.parquet(arguments.save_parquet)
    else:
        result.show(arguments.show, truncate=False)


def _add_result_options(command: ArgumentParser) -> None:
    options = command.add_argument_group("result")
    options.add_argument(
        "--order-by", nargs="+", metavar="COLUMN[:desc]", help="sort the rows"
    )
    output = options.add_mutually_exclusive_group()
    output.add_argument(
        "--show", type=int, default=50, metavar="N", help="print up to N rows"
    )
    output.add_argument(
        "--save-csv", metavar="DIR", help="write all rows to a new folder"
    )
    output.add_argument(
        "--save-parquet", metavar="DIR", help="write all rows to a new folder"
    )


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def _unwrap_optional_type(parameter: inspect.Parameter) -> type:
    """Return a parameter's annotated type with any ``| None`` removed."""
    hint = parameter.annotation
    return get_args(hint)[0] if isinstance(hint, UnionType) else hint


def _add_option(command: ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = _unwrap_optional_type(parameter)
    if param_type is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(param_type) is Mapping:
        kwargs = {"nargs": "*", "type": _parse_slicer, "metavar": "NAME=A,B|LOW..HIGH"}
    elif get_origin(param_type) is Sequence:
        kwargs = {"nargs": "*", "type": _ARG_PARSERS[get_args(param_type)[0]]}
    else:
        kwargs = {"type": _ARG_PARSERS[param_type]}
    flag = "--" + parameter.name.replace("_", "-")
    command.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def _resolve_option_value(parameter: inspect.Parameter, value: object) -> object:
    """Convert an option to a query argument. An empty list sets an optional parameter to None."""
    if value in ([], None) and NoneType in get_args(parameter.annotation):
        return None
    return (
        dict(value)
        if get_origin(_unwrap_optional_type(parameter)) is Mapping
        else value
    )


def _parse_slicer(text: str) -> tuple[str, Selection]:
    attribute, sep, selection = text.partition("=")
    if not sep:
        raise ArgumentTypeError(f"expected NAME=A,B or NAME=LOW..HIGH, got {text!r}")
    low, range_sep, high = selection.partition("..")
    return attribute, (
        Between(low or None, high or None) if range_sep else selection.split(",")
    )
