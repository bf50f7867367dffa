"""Build the CLI from the command functions and map each command's outcome to an exit code."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import is_dataclass
from datetime import date

from pyspark.sql import SparkSession

from staylake.cli import loading, reports, streams, tables
from staylake.cli.help_texts import HELP
from staylake.session import build_session

DESCRIPTION = """Load, stream, serve and maintain hotel bookings. A table is given as database.table,
or as a location with a slash in it. A stream works off what is there and stops, unless --every-ms
tells it to keep running."""

_log = logging.getLogger("staylake")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return 0 on success or 1 on failure. Usage errors exit with code 2."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    needs_session = spark is None and "spark" in inspect.signature(args.job).parameters
    try:
        with _create_session(args) if needs_session else nullcontext(spark) as session:
            _call_job(args.job, vars(args) | {"spark": session})
    except Exception:
        _log.exception("%s failed", args.command)
        return 1
    _log.info("%s finished", args.command)
    return 0


def _create_session(args: argparse.Namespace) -> SparkSession:
    # Use the Hive catalog so tables persist across runs. The plan command only needs temporary tables.
    catalog_conf = (
        {} if args.job is tables.plan else {"spark.sql.catalogImplementation": "hive"}
    )
    return build_session(f"staylake {args.command}", catalog_conf | dict(args.conf))


def _discover_commands() -> list[Callable]:
    """Return the functions defined in the command modules, in definition order."""
    return [
        member
        for module in (loading, tables, streams, reports)
        for member in vars(module).values()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staylake", description=DESCRIPTION)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for job in _discover_commands():
        name = job.__name__.replace("_", "-")
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            help="a Spark setting, KEY=VALUE",
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add one option per parameter, expanding dataclasses into fields. Options with no default are required."""
    for parameter in inspect.signature(job).parameters.values():
        flag = "--" + parameter.name.replace("_", "-")
        param_type = parameter.annotation
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is not SparkSession:
            required = parameter.default is parameter.empty
            help_text = HELP[parameter.name]
            if parameter.default and not required:
                help_text += " (default: %(default)s)"
            parser.add_argument(
                flag,
                required=required,
                default=parameter.default,
                help=help_text,
                **_argument_kwargs(param_type),
            )


def _argument_kwargs(param_type: type) -> dict:
    if param_type is bool:
        return {"action": "store_true"}
    if param_type is date:
        return {"type": date.fromisoformat}
    if typing.get_origin(param_type) is Sequence:
        return {"nargs": "+", "type": typing.get_args(param_type)[0]}
    return {"type": param_type}


def _call_job(job: Callable, arg_values: dict) -> object:
    """Call ``job`` with arguments looked up by parameter name, building dataclass arguments recursively."""

    def resolve_argument(parameter: inspect.Parameter) -> object:
        param_type = parameter.annotation
        return (
            _call_job(param_type, arg_values)
            if is_dataclass(param_type)
            else arg_values[parameter.name]
        )

    return job(*map(resolve_argument, inspect.signature(job).parameters.values()))


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
