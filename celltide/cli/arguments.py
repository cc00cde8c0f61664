"""Build argparse subcommands from function signatures."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, get_args

from celltide.schemas import TableSpec, get_table_spec


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime. Input without an offset is assumed UTC."""
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def table_name(text: str) -> TableSpec:
    try:
        return get_table_spec(text)
    except ValueError as error:
        raise ArgumentTypeError(error) from error


_ARGUMENT_PARSERS = {
    bool: None,
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: utc_time,
    TableSpec: table_name,
    Sequence[str]: str,
}


def add_command(subparsers: Any, function: Callable, given: int) -> ArgumentParser:
    """Add a subcommand for ``function``, whose first ``given`` parameters the caller supplies.

    Parameters without a default become positional arguments, and the rest become options.
    Parameters whose type has no command-line parser keep their default.
    """
    name = function.__name__.replace("_", "-")
    description = inspect.getdoc(function)
    summary = description.partition("\n")[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    exposed_params = []
    for parameter in list(inspect.signature(function).parameters.values())[given:]:
        arg_type = parameter.annotation
        if isinstance(arg_type, UnionType):
            (arg_type,) = set(get_args(arg_type)) - {NoneType}
        if arg_type not in _ARGUMENT_PARSERS:
            continue
        kwargs = {
            "type": _ARGUMENT_PARSERS[arg_type],
            "nargs": "+" if arg_type == Sequence[str] else None,
        }
        if arg_type is bool:
            kwargs = {"action": "store_true"}
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, **kwargs)
        else:
            option = f"--{parameter.name.replace('_', '-')}"
            help_text = None if parameter.default is None else "default: %(default)s"
            command.add_argument(
                option, default=parameter.default, help=help_text, **kwargs
            )
        exposed_params.append(parameter.name)
    command.set_defaults(name=name, function=function, offered=exposed_params)
    return command


def call_command(arguments: Namespace, *given: object) -> Any:
    """Call the selected command's function with ``given`` followed by the parsed arguments."""
    kwargs = {name: getattr(arguments, name) for name in arguments.offered}
    return arguments.function(*given, **kwargs)
