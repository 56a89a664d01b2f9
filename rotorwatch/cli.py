"""Run a batch job, a streaming job or a named query. Options mirror the function's parameters."""

import argparse
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from importlib import import_module
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.session import session_builder
from rotorwatch.settings import DAY, HOUR, MINUTE, SECOND, Period
from rotorwatch.sources.tables import publish

_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def duration(text: str) -> timedelta:
    """Parse a duration such as `10s`, `5m`, `6h` or `1d`."""
    match = re.fullmatch(r"([0-9]+)([smhd])", text)
    if match is None:
        raise ValueError(text)
    return int(match[1]) * _UNITS[match[2]]


def period(text: str) -> Period:
    """Parse a period such as `2014-05-01..2015-01-01`."""
    start, end = text.split("..")
    return Period(datetime.fromisoformat(start), datetime.fromisoformat(end))


_PARSERS_BY_TYPE: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    timedelta: duration,
    Period: period,
}


def find_entry_points(package: str) -> Iterator[Callable]:
    """Yield the public functions in a package's modules whose first parameter is `spark`."""
    for module_info in pkgutil.iter_modules(
        import_module(package).__path__, f"{package}."
    ):
        for name, func in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            is_public_api = func.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public_api and list(inspect.signature(func).parameters)[:1] == [
                "spark"
            ]:
                yield func


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point, under `job`, `stream` or `query`."""
    streaming_jobs = [
        func
        for func in find_entry_points("rotorwatch.streaming")
        if inspect.signature(func).return_annotation is StreamingQuery
    ]
    groups = {
        "job": ("run a batch job on locations", find_entry_points("rotorwatch.jobs")),
        "stream": ("run a streaming job on a landing folder", streaming_jobs),
        "query": (
            "run a named query on a data folder",
            find_entry_points("rotorwatch.queries"),
        ),
    }
    parser = argparse.ArgumentParser(prog="rotorwatch", description=__doc__)
    group_parsers = parser.add_subparsers(required=True, metavar="KIND")
    for group_name, (help_text, entry_points) in groups.items():
        command_parsers = group_parsers.add_parser(
            group_name, help=help_text
        ).add_subparsers(required=True, metavar="NAME")
        for func in entry_points:
            docstring = inspect.getdoc(func)
            subparser = command_parsers.add_parser(
                func.__name__, help=docstring.split("\n")[0], description=docstring
            )
            subparser.set_defaults(function=func)
            for parameter in list(inspect.signature(func).parameters.values())[1:]:
                _add_option(subparser, parameter)
            if inspect.signature(func).return_annotation is DataFrame:
                subparser.add_argument(
                    "--save", help="write the result here instead of showing it"
                )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for `parameter`. Unsupported types, such as callables, keep their defaults."""
    flag = "--" + parameter.name.removesuffix("_path").replace("_", "-")
    kwargs = {"dest": parameter.name, "required": parameter.default is parameter.empty}
    if not kwargs["required"]:
        kwargs.update(default=parameter.default, help="default: %(default)s")

    hint = parameter.annotation
    if hint is bool:
        parser.add_argument(flag, action="store_true", **kwargs)
    elif get_origin(hint) is Sequence:
        parser.add_argument(
            flag, nargs="+", type=_PARSERS_BY_TYPE[get_args(hint)[0]], **kwargs
        )
    elif get_origin(hint) is UnionType and NoneType in get_args(hint):
        if parse_value := _PARSERS_BY_TYPE.get(get_args(hint)[0]):
            parser.add_argument(
                flag,
                type=lambda text: None if text == "none" else parse_value(text),
                **kwargs,
            )
    elif hint in _PARSERS_BY_TYPE:
        parser.add_argument(flag, type=_PARSERS_BY_TYPE[hint], **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv`, which defaults to the process arguments, and run the selected command."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    func = options.pop("function")
    save_path = options.pop("save", None)
    spark = session_builder(f"rotorwatch {func.__name__}").getOrCreate()
    try:
        result = func(spark, **options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"rotorwatch: {error}\n")

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif save_path:
        publish(result, save_path)
    elif result is not None:
        result.show(truncate=False)
