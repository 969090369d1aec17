"""Command-line interface. Each command's options come from its function's keyword arguments."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from types import NoneType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from shoptide import catalog
from shoptide.functions.times import Seconds, parse_duration
from shoptide.session import build_session
from shoptide.sinks.console import watch
from shoptide.sinks.tables import overwrite_table
from shoptide.sources.feeds import FEEDS
from shoptide.sources.inputs import read_stored
from shoptide.streaming.job import send_heartbeat
from shoptide.streaming.pace import Pace

Settings = Mapping[str, Any]

_PACE_SETTINGS = tuple(inspect.signature(Pace).parameters)


def _add_option(parser: argparse.ArgumentParser, function: Callable, name: str) -> None:
    """Add an option for parameter ``name`` of ``function``. If omitted, its default applies."""
    param_type = get_type_hints(function, include_extras=True)[name]
    default = inspect.signature(function).parameters[name].default
    if NoneType in get_args(param_type):
        param_type = get_args(param_type)[0]
    if param_type is Pace:
        parser.epilog = inspect.getdoc(Pace)
        for setting in _PACE_SETTINGS:
            _add_option(parser, Pace, setting)
        return

    if param_type == Seconds:
        option_kwargs = {"type": parse_duration, "metavar": "DURATION"}
    elif param_type is date:
        option_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    elif param_type is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Literal:
        option_kwargs = {"choices": get_args(param_type)}
    else:
        option_kwargs = {"type": param_type}
    is_required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        required=is_required,
        default=argparse.SUPPRESS,
        help=None if is_required else f"default: {default!r}",
        **option_kwargs,
    )


def _add_command(subparsers, name: str, function: Callable, action: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "'")
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(
        name,
        help=f"[live] {summary}" if catalog.supports_streaming(function) else summary,
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(action=partial(action, function), input=[], output=None)
    positional = catalog.get_positional_parameters(function)
    if inputs := tuple(
        param.upper() for param in positional if param not in ("spark", "output")
    ):
        input_help = (
            "a path, with table:, raw:, text: or topic: in front to say what it holds"
        )
        parser.add_argument(
            "--input", required=True, nargs=len(inputs), metavar=inputs, help=input_help
        )
    if "output" in positional or action is _analyze:
        parser.add_argument("--output", required=True, metavar="FOLDER")
    for setting in inspect.signature(function).parameters:
        if setting not in positional:
            _add_option(parser, function, setting)


def _run(
    job: Callable,
    spark: SparkSession,
    inputs: list[str],
    output: str | None,
    settings: Settings,
) -> DataFrame | None:
    job_kwargs = {
        name: value for name, value in settings.items() if name not in _PACE_SETTINGS
    }
    if run_options := {
        name: value for name, value in settings.items() if name in _PACE_SETTINGS
    }:
        job_kwargs["pace"] = Pace(**run_options)
    return job(spark, *inputs, *([output] if output else []), **job_kwargs)


def _analyze(
    analysis: Callable,
    spark: SparkSession,
    inputs: list[str],
    output: str,
    settings: Settings,
) -> DataFrame:
    feeds = [FEEDS[name] for name in catalog.get_positional_parameters(analysis)]
    input_dfs = [
        read_stored(spark, *source).accepted
        for source in zip(inputs, feeds, strict=True)
    ]
    return overwrite_table(
        analysis(*input_dfs, **settings), f"{output}/{analysis.__name__}"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser("shoptide", description="Shop analytics on Spark.")
    parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N result rows"
    )
    groups = parser.add_subparsers(required=True, metavar="COMMAND")
    for group, help_text, functions, action in (
        ("run", "Run a live or batch job.", catalog.discover_jobs(), _run),
        (
            "analyze",
            "Run an analysis in batch and store it.",
            catalog.discover_analyses(),
            _analyze,
        ),
    ):
        subparser = groups.add_parser(group, help=help_text)
        commands = subparser.add_subparsers(required=True, metavar="NAME")
        for name, function in functions.items():
            _add_command(commands, name, function, action)
    _add_command(groups, "watch", watch, _run)
    _add_command(groups, "heartbeat", send_heartbeat, _run)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = build_parser()
    settings = vars(parser.parse_args(argv))
    action, inputs, output, show = map(
        settings.pop, ("action", "input", "output", "show")
    )
    spark = SparkSession.getActiveSession() or build_session("shoptide")
    try:
        result = action(spark, inputs, output, settings)
    except (ValueError, FileExistsError) as exc:
        parser.error(str(exc))
    if show and result is not None:
        result.show(show, truncate=False)
