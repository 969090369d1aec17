"""Discovery of the jobs, queries and analyses that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import walk_packages

from shoptide import plans
from shoptide.sources.feeds import FEEDS


def get_positional_parameters(function: Callable) -> list[str]:
    """Return the names of a function's positional-or-keyword parameters."""
    parameters = inspect.signature(function).parameters.values()
    return [
        param.name for param in parameters if param.kind is param.POSITIONAL_OR_KEYWORD
    ]


def _iter_public_functions() -> Iterator[Callable]:
    for module_info in walk_packages(plans.__path__, f"{plans.__name__}."):
        module = import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                yield function


def _find_functions_by_signature(
    predicate: Callable[[list[str]], bool],
) -> dict[str, Callable]:
    functions = (
        func
        for func in _iter_public_functions()
        if predicate(get_positional_parameters(func))
    )
    return {function.__name__: function for function in functions}


def discover_jobs() -> dict[str, Callable]:
    """Return the jobs: functions that take ``(spark, inputs..., output)`` and write tables."""
    return _find_functions_by_signature(
        lambda names: names[:1] == ["spark"] and names[-1:] == ["output"]
    )


def discover_queries() -> dict[str, Callable]:
    """Return the queries: functions that take ``(spark, data_dir)`` and use default settings."""
    return _find_functions_by_signature(lambda names: names == ["spark", "data_dir"])


def discover_analyses() -> dict[str, Callable]:
    """Return each query's batch implementation, if any: a function that takes feed DataFrames."""
    analyses = _find_functions_by_signature(
        lambda names: bool(names) and set(names) <= FEEDS.keys()
    )
    return {name: analyses[name] for name in discover_queries() if name in analyses}


def supports_streaming(job: Callable) -> bool:
    """Return whether a job can run in streaming mode."""
    return "pace" in inspect.signature(job).parameters
