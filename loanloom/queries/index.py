"""Discovery of the built-in queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanloom.queries import (
    analysis,
    dashboard,
    details,
    extracts,
    history,
    ingest,
    loans,
    marts,
    models,
    quality,
    silver,
    streams,
)

_MODULES = (
    ingest,
    quality,
    silver,
    marts,
    dashboard,
    details,
    history,
    loans,
    analysis,
    extracts,
    streams,
    models,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
