"""Look up analyses by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from basketflow.queries import (
    cleaning,
    ingestion,
    models,
    patterns,
    quality,
    rules,
    sales,
    streams,
)


def get_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return all analyses keyed by function name, in module order."""
    return {
        name: function
        for module in (
            ingestion,
            cleaning,
            quality,
            sales,
            rules,
            patterns,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
