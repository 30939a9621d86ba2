"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "plans",
    "jobs",
    "analytics",
    "streaming",
    "estimates",
    "graphs",
    "models",
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in each package's `queries` module whose first parameters are `(spark, data_dir)`."""
    modules = (
        importlib.import_module(f"footfall.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
