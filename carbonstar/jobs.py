"""Discover jobs: public functions that take ``spark`` and ``source`` and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

PACKAGES = (
    "reports",
    "sources",
    "maintenance",
    "audits",
    "analytics",
    "streaming",
    "estimates",
    "models",
    "views",
)

Job = Callable[..., DataFrame]


def discover_jobs(package: str) -> list[Job]:
    parent = import_module(f"carbonstar.{package}")
    modules = (
        import_module(f"{parent.__name__}.{m.name}")
        for m in iter_modules(parent.__path__)
    )
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        and function.__annotations__.get("return") == "DataFrame"
    ]
