"""Discover the jobs that can be run on a folder of tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tollbook import models, plans, streaming


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions whose parameters start with `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on the ledger tables, keyed by name."""
    module_names = (
        module_info.name
        for package in (plans, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return discover_jobs(*map(importlib.import_module, module_names))
