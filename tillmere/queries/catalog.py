"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillmere.queries import estimates, files, jobs, reports, steps, streams


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions in definition order, excluding imported functions."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return get_public_functions(files, steps, jobs, streams, reports, estimates)
