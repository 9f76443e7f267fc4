"""Job discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from matwarden import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, source, ...)`` functions in `plans` and `streaming`, by name.

    Functions named ``read_*`` are excluded because they only load input for other jobs.
    """
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
