"""Registry of built-in fund jobs: all public functions that require only ``(spark, data_dir)``.

Jobs that persist tables, a model or a manifest also accept an ``output`` path, which defaults to a
new path in the session's shared scratch directory.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

_JOB_PACKAGES = (
    "learning",
    "network",
    "plans",
    "portfolios",
    "rankings",
    "recommend",
    "sources",
    "streaming",
)


@cache
def ready_made_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the built-in jobs and return them keyed by name, in module order."""
    jobs = {}
    packages = [importlib.import_module(f"fundsieve.{name}") for name in _JOB_PACKAGES]
    module_iters = (
        pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.") for pkg in packages
    )
    for module_info in chain.from_iterable(module_iters):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_local_public and _get_required_parameters(function) == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
