"""Registry of queries and jobs: the public functions whose first parameters are ``spark`` and ``source``."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

AREAS = ("report", "plans", "quality", "legacy", "insights", "streaming", "models")

Jobs = dict[str, Callable[..., DataFrame]]


@cache
def jobs() -> Jobs:
    """Return all jobs by name, in ``AREAS`` order and in definition order within each module."""
    registry = {}
    for area in AREAS:
        package = import_module(f"{__package__}.{area}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            registry |= discover_jobs(import_module(module_info.name))
    return registry


def discover_jobs(module: ModuleType) -> Jobs:
    functions = {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    }
    return {
        name: job
        for name, job in functions.items()
        if not name.startswith("_") and _has_job_signature(job)
    }


def _has_job_signature(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
