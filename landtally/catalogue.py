"""Discover the available batch jobs and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from landtally import plans


def _is_batch_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    return inspect.getfullargspec(member).args == ["spark", "folder"]


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every function in ``landtally.plans`` whose positional parameters are exactly ``spark`` and ``folder``."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs.update(
            {
                name: member
                for name, member in vars(import_module(module.name)).items()
                if _is_batch_job(member, module.name)
            }
        )
    return dict(sorted(jobs.items()))
