"""Registry of warehouse jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analysis",
    "cube",
    "models",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
    "warehouse",
)


@cache
def jobs() -> dict[str, Job]:
    """Discover public functions that require only ``spark`` and ``source_dir`` and return a DataFrame."""
    registry = {}
    for package in (import_module(f"tramlake.{name}") for name in JOB_PACKAGES):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            registry |= {
                name: job for name, job in functions if name[0] != "_" and _is_job(job)
            }
    return dict(
        sorted(registry.items(), key=lambda entry: (entry[1].__module__, entry[0]))
    )


def summary(job: Job) -> str:
    """Return the first paragraph of a job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "source_dir"]
        and signature.return_annotation == "DataFrame"
    )
