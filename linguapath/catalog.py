"""Discovery of the package's batch and streaming jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame

from linguapath.streaming.job import StreamJob

JOB_PACKAGES = (
    "sources",
    "plans",
    "history",
    "quality",
    "analysis",
    "disclosure",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take ``(spark, source, ...)`` and return a DataFrame."""
    jobs = {}
    for name, member in _iter_definitions():
        if inspect.isfunction(member):
            signature = inspect.signature(member, eval_str=True)
            takes_source = list(signature.parameters)[:2] == ["spark", "source"]
            if takes_source and signature.return_annotation is DataFrame:
                jobs[name] = member
    return jobs


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    """Find the public ``StreamJob`` subclasses, keyed by job name."""
    classes = (member for _, member in _iter_definitions() if inspect.isclass(member))
    return {
        cls.name: cls
        for cls in classes
        if issubclass(cls, StreamJob) and cls is not StreamJob
    }


def _iter_definitions() -> Iterator[tuple[str, Any]]:
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"linguapath.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if getattr(
                    member, "__module__", None
                ) == module.name and not name.startswith("_"):
                    yield name, member
