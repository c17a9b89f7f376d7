"""A versioned commit log that makes changes to a folder atomic.

Data is written to a new subfolder and is immutable afterwards. It becomes visible once the next log
entry, which is created atomically, references it. Readers use a single entry, so they never see a
partial change, regardless of where a writer fails.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from linguapath.folders import create_text, entries, provisional_folder, read_text


class CommitConflict(RuntimeError):
    """Another writer has committed since this one read the log."""


class CommitLog:
    """Manages a folder's ``_commits/N.json`` entries, numbered from 1, and their data."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._offered: set[str | None] = set()

    def latest(self) -> int:
        """Return the latest version, or 0 if the log is empty."""
        file_names = entries(self._spark, f"{self._folder}/_commits")
        return max((int(name.removesuffix(".json")) for name in file_names), default=0)

    def entry(self, version: int) -> dict[str, Any]:
        """Read the log entry for ``version``."""
        return json.loads(read_text(self._spark, self._path(version)))

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield the relative path of a new staging subfolder, deleted on exit unless committed."""

        def to_relative_path(path: str) -> str:
            return path.removeprefix(f"{self._folder}/")

        def may_be_committed(path: str) -> bool:
            return to_relative_path(path) in self._offered

        with provisional_folder(
            self._spark, f"{self._folder}/data", may_be_committed
        ) as path:
            yield to_relative_path(path)

    def commit(
        self, base_version: int, entry: dict[str, Any], staging_dir: str | None = None
    ) -> int:
        """Append ``entry`` if ``base_version`` is still the latest, and return the new version."""
        # A commit that raises may still have taken effect, so its data must be retained.
        self._offered.add(staging_dir)
        if not create_text(
            self._spark, self._path(base_version + 1), json.dumps(entry)
        ):
            self._offered.discard(staging_dir)
            raise CommitConflict(f"another writer has changed {self._folder}")
        return base_version + 1

    def _path(self, version: int) -> str:
        return f"{self._folder}/_commits/{version:06d}.json"
