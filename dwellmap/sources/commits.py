"""A commit log of versioned manifests that track the current Parquet folders.

Jobs write their output to new folders and then atomically commit one small manifest. Until then,
readers see the previous version, so a job that fails midway has no visible effect.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from dwellmap import filesystem

Manifest = dict[str, Any]


class ConcurrentRunError(RuntimeError):
    """This run conflicted with a concurrent run. It committed nothing and is safe to retry."""


@dataclass(frozen=True)
class CommitLog:
    """A folder of manifests with consecutive version numbers starting at 1."""

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, Manifest]:
        """Return the latest version and its manifest, or ``(0, {})`` if the log is empty."""
        upper = 1
        while not self._is_unused(upper):
            upper *= 2
        version = (
            bisect_left(range(upper), True, lo=upper // 2 + 1, key=self._is_unused) - 1
        )
        if version == 0:
            return 0, {}
        return version, json.loads(
            filesystem.read_text(self.spark, self._path(version))
        )

    def append(self, base_version: int, manifest: Manifest) -> None:
        """Commit version ``base_version + 1``, or raise ``ConcurrentRunError`` if it exists."""
        try:
            filesystem.write_text_atomically(
                self.spark, self._path(base_version + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"{self.folder} changed after version {base_version}"
            ) from error

    def _is_unused(self, version: int) -> bool:
        return not filesystem.exists(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
