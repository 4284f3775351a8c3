"""A commit log stored as sequentially numbered JSON files on any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

from tenderloom.sources.files import get_file_system, to_hadoop_path


class CommitLog:
    """A log of immutable, atomically written entries, versioned from 1 and optionally named."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._spark = spark
        self._files = get_file_system(spark, folder)

    def last_number(self) -> int:
        """Return the latest version, or 0 if empty. Uses binary search because listing a long log is slow."""
        low, high = 0, 1
        while self._files.exists(self._entry(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._entry(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, version: int) -> dict[str, Any]:
        """Read the entry at the given version."""
        return self._load(self._entry(version))

    def add(self, version: int, entry: dict[str, Any]) -> bool:
        """Write an entry at `version`. Return False if another writer has already committed that version."""
        return self._publish(self._entry(version), entry)

    def name(self, version: int, name: str) -> None:
        """Register a name for a version so that `find` can look it up without scanning the log."""
        self._publish(self._named(name), version)

    def find(self, name: str) -> int | None:
        """Return the version registered under `name`, or None if there is none."""
        path = self._named(name)
        return self._load(path) if self._files.exists(path) else None

    def _load(self, path: Any) -> Any:
        with closing(self._files.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def _publish(self, target: Any, content: Any) -> bool:
        if self._files.exists(target):
            return False
        temp_path = to_hadoop_path(
            self._spark, f"{target.getParent().toString()}/.draft-{uuid.uuid4().hex}"
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(content, indent=1, default=str).encode())
        if not self._files.exists(target) and self._files.rename(temp_path, target):
            return True
        if not self._files.exists(target):
            raise OSError(f"cannot publish {target.toString()}")
        return False

    def _entry(self, version: int) -> Any:
        return to_hadoop_path(self._spark, f"{self._folder}/{version:010d}.json")

    def _named(self, name: str) -> Any:
        return to_hadoop_path(self._spark, f"{self._folder}/names/{name}.json")
