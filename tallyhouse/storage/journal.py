"""A commit log for table metadata, stored separately so that the data folder stays plain Parquet."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from tallyhouse.storage.files import Files


class CommitLog:
    """Append-only log of versioned JSON entries for table ``name`` in ``folder``. The latest is the current state."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.path = f"{folder}/_journal/{name}"
        self.files = Files(spark, folder)

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if the log is empty."""
        version = self._last_number()
        return (
            json.loads(self.files.read_text(self._note_path(version)))
            if version
            else {}
        )

    def add(self, entry: dict) -> None:
        """Append an entry atomically."""
        self.files.write_text(
            self._note_path(self._last_number() + 1), json.dumps(entry)
        )

    def _note_path(self, version: int) -> str:
        return f"{self.path}/{version:010d}.json"

    def _last_number(self) -> int:
        """Find the latest version. Versions are contiguous from 1, so exponential search stays fast on long logs."""
        upper_bound = 1
        while not self._is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_missing
        )

    def _is_missing(self, version: int) -> bool:
        return not self.files.exists(self._note_path(version))
