"""Commit log for a table, model or job, stored as a directory of numbered JSON records.

Data is written before its commit record, so an interrupted write is never visible to readers.
"""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from cardsieve.sources import files


class Journal:
    """Append-only log of immutable records, numbered consecutively from 0. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"

    def _missing(self, version: int) -> bool:
        return not files.exists(self.spark, self._path(version))

    def __len__(self) -> int:
        """Count records by binary search, because a stream's journal grows too large to list on every micro-batch."""
        upper_bound = 1
        while not self._missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=self._missing
        )

    def read(self, version: int) -> dict:
        if self._missing(version):
            raise LookupError(f"{self.folder} has no version {version}")
        return json.loads(files.read_text(self.spark, self._path(version)))

    def read_all(self) -> list[dict]:
        return [self.read(version) for version in range(len(self))]

    def last(self) -> dict | None:
        count = len(self)
        return self.read(count - 1) if count else None

    def write(self, version: int, record: dict) -> None:
        files.publish_text(self.spark, self._path(version), json.dumps(record))
