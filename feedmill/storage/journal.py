"""A durable, append-only log of small records, each stored as a numbered JSON file."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from feedmill.storage.files import Folder


class Journal:
    """A log of immutable records, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def __len__(self) -> int:
        # Exponential search needs O(log n) existence checks, whereas listing the folder is O(n).
        bound = 1
        while not self._lacks(bound - 1):
            bound *= 2
        return bisect_left(range(bound - 1), True, lo=bound // 2, key=self._lacks)

    def __getitem__(self, number: int) -> dict:
        if self._lacks(number):
            raise IndexError(f"{self._folder.path} has no record {number}")
        return json.loads(self._folder.read_text(_file_name(number)))

    def latest(self) -> dict | None:
        count = len(self)
        return self[count - 1] if count else None

    def add(self, number: int, record: dict) -> None:
        """Write a record; raise ``FileExistsError`` if another writer already used ``number``."""
        self._folder.create_text(_file_name(number), json.dumps(record))

    def _lacks(self, number: int) -> bool:
        return not self._folder.contains(_file_name(number))


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
