"""Count tables that take in batches by writing only what the batch holds."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.plans import storage

# Batches that a reader adds up before they are written as one.
MOST_PARTS = 16


class CountStore:
    """Counts by ``keys`` in a shared folder, with what has been merged into them.

    Each merge writes the batch's own keys as a new part, then a small numbered
    mark that lists the parts that count and holds the caller's ``state``.  Reading
    adds the parts up.  A merge cut off before its mark leaves a part that no mark
    names, and can be repeated.  Every ``MOST_PARTS`` merges the parts are written as one,
    so a batch costs its own size and a share of a full rewrite.

    ``combine`` tells for each value column how its values of a key are added up."""

    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], combine: dict[str, Callable[[str], Column]]
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.combine = combine

    def _latest(self) -> tuple[int, dict]:
        marks = storage.list_names(self.spark, f"{self.path}/marks")
        if not marks:
            return -1, {"parts": [], "state": {}}
        number = max(int(name) for name in marks if name.isdigit())
        return number, json.loads(storage.read_small_file(self.spark, f"{self.path}/marks/{number}"))

    def state(self) -> dict:
        """What the last merge left as its state; empty for a new store."""
        return self._latest()[1]["state"]

    def _sum(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[add(name).alias(name) for name, add in self.combine.items()])

    def _read(self, parts: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/parts/{part}" for part in parts])

    def read(self) -> DataFrame | None:
        """One row per key, or None for a new store."""
        parts = self._latest()[1]["parts"]
        return self._sum(self._read(parts)) if parts else None

    def merge(self, batch: DataFrame, state: dict) -> None:
        """Add ``batch``, with one row per key at most, and commit ``state``."""
        number, mark = self._latest()
        parts, rows = mark["parts"], batch.select(*self.keys, *self.combine)
        if len(parts) >= MOST_PARTS:
            rows, parts = self._sum(self._read(parts).unionByName(rows)), []
        part = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/parts/{part}")
        mark = json.dumps({"parts": [*parts, part], "state": state})
        storage.write_small_file(self.spark, f"{self.path}/marks/{number + 1}", mark)


def word_count_store(spark: SparkSession, path: str) -> CountStore:
    """Store of (corpus, decade, word, c)."""
    return CountStore(spark, path, ["corpus", "decade", "word"], {"c": F.sum})


def pair_count_store(spark: SparkSession, path: str) -> CountStore:
    """Store of (corpus, decade, w1, w2, c12)."""
    return CountStore(spark, path, ["corpus", "decade", "w1", "w2"], {"c12": F.sum})
