"""Sizes checked at run time: of side tables before a broadcast, of shuffles before a large job.

Stop lists and decade totals are small by nature, but they are user data, so
their size is checked at run time before they are shipped to every
task.  A table within the bound is collected once and broadcast as a local
relation: the main job then neither rescans its source nor recomputes it.
Beyond the bound the caller gets ``None`` and plans a shuffle join instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bounds for side tables shipped to every task: rows, and characters of text in them.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_TEXT = 1 << 25
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def bounded_local_copy(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_text: int = MAX_BROADCAST_TEXT
) -> DataFrame | None:
    """A broadcast-hinted local copy of ``df`` if it has at most ``max_rows`` rows
    and ``max_text`` characters, else ``None``.  Reads at most ``max_rows + 1`` rows to decide."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows or sum(len(value) for row in rows for value in row if isinstance(value, str)) > max_text:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def side_table(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` as a checked broadcast copy when small, else unchanged so that
    Spark joins it with a shuffle (and adaptive skew handling)."""
    local = bounded_local_copy(df, max_rows)
    return df if local is None else local


@contextmanager
def shuffle_tasks(spark: SparkSession, least: int) -> Iterator[None]:
    """Shuffles of the jobs run inside have at least ``least`` partitions.

    With a fixed number, what a task sorts and sums grows with the input.  Adaptive
    execution joins partitions that turn out small."""
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, max(int(before), least))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
