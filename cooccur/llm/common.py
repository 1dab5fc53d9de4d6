"""Shared steps of the corpus operators: stored tables, folds, skewed joins and numbering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cooccur.plans import storage

# A group counts as large when it holds more than one row in this many, so
# fewer than this many groups can be large, whatever the size of the table.
LARGE_SHARE = 1000

# Rows numbered by one task in ``number_rows``.
ROWS_PER_PIECE = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; a small file that arrives in fewer splits than the
    cluster has cores is spread, so that work on its texts runs in parallel."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= cores else table.repartition(cores, table.columns[0])


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.  Cuts the lineage:
    a lost executor costs a read, not the work before it."""
    path = storage.new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for rows of one hash fold; a missing id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == fold


def attach(rows: DataFrame, groups: DataFrame, keys: list[str], weight: str, total: int) -> DataFrame:
    """Left join of ``rows`` with one row per group, safe for groups of any size.

    ``weight`` is the number of rows of each group and ``total`` that of all
    rows.  Groups above one row in ``LARGE_SHARE`` are fewer than that number,
    so they are broadcast and their rows stay where they are; the other rows
    meet their groups in a shuffle join.  Both inputs are read twice and
    should be stored tables."""
    is_large = F.col(weight) * LARGE_SHARE > total
    large = F.broadcast(groups.where(is_large))
    joined = rows.join(large, keys, "inner")
    rest = rows.join(F.broadcast(groups.where(is_large).select(*keys)), keys, "left_anti")
    return joined.unionByName(rest.join(groups.where(~is_large), keys, "left"))


def number_rows(rows: DataFrame, group: str, order: list[str], name: str, total: int) -> DataFrame:
    """``rows`` with ``name``: 0-based gapless numbers inside each group.

    A group is numbered in pieces by a hash of the ordering columns, so it may
    hold any share of the table; rows equal in all of ``order`` must be
    interchangeable.  ``rows`` is read twice and should be a stored table."""
    pieces = max(1, -(-total // ROWS_PER_PIECE))
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(pieces)))
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(group, "_piece")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*order))
    numbered = rows.withColumn("_inside", inside).join(offsets, [group, "_piece"])
    return numbered.withColumn(name, F.col("_before") + F.col("_inside") - 1).drop("_piece", "_before", "_inside")


def store_numbered(rows: DataFrame, group: list[str], order: list[str], name: str, label: str) -> DataFrame:
    """``rows`` stored with ``name``: 0-based gapless numbers inside each group.

    No group is gathered.  Each partition is sorted by group and ``order``, and its
    share of a group goes on where that of the partitions before it ended; so rows
    that are range-partitioned by group and ``order`` are numbered in that order."""
    arranged = rows.sortWithinPartitions(*group, *order).withColumn("_row", F.monotonically_increasing_id())
    # The upper bits of these ids number the partition that wrote the row.
    arranged = store(arranged, label).withColumn("_part", F.shiftright("_row", 33))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shares = arranged.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    shares = shares.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    shares = shares.select("_part", "_first", "_before", *[F.col(c).alias(f"_of_{c}") for c in group])
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group]
    joined = arranged.join(shares.withColumnRenamed("_part", "_share"), [F.col("_part") == F.col("_share"), *same])
    return joined.withColumn(name, F.col("_row") - F.col("_first") + F.col("_before")).select(*rows.columns, name)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
