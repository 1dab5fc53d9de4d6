"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A new batch is
reduced to one row per digest, anti-joined with the index by a sort-merge join
that leaves the index where it lies, and what is new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.llm.common import attach, read_table, store
from cooccur.plans import storage


class DigestIndex:
    """Digests of all texts seen so far, with the document that stands for each.

    ``path`` is a shared folder; an index that is already there is opened, for
    which ``buckets`` must be the number it was made with."""

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, first_size BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add ``docs`` (doc_id, text) and tell for each row which document stays.

        Returns doc_id, digest, keep_id, group_size (rows of this batch with the
        same text) and kept.  A text already in the index keeps its earlier
        document; of equal new texts the largest doc_id stays.  A null text
        counts as empty.  Repeated rows of one doc_id are one document and share
        its decision; a null doc_id stays only if no equal text has an id."""
        digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256))
        rows = store(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest")), "digests")
        groups = store(
            rows.groupBy("digest").agg(F.max("doc_id").alias("new_id"), F.count(F.lit(1)).alias("group_size")),
            "digest-groups",
        )
        new = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        new.select("digest", F.col("new_id").alias("keep_id"), F.col("group_size").alias("first_size")).write.insertInto(
            self.table
        )
        entries = self.entries().select("digest", "keep_id").hint("merge")
        decided = store(groups.join(entries, "digest").select("digest", "keep_id", "group_size"), "digest-decisions")
        found = attach(rows, decided, ["digest"], "group_size", rows.count())
        return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, storage.new_run_dir(spark, "digest-index"), buckets)
    found = index.deduplicate(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
