"""Bounded samples of labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows_per_class: int) -> DataFrame:
    """Texts of up to ``rows_per_class`` documents of each class: doc_id, text, label.

    Documents are drawn by a hash of their id from the labelled rows that are
    ``usable``.  Repeated labels of a document count once, as 1 if any is."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = [known.where(F.col("label") == value).orderBy(*order).limit(rows_per_class) for value in (0, 1)]
    chosen = F.broadcast(drawn[0].union(drawn[1]))
    return docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
