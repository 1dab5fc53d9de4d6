"""Collocations of a corpus that arrives as documents rather than counts.

The documents must carry a ``year``.  Every token is a 1-gram of count 1 and
every pair of adjacent tokens a 2-gram of count 1 (pairs are formed before
filtering).  A token is kept when it has at least two code points and its
lower case is not a stop entry; a pair is kept when both tokens are.

The texts are tokenized once: each token is emitted with its successor, the
stop-list test is attached to both, and a single aggregation on
(decade, w1, w2) counts words (w2 null) and pairs together.  Word and pair
counts then go through the same totals, joins, scores and ranking as the
n-gram corpora.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cooccur.functions.text import code_points, decade_of
from cooccur.operators import counts, ranking
from cooccur.operators.prepare import MIN_WORD_LENGTH
from cooccur.operators.sizing import side_table
from cooccur.plans import storage
from cooccur.plans.collocations import DEFAULT_K
from cooccur.sources import documents

STOP_ENTRY_SCHEMA = T.StructType([T.StructField("word", T.StringType())])


def document_counts(docs: DataFrame, stop_entries: list[str]) -> DataFrame:
    """(decade, w1, w2, count) with w2 null for word counts: kept tokens and
    kept adjacent pairs of documents (doc_id, text, year)."""
    spark = docs.sparkSession
    stops = side_table(spark.createDataFrame([(w,) for w in dict.fromkeys(stop_entries)], STOP_ENTRY_SCHEMA))
    rows = documents.token_successor_rows(documents.spread(docs))

    def flagged(df: DataFrame, word: str, flag: str) -> DataFrame:
        listed = stops.select(F.col("word").alias(f"_key_{flag}"), F.lit(True).alias(f"_stop_{flag}"))
        keyed = df.withColumn(f"_key_{flag}", F.lower(F.col(word)))
        return keyed.join(listed, [f"_key_{flag}"], "left").drop(f"_key_{flag}")

    tested = flagged(flagged(rows, "w1", "1"), "w2", "2")
    kept1 = (code_points(F.col("w1")) >= MIN_WORD_LENGTH) & F.col("_stop_1").isNull()
    kept2 = F.col("w2").isNotNull() & (code_points(F.col("w2")) >= MIN_WORD_LENGTH) & F.col("_stop_2").isNull()
    emitted = F.array(
        F.when(kept1, F.struct(F.col("w1").alias("w1"), F.lit(None).cast("string").alias("w2"))),
        F.when(kept1 & kept2, F.struct(F.col("w1").alias("w1"), F.col("w2").alias("w2"))),
    )
    grams = tested.select(decade_of(F.col("year")).alias("decade"), F.explode(emitted).alias("_g")).where(
        F.col("_g").isNotNull()
    )
    return grams.groupBy("decade", F.col("_g.w1").alias("w1"), F.col("_g.w2").alias("w2")).agg(
        F.count(F.lit(1)).alias("count")
    )


def collocations_from_documents(
    docs: DataFrame, stop_entries: list[str], corpus: str = "documents", k: int = DEFAULT_K
) -> DataFrame:
    """Top k collocations per decade of a document corpus, under ``corpus``.

    The combined counts are persisted for the run, as words and pairs are both
    taken from them.  The words, a small part that the totals and both joins
    read, are kept apart.  The report is stored in a fresh run folder and read back."""
    combined = document_counts(docs, stop_entries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = combined.where(F.col("w2").isNull()).select(
            F.lit(corpus).alias("corpus"), "decade", F.col("w1").alias("word"), F.col("count").alias("c")
        )
        words = storage.checkpointed(found)
        pairs = combined.where(F.col("w2").isNotNull()).select(
            F.lit(corpus).alias("corpus"), "decade", "w1", "w2", F.col("count").alias("c12")
        )
        with_n = counts.attach_totals(words, counts.decade_totals(words))
        joined = counts.attach_first_count(pairs, with_n)
        scored = ranking.score_pairs(counts.attach_second_count(joined, words)).select(*ranking.SCORED_COLUMNS)
        out = storage.new_run_dir(docs.sparkSession, "document_collocations")
        ranking.report(scored, k).write.parquet(out)
    finally:
        combined.unpersist()
    return docs.sparkSession.read.parquet(out)
