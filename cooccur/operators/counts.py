"""Decade totals, word and pair counts, and the joins that bring a pair's
word counts together.

All sums are exact 64-bit sums with map-side partial aggregation, one row per
key however the input is split.  The word-count table feeds three consumers
(the totals and both joins), so callers that use it more than once should
persist it (``CollocationJob`` does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.operators.sizing import bounded_local_copy


def word_counts(kept_unigrams: DataFrame) -> DataFrame:
    """(corpus, decade, word, c): case-sensitive sum of kept 1-gram counts."""
    return kept_unigrams.groupBy("corpus", "decade", "word").agg(F.sum("occurrences").alias("c"))


def decade_totals(counts: DataFrame) -> DataFrame:
    """(corpus, decade, n): tokens of kept 1-grams per corpus and decade.

    Derived from the word counts, so the 1-grams are processed only once."""
    return counts.groupBy("corpus", "decade").agg(F.sum("c").alias("n"))


def pair_counts(kept_pairs: DataFrame) -> DataFrame:
    """(corpus, decade, w1, w2, c12): ordered pairs, w1 = w2 allowed, no minimum.

    Grouping on all four key columns spreads a hot first word over many
    tasks; the map side pre-aggregates before the shuffle."""
    return kept_pairs.groupBy("corpus", "decade", "w1", "w2").agg(F.sum("occurrences").alias("c12"))


def attach_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Word counts with their decade total ``n`` (0 for a decade without one).

    The totals have one row per corpus and decade; after a row-count check
    they are broadcast, which keeps the word counts' partitioning for the
    pair joins.  Beyond the bound Spark joins with a shuffle and splits hot
    decades with adaptive skew handling."""
    local = bounded_local_copy(totals)
    side = totals if local is None else local
    joined = counts.join(side, ["corpus", "decade"], "left")
    return joined.select("corpus", "decade", "word", "c", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"))


def attach_first_count(pairs: DataFrame, counts_with_n: DataFrame) -> DataFrame:
    """Pair counts with the first word's ``c1`` and the decade total ``n``.

    An inner equi-join on the exact text: a pair whose first word has no
    word count in its corpus and decade is dropped, never given another
    word's count."""
    first = counts_with_n.select(
        "corpus", "decade", F.col("word").alias("w1"), F.col("c").alias("c1"), "n"
    )
    return pairs.join(first, ["corpus", "decade", "w1"], "inner").select(
        "corpus", "decade", "w1", "w2", "c1", "c12", "n"
    )


def attach_second_count(joined: DataFrame, counts: DataFrame) -> DataFrame:
    """First-word-joined pairs with the second word's ``c2`` (inner join)."""
    second = counts.select("corpus", "decade", F.col("word").alias("w2"), F.col("c").alias("c2"))
    return joined.join(second, ["corpus", "decade", "w2"], "inner").select(
        "corpus", "decade", "w1", "w2", "c1", "c2", "c12", "n"
    )


def orphan_pairs(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Pairs the joins drop: (corpus, decade, w1, w2, c12, missing) where
    missing is 'w1', 'w2' or 'both'.  Two left joins with existence flags."""
    keys = counts.select("corpus", "decade", "word").withColumn("_has", F.lit(True))
    k1 = keys.select("corpus", "decade", F.col("word").alias("w1"), F.col("_has").alias("_has1"))
    k2 = keys.select("corpus", "decade", F.col("word").alias("w2"), F.col("_has").alias("_has2"))
    flagged = pairs.join(k1, ["corpus", "decade", "w1"], "left").join(k2, ["corpus", "decade", "w2"], "left")
    has1 = F.col("_has1").isNotNull()
    has2 = F.col("_has2").isNotNull()
    missing = (
        F.when(~has1 & ~has2, F.lit("both")).when(~has1, F.lit("w1")).when(~has2, F.lit("w2"))
    )
    return flagged.select("corpus", "decade", "w1", "w2", "c12", missing.alias("missing")).where(
        F.col("missing").isNotNull()
    )
