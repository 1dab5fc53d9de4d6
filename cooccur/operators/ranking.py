"""Scoring and ranking of pairs within each corpus and decade.

Ranking order is the score rounded to six decimals, descending, then w1 and
w2 ascending by code point (Spark compares strings by UTF-8 bytes, which is
code-point order).  Rounding first makes scores equal to the stated
precision tie, and the words then break the tie deterministically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cooccur.functions.parsing import evaluate_once
from cooccur.plans import storage
from cooccur.functions.scoring import (
    binomial_parameters,
    g2_score,
    is_undefined,
    product_score,
    ranking_score,
    zero_if_undefined,
)

SCORED_COLUMNS = ["corpus", "decade", "w1", "w2", "c1", "c2", "c12", "n", "llr"]
# Largest k for which Spark cuts each group before the shuffle (its default threshold).
GROUP_LIMIT = 1000
REPORT_COLUMNS = ["corpus", "decade", "rank", "w1", "w2", "c1", "c2", "c12", "n", "llr"]


def _counts():
    return F.col("c1"), F.col("c2"), F.col("c12"), F.col("n")


def _with_raw(df: DataFrame, raw: Column) -> DataFrame:
    """``df`` with ``_raw`` computed once per row: cleaning tests the raw
    score several times, and a large expression must not be copied into
    each test."""
    return evaluate_once(df, df.columns, _raw=raw)


def score_pairs(joined: DataFrame, method: str = "stable") -> DataFrame:
    """Adds ``llr``: G-squared of each pair, 0 where it is undefined or a
    table cell is negative.  ``method='product'`` uses the literal
    product-of-powers formula instead (which underflows on frequent words)."""
    if method == "stable":
        raw = g2_score(*_counts())
    elif method == "product":
        raw = product_score(*_counts())
    else:
        raise ValueError(f"unknown scoring method: {method!r}")
    return _with_raw(joined, raw).withColumn("llr", zero_if_undefined(F.col("_raw"))).drop("_raw")


def pair_probabilities(scored: DataFrame) -> DataFrame:
    """(corpus, decade, w1, w2, p, p1, p2): the binomial parameters."""
    p, p1, p2 = binomial_parameters(*_counts())
    return scored.select("corpus", "decade", "w1", "w2", p.alias("p"), p1.alias("p1"), p2.alias("p2"))


def product_scores(scored: DataFrame) -> DataFrame:
    """(corpus, decade, w1, w2, llr_product, llr): the literal formula,
    cleaned to 0 where undefined, beside the stable score."""
    raw = _with_raw(scored, product_score(*_counts()))
    return raw.select("corpus", "decade", "w1", "w2", zero_if_undefined(F.col("_raw")).alias("llr_product"), "llr")


def clean_scores(scored: DataFrame) -> DataFrame:
    """(corpus, decade, w1, w2, undefined, llr_clean) over the raw product
    score: undefined when null, NaN or infinite, then replaced by 0."""
    raw = _with_raw(scored, product_score(*_counts()))
    return raw.select(
        "corpus",
        "decade",
        "w1",
        "w2",
        is_undefined(F.col("_raw")).alias("undefined"),
        zero_if_undefined(F.col("_raw")).alias("llr_clean"),
    )


def _rank_window(partition: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy(
        F.desc(ranking_score(F.col("llr"))), F.asc("w1"), F.asc("w2")
    )


def top_pairs(scored: DataFrame, k: int = 100, partition: tuple[str, ...] = ("corpus", "decade")) -> DataFrame:
    """The best ``k`` pairs of every group with their ``rank``; ties at the
    cut never add rows.

    The rank filter sits directly on the window, so Spark limits each group
    to k rows before and after the shuffle (a partial and a final group
    limit): no task ever holds more than k rows of a decade."""
    ranked = scored.withColumn("rank", F.row_number().over(_rank_window(list(partition))))
    return ranked.where(F.col("rank") <= k)


def best_pairs(scored: DataFrame, k: int) -> DataFrame:
    """Top ``k`` pairs per corpus and decade with their ``rank``, for any ``k``.

    Spark limits groups early up to ``GROUP_LIMIT`` rows only.  A longer list is
    cut from the full ordering, which never gathers a decade in one task."""
    if k > GROUP_LIMIT:
        return placed_pairs(scored).where(F.col("pos") <= k).select(*scored.columns, F.col("pos").cast("int").alias("rank"))
    return top_pairs(scored, k)


def report(scored: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` pairs per corpus and decade in report columns."""
    return best_pairs(scored, k).select(*REPORT_COLUMNS)


def positive_association(scored: DataFrame) -> DataFrame:
    """Scored pairs seen more often than chance: c12 * n > c1 * c2, compared
    exactly in 38-digit decimals (products of two 64-bit counts fit)."""
    exact = "decimal(38,0)"
    more = F.col("c12").cast(exact) * F.col("n").cast(exact) > F.col("c1").cast(exact) * F.col("c2").cast(exact)
    return scored.where(more)


def order_all_pairs(scored: DataFrame, partitions: int | None = None) -> DataFrame:
    """(corpus, decade, pos, w1, w2, llr) of every scored pair in report order."""
    pairs = scored.select("corpus", "decade", "w1", "w2", "llr")
    return placed_pairs(pairs, partitions).select("corpus", "decade", "pos", "w1", "w2", "llr")


def placed_pairs(scored: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every scored pair with ``pos``, its 1-based position in its corpus and
    decade, returned in report order (corpus, decade, pos).

    A decade can hold most of the pairs, so it is not gathered into one task:
    the rows are range-partitioned on the full ranking key (balanced by
    sampling) and sorted within partitions; each row's position is its index
    in its partition plus the row counts of the same decade in earlier
    partitions.  Those per-partition counts have at most one row per
    partition and decade present in it."""
    spark = scored.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = [F.col("corpus"), F.col("decade"), F.desc("_r"), F.col("w1"), F.col("w2")]
    # The arranged rows are read twice (for the offsets and for the output),
    # so they are checkpointed to the shared checkpoint folder: both reads
    # then see the same partitions and ids, whatever the sampling of range
    # bounds or the order of shuffle blocks would give on recomputation.
    storage.work_root(spark)
    arranged = (
        scored.withColumn("_r", ranking_score(F.col("llr")))
        .repartitionByRange(partitions, *key)
        .sortWithinPartitions(*key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pieces = arranged.groupBy("_part", "corpus", "decade").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first")
    )
    before = Window.partitionBy("corpus", "decade").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "_part", "corpus", "decade", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    # Each partition holds one contiguous key range, so the offsets have at
    # most (partitions + groups) rows: safe to broadcast.
    placed = arranged.join(F.broadcast(offsets), ["_part", "corpus", "decade"], "inner")
    pos = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    # The checkpointed partitions are in order already, and a broadcast join keeps it.
    return placed.select(*scored.columns, pos.alias("pos"))
