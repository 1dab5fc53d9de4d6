"""Approximate statistics with mergeable sketches.

HyperLogLog++ (distinct counts) and Greenwald-Khanna-style summaries
(percentiles) are combined on the map side and merged after the shuffle, so
their memory per group is fixed however large a decade grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.plans.collocations import CollocationJob

# Relative standard deviation of the distinct-count sketches: 1% keeps the
# estimate within 5% of the exact count with a wide margin.
DISTINCT_RSD = 0.01
# Accuracy of the percentile summaries: rank error at most 1/10000 of the rows.
PERCENTILE_ACCURACY = 10_000


def approx_vocabulary_size_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct kept words (exact text) per corpus and decade."""
    kept = CollocationJob.from_folder(spark, data_dir).kept_unigrams
    return kept.groupBy("corpus", "decade").agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("bigint").alias("words_est")
    )


def approx_distinct_pairs_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct kept ordered pairs per corpus and decade."""
    kept = CollocationJob.from_folder(spark, data_dir).kept_pairs
    return kept.groupBy("corpus", "decade").agg(
        F.approx_count_distinct(F.struct("w1", "w2"), DISTINCT_RSD).cast("bigint").alias("pairs_est")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of pair scores per
    corpus and decade; each is a score that occurs in the decade."""
    scored = CollocationJob.from_folder(spark, data_dir).scored
    q = F.percentile_approx("llr", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return scored.groupBy("corpus", "decade").agg(q.alias("_q")).select(
        "corpus",
        "decade",
        F.col("_q")[0].alias("q50"),
        F.col("_q")[1].alias("q90"),
        F.col("_q")[2].alias("q99"),
    )
