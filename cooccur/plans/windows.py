"""Collocations over sliding windows of decades, to smooth decades with little text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.operators import counts, ranking
from cooccur.operators.sizing import side_table
from cooccur.plans import storage
from cooccur.plans.collocations import DEFAULT_K, CollocationJob

WIDTH = 3


def window_report(job: CollocationJob, width: int = WIDTH, k: int = DEFAULT_K) -> DataFrame:
    """Top ``k`` pairs per corpus and window of ``width`` decades.

    A window starts at every decade from the first to the last of a corpus less
    ``width - 1``, or once at the first.  Its counts are sums over its decades, and
    the scores are computed from these sums."""
    bounds = side_table(job.totals.groupBy("corpus").agg(F.min("decade").alias("first"), F.max("decade").alias("last")))
    decade = F.col("decade")
    earliest = F.greatest(F.col("first"), decade - (width - 1))
    latest = F.least(decade, F.greatest(F.col("first"), F.col("last") - (width - 1)))

    def in_windows(table: DataFrame, keys: list[str], value: str) -> DataFrame:
        """Counts summed by window, whose first decade stands in ``decade``."""
        placed = table.join(bounds, "corpus").where(earliest <= latest)
        placed = placed.withColumn("decade", F.explode(F.sequence(earliest, latest)))
        return placed.groupBy("corpus", "decade", *keys).agg(F.sum(value).alias(value))

    words = in_windows(job.shared_word_counts, ["word"], "c")
    # Kept first, so that the joins can split the pairs of a hot first word.
    words = storage.checkpointed(counts.attach_totals(words, in_windows(job.totals, [], "n")))
    joined = counts.attach_first_count(in_windows(job.pair_counts, ["w1", "w2"], "c12"), words)
    report = ranking.report(ranking.score_pairs(counts.attach_second_count(joined, words)), k)
    return report.select(
        "corpus",
        decade.alias("start_decade"),
        (decade + (width - 1)).alias("end_decade"),
        *[c for c in ranking.REPORT_COLUMNS if c not in ("corpus", "decade")],
    )


def collocations_by_corpus_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 pairs per corpus in sliding windows of three decades."""
    return window_report(CollocationJob.from_folder(spark, data_dir))
