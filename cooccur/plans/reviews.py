"""Manual reviews of extracted pairs: current verdicts, agreement between
reviewers, and how reviewed pairs rank in the report.

A review's verdict is trimmed and lower-cased; a null verdict means the
review is pending and it is ignored wherever verdicts are compared.  Pair
words are trimmed of surrounding white space and keep their case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.operators import ranking
from cooccur.operators.sizing import side_table
from cooccur.plans.collocations import CollocationJob
from cooccur.sources import tables

PAIR_KEY = ["corpus", "decade", "w1", "w2"]


def _trim(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normalized_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with trimmed pair words and a normalized verdict."""
    return reviews.select(
        "review_id",
        "corpus",
        "decade",
        _trim(F.col("w1")).alias("w1"),
        _trim(F.col("w2")).alias("w2"),
        F.lower(_trim(F.col("verdict"))).alias("verdict"),
        "category",
        "reviewer",
        "reviewed_at",
    )


def only_reviewed(pairs: DataFrame, reviewed: DataFrame) -> DataFrame:
    """The rows of a large pair table whose key was reviewed.

    The reviewed keys are broadcast after a size check, so the large table is
    filtered where it lies instead of being shuffled for a join; beyond the
    bound this is a shuffled semi-join."""
    keys = side_table(reviewed.select(*PAIR_KEY).distinct())
    return pairs.join(keys, PAIR_KEY, "left_semi")


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The current verdict of every reviewed pair: its latest non-pending
    review (ties broken by the larger review id) and the number of
    non-pending reviews.  One aggregation with map-side partial results, so
    a pair reviewed many times never gathers its reviews in one place."""
    done = normalized_reviews(reviews).where(F.col("verdict").isNotNull())
    latest = F.max_by(
        F.struct("verdict", "reviewer", "category", "reviewed_at"), F.struct("reviewed_at", "review_id")
    )
    return (
        done.groupBy(*PAIR_KEY)
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("reviews"))
        .select(*PAIR_KEY, "_latest.verdict", "_latest.reviewer", "_latest.category", "_latest.reviewed_at", "reviews")
    )


def latest_review_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current verdict of every reviewed pair."""
    return latest_reviews(tables.pair_reviews(spark, data_dir))


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good, bad and pending reviews per corpus and category (null is its
    own category); every review row counts."""
    reviews = normalized_reviews(tables.pair_reviews(spark, data_dir))
    verdict = F.col("verdict")
    return reviews.groupBy("corpus", "category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum((verdict == "good").cast("bigint")).alias("good"),
        F.sum((verdict == "bad").cast("bigint")).alias("bad"),
        F.sum(verdict.isNull().cast("bigint")).alias("pending"),
    ).select(
        "corpus",
        "category",
        "reviews",
        F.coalesce("good", F.lit(0).cast("bigint")).alias("good"),
        F.coalesce("bad", F.lit(0).cast("bigint")).alias("bad"),
        "pending",
    )


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For pairs judged by two or more reviewers, whether the latest verdicts
    of those reviewers agree."""
    reviews = normalized_reviews(tables.pair_reviews(spark, data_dir)).where(F.col("verdict").isNotNull())
    per_reviewer = reviews.groupBy(*PAIR_KEY, "reviewer").agg(
        F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict")
    )
    votes = per_reviewer.groupBy(*PAIR_KEY).agg(
        F.count(F.lit(1)).alias("reviewers"),
        F.sum((F.col("verdict") == "good").cast("bigint")).alias("good_votes"),
        F.sum((F.col("verdict") == "bad").cast("bigint")).alias("bad_votes"),
    )
    return votes.where(F.col("reviewers") >= 2).select(
        *PAIR_KEY,
        "reviewers",
        "good_votes",
        "bad_votes",
        ((F.col("good_votes") == 0) | (F.col("bad_votes") == 0)).alias("agreed"),
    )


def reviewed_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewed pair's verdict with its computed score and position."""
    latest = latest_review_per_pair(spark, data_dir)
    ordered = ranking.order_all_pairs(CollocationJob.from_folder(spark, data_dir).scored)
    positions = only_reviewed(ordered.select(*PAIR_KEY, "pos", "llr"), latest)
    joined = latest.join(positions, PAIR_KEY, "left")
    return joined.select(
        *PAIR_KEY,
        "verdict",
        "pos",
        "llr",
        F.coalesce(F.col("pos") <= 100, F.lit(False)).alias("in_report"),
    )


def report_review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus and decade of the report: listed pairs, how many have a
    current verdict, how many are good, and the share judged good."""
    report = CollocationJob.from_folder(spark, data_dir).report
    latest = latest_review_per_pair(spark, data_dir).select(*PAIR_KEY, "verdict")
    joined = report.join(latest, PAIR_KEY, "left")
    coverage = joined.groupBy("corpus", "decade").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count("verdict").alias("reviewed"),
        F.sum((F.col("verdict") == "good").cast("bigint")).alias("good"),
    )
    return coverage.select(
        "corpus",
        "decade",
        "listed",
        "reviewed",
        F.coalesce("good", F.lit(0).cast("bigint")).alias("good"),
        F.when(F.col("reviewed") > 0, F.coalesce("good", F.lit(0)) / F.col("reviewed")).alias("precision"),
    )
