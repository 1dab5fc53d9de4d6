"""Readers of the input tables, each with its explicit schema.

A data folder holds one Parquet dataset per table, named after the table.
Reading with the declared schema (never inference) keeps the column types
stable and lets Parquet prune every column a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cooccur.sources import schemas


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` spread over at least the default parallelism.

    A large table arrives in many splits and is returned unchanged.  A small
    file can be a single Parquet row group, which Spark reads in one task, so
    all parsing downstream would run serially; it is hash-partitioned on
    ``keys`` instead (deterministic on retry, unlike round-robin)."""
    target = spark_parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def spark_parallelism(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, 1)


def unigram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw 1-gram corpus records: rec_key, line, corpus, source_file, loaded_at."""
    return spread(_read(spark, data_dir, "unigram_records", schemas.RECORDS), "rec_key")


def bigram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw 2-gram corpus records, same layout as the 1-gram records."""
    return spread(_read(spark, data_dir, "bigram_records", schemas.RECORDS), "rec_key")


def stopword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the stop-list files: corpus, line_no, line."""
    return _read(spark, data_dir, "stopword_lines", schemas.STOPWORD_LINES)


def saved_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-count stage lines left by an earlier run."""
    return spread(_read(spark, data_dir, "saved_word_counts", schemas.SAVED_COUNT_LINES), "line")


def saved_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair-count stage lines left by an earlier run."""
    return spread(_read(spark, data_dir, "saved_pair_counts", schemas.SAVED_COUNT_LINES), "line")


def pair_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual reviews of extracted pairs."""
    return _read(spark, data_dir, "pair_reviews", schemas.PAIR_REVIEWS)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text documents: doc_id, text, lang, source, n_chars."""
    return spread(_read(spark, data_dir, "documents", schemas.DOCUMENTS), "doc_id")


def saved_part_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and finish of every attempt at a part file of earlier runs."""
    return _read(spark, data_dir, "saved_part_log", schemas.SAVED_PART_LOG)


def volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volumes of text with the year they state."""
    return _read(spark, data_dir, "volumes", schemas.VOLUMES)


def volume_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned pages of the volumes; a page may be scanned again."""
    return spread(_read(spark, data_dir, "volume_pages", schemas.VOLUME_PAGES), "volume_id", "page_no")
