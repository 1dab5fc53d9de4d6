"""Count tables kept current as new records load.

Records are merged by load time: a store remembers up to when it has merged, so
merging the same batch again is a no-op.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.operators import counts, prepare
from cooccur.operators.sizing import side_table
from cooccur.plans import storage
from cooccur.plans.count_store import CountStore, pair_count_store, word_count_store
from cooccur.sources import tables


def kept_word_rows(records: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(corpus, decade, word, c) summed over the kept 1-grams of records."""
    kept = prepare.with_decade(prepare.clean_unigrams(prepare.parse_records(records, prepare.UNIGRAM), stopwords))
    return counts.word_counts(kept)


def kept_pair_rows(records: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(corpus, decade, w1, w2, c12) summed over the kept 2-grams of records."""
    split = prepare.split_bigrams(prepare.parse_records(records, prepare.BIGRAM))
    return counts.pair_counts(prepare.with_decade(prepare.kept_bigrams(split, stopwords)))


def word_counts_with_totals(store: CountStore) -> DataFrame | None:
    """The stored word counts with each decade's total n attached."""
    words = store.read()
    if words is None:
        return None
    return counts.attach_totals(words, counts.decade_totals(words)).select("corpus", "decade", "word", "c", "n")


def store_by_load_day(records: DataFrame, path: str) -> DataFrame:
    """``records`` written with a folder per day of loading, so that a batch reads only its days."""
    by_day = records.withColumn("loaded_day", F.to_date("loaded_at"))
    by_day.hint("rebalance", "loaded_day").write.partitionBy("loaded_day").parquet(path)
    return records.sparkSession.read.schema(by_day.schema).parquet(path)


def merge_loaded_batch(store: CountStore, records: DataFrame, stopwords: DataFrame, until: datetime, kind: str) -> bool:
    """Merge the records loaded after the store's last boundary and up to
    ``until`` (records without a load time go with the first batch).  A
    boundary at or before the last merged one changes nothing.  Records
    ``store_by_load_day`` are only read for the days of the batch.  Returns
    whether a merge happened."""
    state = store.state()
    last = state.get("loaded_through")
    if last is not None and until.isoformat() <= last:
        return False
    window = F.col("loaded_at") <= F.lit(until)
    days = F.col("loaded_day") <= F.to_date(F.lit(until))
    if "loaded_through" not in state:
        window = window | F.col("loaded_at").isNull()
        days = days | F.col("loaded_day").isNull()
    elif last is not None:
        after = F.lit(datetime.fromisoformat(last))
        window, days = window & (F.col("loaded_at") > after), days & (F.col("loaded_day") >= F.to_date(after))
    batch = records.where(window)
    if "loaded_day" in records.columns:
        batch = batch.where(days)
    delta = kept_word_rows(batch, stopwords) if kind == "word" else kept_pair_rows(batch, stopwords)
    store.merge(delta, {"loaded_through": until.isoformat()})
    return True


def load_boundaries(records: DataFrame, batches: int) -> list[datetime]:
    """``batches`` increasing load-time boundaries spanning the records, the
    last one being the latest load time."""
    row = records.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).collect()[0]
    if row["lo"] is None:
        return []
    lo, hi = row["lo"], row["hi"]
    step = (hi - lo) / batches
    return [lo + step * (i + 1) for i in range(batches - 1)] + [hi]


def _run_incremental(spark: SparkSession, data_dir: str, kind: str, batches: int) -> CountStore:
    records = tables.unigram_records(spark, data_dir) if kind == "word" else tables.bigram_records(spark, data_dir)
    stopwords = side_table(prepare.stopword_list(tables.stopword_lines(spark, data_dir)))
    folder = storage.new_run_dir(spark, f"incremental_{kind}_counts")
    store = word_count_store(spark, folder) if kind == "word" else pair_count_store(spark, folder)
    records = store_by_load_day(records, f"{folder}-records")
    boundaries = load_boundaries(records, batches)
    for until in boundaries:
        merge_loaded_batch(store, records, stopwords, until, kind)
    if boundaries:
        # A batch re-run after a failure: its boundary is already merged.
        merge_loaded_batch(store, records, stopwords, boundaries[-1], kind)
    if not boundaries:
        # Every record lacks a load time: they all form the first batch.
        store.merge(
            kept_word_rows(records, stopwords) if kind == "word" else kept_pair_rows(records, stopwords),
            {"loaded_through": None},
        )
    return store


def incremental_word_counts(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Word counts kept current over load-time batches of 1-gram records;
    after the last batch they equal the word-count stage."""
    store = _run_incremental(spark, data_dir, "word", batches)
    return word_counts_with_totals(store)


def incremental_pair_counts(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Pair counts kept current over load-time batches of 2-gram records."""
    store = _run_incremental(spark, data_dir, "pair", batches)
    return store.read().select("corpus", "decade", "w1", "w2", "c12")
