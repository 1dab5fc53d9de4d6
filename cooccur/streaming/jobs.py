"""Structured Streaming versions of the counting, reporting and quarantine jobs.

Record files arriving in a landing folder are read with ``readStream``.  No
record is ever late: counts are sums, so a record of an old decade simply
updates that decade whenever it arrives, and no watermark drops anything.

Counts are merged into a ``CountStore`` from ``foreachBatch``.  Spark replays a
micro-batch with the same id and the same input after a failure; the store
records the last committed batch id, so a replayed batch is skipped and each
record is counted exactly once.  Stream progress lives in the checkpoint
folder, so a restarted query resumes with the first unprocessed file.

The quarantine uses Spark's file sink, whose commit log makes appends
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cooccur.operators import prepare, ranking
from cooccur.operators.sizing import side_table
from cooccur.plans.collocations import DEFAULT_K
from cooccur.plans.count_store import CountStore, pair_count_store, word_count_store
from cooccur.plans.incremental import kept_pair_rows, kept_word_rows, word_counts_with_totals
from cooccur.plans import storage
from cooccur.plans.saved import scored_from_counts
from cooccur.sources import schemas


def record_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Records arriving as Parquet files in ``landing_dir``, oldest file first."""
    return (
        spark.readStream.schema(schemas.RECORDS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _merge_batches(store: CountStore, rows_of):
    def merge(batch: DataFrame, batch_id: int) -> None:
        if store.state().get("batch_id", -1) >= batch_id:
            return
        store.merge(rows_of(batch), {"batch_id": batch_id})

    return merge


def start_count_stream(
    records: DataFrame, stopword_lines: DataFrame, store_dir: str, checkpoint_dir: str, kind: str
):
    """Start a query merging each micro-batch's kept counts into the store.

    ``kind`` is 'word' (1-gram records) or 'pair' (2-gram records)."""
    spark = records.sparkSession
    if storage.list_names(spark, store_dir) and not storage.list_names(spark, checkpoint_dir):
        # Batch ids restart with a new checkpoint, so merged batches could not be told from new ones.
        raise ValueError(f"the store {store_dir} holds counts of another checkpoint than {checkpoint_dir}")
    stopwords = side_table(prepare.stopword_list(stopword_lines))
    store = word_count_store(spark, store_dir) if kind == "word" else pair_count_store(spark, store_dir)

    def rows_of(batch: DataFrame) -> DataFrame:
        if kind == "word":
            return kept_word_rows(batch, stopwords)
        return kept_pair_rows(batch, stopwords)
    query = (
        records.writeStream.foreachBatch(_merge_batches(store, rows_of))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return query, store


def start_quarantine_stream(records: DataFrame, gram: int, quarantine_dir: str, checkpoint_dir: str):
    """Start a query appending each arriving malformed record, with its
    reason, to a Parquet quarantine table (exactly once)."""
    return (
        prepare.rejected_records(records, gram)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(quarantine_dir)
    )


def streamed_word_counts(store: CountStore) -> DataFrame:
    """(corpus, decade, word, c, n) from a word-count store."""
    return word_counts_with_totals(store)


def streamed_report(word_store: CountStore, pair_store: CountStore, k: int = DEFAULT_K) -> DataFrame:
    """Top k pairs per corpus and decade from the streamed count stores."""
    words = word_counts_with_totals(word_store)
    pairs = pair_store.read()
    return ranking.report(scored_from_counts(words, pairs), k)
