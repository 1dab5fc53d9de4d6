"""Zero totals, damaged files, hot words and reuse of run folders."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import ngram_line, record_rows, records, stop_lines
from cooccur.plans import analysis
from cooccur.plans.collocations import CollocationJob
from cooccur.plans.count_store import word_count_store
from cooccur.plans.incremental import kept_word_rows, merge_loaded_batch
from cooccur.plans.staged import StagedCollocationRun
from cooccur.operators import prepare
from cooccur.sources import stages
from cooccur.streaming.jobs import record_stream, start_count_stream

PAIRS = [f"hot word{n}" for n in range(40)]


def write_tables(spark, folder, unigrams, bigrams):
    records(spark, record_rows(unigrams)).write.parquet(f"{folder}/unigram_records.parquet")
    records(spark, record_rows(bigrams)).write.parquet(f"{folder}/bigram_records.parquet")
    stop_lines(spark, ["the"]).write.parquet(f"{folder}/stopword_lines.parquet")


def hot_job(spark, k=5):
    unigrams = [ngram_line("hot", 1990, 900)] + [ngram_line(p.split()[1], 1990, 9) for p in PAIRS]
    bigrams = [ngram_line(p, 1990, 3) for p in PAIRS]
    return CollocationJob(
        records(spark, record_rows(unigrams)), records(spark, record_rows(bigrams)), stop_lines(spark, ["the"]), k=k
    )


def test_shares_are_null_where_all_counts_are_zero(spark, scratch):
    write_tables(spark, scratch, [ngram_line("word", 1900, 0), ngram_line("other", 1950, 4)], [ngram_line("word other", 1900, 0)])
    by_year = {r["year"]: r["share"] for r in analysis.word_frequency_by_year(spark, scratch).collect()}
    assert by_year == {1900: None, 1950: 1.0}
    assert {r["decade"]: r["share"] for r in analysis.frequent_words_per_decade(spark, scratch).collect()} == {190: None, 195: 1.0}
    assert analysis.rising_words(spark, scratch).count() >= 0


def test_damaged_stage_lines_fail_the_read(spark, scratch):
    spark.createDataFrame([("eng", 199, 10)], "corpus string, decade int, n bigint").transform(
        lambda df: stages.write_stage(df, f"{scratch}/totals", "totals") or df
    )
    spark.createDataFrame([("199",)], "value string").write.text(f"{scratch}/totals/corpus=heb")
    with pytest.raises(Exception, match="damaged stage line"):
        stages.read_stage(spark, f"{scratch}/totals", "totals").collect()


def test_a_run_folder_belongs_to_one_k(spark, scratch):
    StagedCollocationRun(hot_job(spark), f"{scratch}/run", k=5)
    StagedCollocationRun(hot_job(spark), f"{scratch}/run", k=5)
    with pytest.raises(ValueError):
        StagedCollocationRun(hot_job(spark), f"{scratch}/run", k=6)


def test_records_without_a_load_time_count_once(spark, scratch):
    store = word_count_store(spark, scratch + "/store")
    stops = prepare.stopword_list(stop_lines(spark, ["the"]))
    undated = records(spark, record_rows([ngram_line("word", 1990, 5)])).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    store.merge(kept_word_rows(undated, stops), {"loaded_through": None})
    merge_loaded_batch(store, undated, stops, datetime(2026, 6, 1), "word")
    assert [r["c"] for r in store.read().collect()] == [5]


def test_a_store_refuses_a_new_checkpoint(spark, scratch):
    records(spark, record_rows([ngram_line("word", 1990, 5)])).write.parquet(f"{scratch}/landing")
    stream = lambda checkpoint: start_count_stream(
        record_stream(spark, f"{scratch}/landing"), stop_lines(spark, ["the"]), f"{scratch}/store", f"{scratch}/{checkpoint}", "word"
    )
    query, store = stream("first")
    query.awaitTermination()
    assert [r["c"] for r in store.read().collect()] == [5]
    with pytest.raises(ValueError):
        stream("second")
