"""Stage text round trips, restartable stages, incremental merges, streams."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cooccur.operators import prepare, ranking
from cooccur.plans import model
from cooccur.plans.collocations import CollocationJob
from cooccur.plans.count_store import MOST_PARTS, pair_count_store, word_count_store
from cooccur.plans.incremental import merge_loaded_batch, store_by_load_day, word_counts_with_totals
from cooccur.plans.staged import STAGES, StagedCollocationRun, StageStopped
from cooccur.sources import schemas, stages
from cooccur.streaming import jobs
from tests.conftest import ngram_line, record_rows, records, stop_lines
from tests.test_golden import UNIGRAMS, golden_job


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stage_text_round_trip_keeps_odd_words(spark, scratch):
    words = ['"quoted', "a,b", "שלום", "éte", "tab nbsp", "cr\rin", "  spaced  "]
    rows = [("eng", 199, w, i + 1, 100) for i, w in enumerate(words)] + [("heb", 200, "קדם", 5, 50)]
    df = spark.createDataFrame(rows, "corpus string, decade int, word string, c bigint, n bigint")
    stages.write_stage(df, f"{scratch}/wc", "word_counts")
    back = stages.read_stage(spark, f"{scratch}/wc", "word_counts")
    assert back.schema == schemas.stage_schema("word_counts")
    cols = ["corpus", "decade", "word", "c", "n"]
    assert _sorted(back, cols) == sorted(rows)
    with pytest.raises(Exception):
        stages.write_stage(df, f"{scratch}/wc", "word_counts")


def test_report_text_keeps_each_decade_in_one_file_in_rank_order(spark, scratch):
    report = golden_job(spark).report
    stages.write_report(report, f"{scratch}/report")
    folder = f"{scratch}/report/corpus=eng"
    decades_per_file = {}
    for name in os.listdir(folder):
        if name.startswith("part-"):
            lines = open(os.path.join(folder, name), encoding="utf-8").read().splitlines()
            for line in lines:
                decades_per_file.setdefault(line.split(" ")[0], set()).add(name)
            scores = {}
            for line in lines:
                scores.setdefault(line.split(" ")[0], []).append(float(line.split("\t")[1]))
            for values in scores.values():
                assert values == sorted(values, reverse=True)
    assert all(len(files) == 1 for files in decades_per_file.values())
    assert set(decades_per_file) == {"199", "200"}


@pytest.mark.parametrize("stop_after", ["totals", "pair_counts", "scores"])
def test_staged_run_resumes_after_a_stop(spark, scratch, stop_after):
    job = golden_job(spark)
    run_dir = f"{scratch}/staged"
    with pytest.raises(StageStopped):
        StagedCollocationRun(job, run_dir, stop_after=stop_after).run()
    # An attempt left without its completion mark, as by a run stopped mid-write.
    os.makedirs(f"{run_dir}/report/attempt-0000-unfinished", exist_ok=True)
    resumed = StagedCollocationRun(golden_job(spark), run_dir)
    result = resumed.run()
    done_before = STAGES[: STAGES.index(stop_after) + 1]
    assert not set(resumed.executed) & set(done_before)
    cols = ranking.REPORT_COLUMNS
    expected = _sorted(golden_job(spark).report, cols)
    got = _sorted(result, cols)
    assert [g[:9] for g in got] == [e[:9] for e in expected]
    assert [g[9] for g in got] == pytest.approx([e[9] for e in expected], abs=1e-9)


def test_a_run_folder_is_refused_with_other_settings(spark, scratch):
    def job(words, folder="in"):
        table = spark.read.schema(schemas.RECORDS).parquet(f"{scratch}/{folder}")
        return CollocationJob(table, table, stop_lines(spark, words))

    records(spark, record_rows([ngram_line(*u) for u in UNIGRAMS])).write.parquet(f"{scratch}/in")
    StagedCollocationRun(job(["the", "of"]), f"{scratch}/run")
    StagedCollocationRun(job(["of", "the", "the"]), f"{scratch}/run")
    with pytest.raises(ValueError):
        StagedCollocationRun(job(["the"]), f"{scratch}/run")
    with pytest.raises(ValueError):
        StagedCollocationRun(job(["the", "of"]), f"{scratch}/run", k=5)
    # A file replaced under its old name.
    (name,) = [n for n in os.listdir(f"{scratch}/in") if n.endswith(".parquet")][:1]
    os.utime(f"{scratch}/in/{name}", (1, 1))
    with pytest.raises(ValueError):
        StagedCollocationRun(job(["the", "of"]), f"{scratch}/run")


def test_long_reports_keep_their_ranks_in_every_job(spark, scratch):
    """Beyond 1,000 rows per decade, reports are cut from the full order."""
    k, words = 1001, [f"word{n}" for n in range(1040)]
    unigrams = records(spark, record_rows([ngram_line(w, 1990, 50 + n % 60) for n, w in enumerate(words)]))
    bigrams = records(spark, record_rows([ngram_line(f"{w} {words[n - 7]}", 1990, 2 + n % 40) for n, w in enumerate(words)]))
    job = CollocationJob(unigrams, bigrams, stop_lines(spark, ["the"]), k=k)
    scored = sorted(job.shared_scores.collect(), key=lambda r: (-round(r["llr"], 6), r["w1"], r["w2"]))
    expected = {(r["w1"], r["w2"]): rank for rank, r in enumerate(scored[:k], 1)}
    assert len(scored) == len(words) and len(expected) == k

    class Anything:
        """Stands in for a model that finds every pair good."""

        def score(self, pairs):
            return pairs.withColumns({"p_good": F.lit(1.0), "predicted_good": F.lit(True)})

    for report in (StagedCollocationRun(job, f"{scratch}/long", k=k).run(), model.filtered_report(Anything(), job.shared_scores, k)):
        assert {(r["w1"], r["w2"]): r["rank"] for r in report.collect()} == expected


def test_incremental_batches_equal_one_pass_and_repeat_is_a_no_op(spark, scratch):
    start = datetime(2026, 5, 1)
    lines = [ngram_line(*u) for u in UNIGRAMS]
    rows = [(i, line, "eng", "f", start + timedelta(days=i)) for i, line in enumerate(lines)]
    rows.append((99, ngram_line("tea", 1995, 7), "eng", "f", None))
    df = records(spark, rows)
    stops = prepare.stopword_list(stop_lines(spark, ["the"]))
    store = word_count_store(spark, f"{scratch}/store")
    for day in (3, 7, 20):
        assert merge_loaded_batch(store, df, stops, start + timedelta(days=day), "word")
    assert not merge_loaded_batch(store, df, stops, start + timedelta(days=20), "word")
    once = CollocationJob(df, df.limit(0), stop_lines(spark, ["the"])).word_counts_with_totals
    cols = ["corpus", "decade", "word", "c", "n"]
    assert _sorted(word_counts_with_totals(store), cols) == _sorted(once, cols)


def test_a_batch_reads_only_its_days(spark, scratch):
    start = datetime(2026, 5, 1, 23)
    rows = [(i, ngram_line("tea", 1990, 10**i), "eng", "f", start + timedelta(days=i)) for i in range(6)]
    by_day = store_by_load_day(records(spark, [*rows, (9, ngram_line("tea", 1990, 5), "eng", "f", None)]), f"{scratch}/days")
    stops, store = prepare.stopword_list(stop_lines(spark, ["the"])), word_count_store(spark, f"{scratch}/store")
    totals = []
    for day in (1, 2, 5):
        assert merge_loaded_batch(store, by_day, stops, start + timedelta(days=day), "word")
        totals.append(store.read().first()["c"])
        for folder in os.listdir(f"{scratch}/days"):
            # A day that is merged can't be read again.
            if folder.startswith("loaded_day=") and folder < f"loaded_day={(start + timedelta(days=day)).date()}":
                for name in os.listdir(f"{scratch}/days/{folder}"):
                    open(f"{scratch}/days/{folder}/{name}", "wb").close()
    assert totals == [16, 116, 111116]


def test_a_merge_writes_only_its_own_keys(spark, scratch):
    store = pair_count_store(spark, f"{scratch}/store")
    batch = lambda *words: spark.createDataFrame(
        [("eng", 199, w, "tea", 1) for w in words], "corpus string, decade int, w1 string, w2 string, c12 bigint"
    )
    store.merge(batch(*[f"word{n}" for n in range(50)]), {"batch": 0})
    before = set(os.listdir(f"{scratch}/store/parts"))
    store.merge(batch("word1"), {"batch": 1})
    (added,) = set(os.listdir(f"{scratch}/store/parts")) - before
    assert spark.read.parquet(f"{scratch}/store/parts/{added}").count() == 1
    # A merge that was cut off leaves a part without a mark.
    batch("word1").write.parquet(f"{scratch}/store/parts/cut-off")
    for number in range(2, MOST_PARTS + 2):
        store.merge(batch("word1"), {"batch": number})
    assert store.state() == {"batch": MOST_PARTS + 1}
    assert {r["c12"] for r in store.read().where("w1 = 'word1'").collect()} == {MOST_PARTS + 2}
    assert store.read().count() == 50


def test_stream_counts_every_record_once_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    first = record_rows([ngram_line(*u) for u in UNIGRAMS[:7]])
    second = record_rows([ngram_line(*u) for u in UNIGRAMS[7:]], start_key=100)
    records(spark, first).coalesce(1).write.parquet(landing)
    stops = stop_lines(spark, ["the"])
    query, store = jobs.start_count_stream(
        jobs.record_stream(spark, landing), stops, f"{scratch}/store", f"{scratch}/checkpoint", "word"
    )
    query.awaitTermination()
    records(spark, second).coalesce(1).write.mode("append").parquet(landing)
    query, store = jobs.start_count_stream(
        jobs.record_stream(spark, landing), stops, f"{scratch}/store", f"{scratch}/checkpoint", "word"
    )
    query.awaitTermination()
    cols = ["corpus", "decade", "word", "c", "n"]
    expected = _sorted(golden_job(spark).word_counts_with_totals, cols)
    assert _sorted(jobs.streamed_word_counts(store), cols) == expected


def test_stream_quarantine_matches_batch(spark, scratch):
    landing = f"{scratch}/landing"
    lines = ["ok\t1990\t1\t1\t1", "bad\t19x0\t1\t1\t1", "short\t1990"]
    records(spark, record_rows(lines)).write.parquet(landing)
    query = jobs.start_quarantine_stream(jobs.record_stream(spark, landing), 1, f"{scratch}/q", f"{scratch}/cp")
    query.awaitTermination()
    got = _sorted(spark.read.parquet(f"{scratch}/q"), ["rec_key", "reason"])
    assert got == [(1, "bad_year"), (2, "field_count")]


def test_order_all_pairs_matches_a_single_window(spark):
    rows = [
        ("eng" if i % 3 else "heb", 190 + i % 4, f"w{i % 37}", f"v{i % 53}", float((i * 7919) % 1000) / 7.0)
        for i in range(3000)
    ]
    scored = spark.createDataFrame(rows, "corpus string, decade int, w1 string, w2 string, llr double").dropDuplicates(
        ["corpus", "decade", "w1", "w2"]
    )
    got = [tuple(r) for r in ranking.order_all_pairs(scored, partitions=7).collect()]
    from pyspark.sql import Window

    window = Window.partitionBy("corpus", "decade").orderBy(F.desc(F.round("llr", 6)), "w1", "w2")
    brute = scored.select("corpus", "decade", F.row_number().over(window).cast("bigint").alias("pos"), "w1", "w2", "llr")
    expected = sorted(tuple(r) for r in brute.collect())
    assert got == expected
