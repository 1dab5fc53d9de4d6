"""The whole job on small hand-made corpora with known results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cooccur.operators import counts, ranking
from cooccur.operators.sizing import bounded_local_copy
from cooccur.plans.collocations import CollocationJob, run_collocation_report
from cooccur.sources import stages
from tests.conftest import ngram_line, record_rows, records, stop_lines

# Made-up 1-gram and 2-gram counts: (ngram, year, occurrences).
UNIGRAMS = [
    ("new", 1990, 30), ("new", 1999, 20), ("New", 1995, 10), ("york", 1991, 25), ("strong", 1992, 15),
    ("tea", 1993, 20), ("the", 1990, 500), ("The", 1990, 100), ("x", 1990, 40), ("new", 2000, 40),
    ("york", 2005, 10), ("strong", 2001, 20), ("green", 2003, 20), ("tea", 2009, 20),
]
BIGRAMS = [
    ("new york", 1990, 12), ("new york", 1999, 8), ("New york", 1995, 4), ("strong tea", 1993, 10),
    ("new tea", 1994, 1), ("The tea", 1990, 5), ("x york", 1990, 1), ("new york", 2005, 9),
    ("strong tea", 2001, 8), ("green tea", 2003, 8), ("odd tea", 2004, 2),
]
EXPECTED = [
    ("eng", 199, 1, "strong", "tea", 15, 20, 10, 120, 22.995903),
    ("eng", 199, 2, "new", "york", 50, 25, 20, 120, 19.491841),
    ("eng", 199, 3, "new", "tea", 50, 20, 1, 120, 16.476341),
    ("eng", 199, 4, "New", "york", 10, 25, 4, 120, 2.098920),
    ("eng", 200, 1, "new", "york", 40, 10, 9, 110, 13.884198),
    ("eng", 200, 2, "green", "tea", 20, 20, 8, 110, 6.708778),
    ("eng", 200, 3, "strong", "tea", 20, 20, 8, 110, 6.708778),
]


def golden_job(spark, k=100):
    uni = records(spark, record_rows([ngram_line(*u) for u in UNIGRAMS]))
    bi = records(spark, record_rows([ngram_line(*b) for b in BIGRAMS], start_key=1000))
    return CollocationJob(uni, bi, stop_lines(spark, ["the"]), k=k)


def _rows(df):
    return sorted(tuple(r[c] for c in ranking.REPORT_COLUMNS) for r in df.collect())


def test_word_counts_and_totals(spark):
    job = golden_job(spark)
    assert job.word_counts.count() == 10
    assert {(r.decade, r.n) for r in job.totals.collect()} == {(199, 120), (200, 110)}
    assert job.pair_counts.count() == 8
    assert job.scored.count() == 7


def test_report_matches_known_values(spark):
    got = _rows(golden_job(spark).report)
    assert [g[:9] for g in got] == [e[:9] for e in sorted(EXPECTED)]
    for g, e in zip(got, sorted(EXPECTED)):
        assert g[9] == pytest.approx(e[9], abs=1e-6)


def test_ties_are_broken_by_words_and_never_extend_the_limit(spark):
    got = _rows(golden_job(spark, k=2).report)
    assert [(g[1], g[3], g[4]) for g in got if g[1] == 200] == [(200, "new", "york"), (200, "green", "tea")]


def test_written_report_and_quarantine(spark, scratch):
    job = golden_job(spark)
    out = f"{scratch}/run"
    base = f"{scratch}/in"
    job.unigram_records.write.parquet(f"{base}/uni")
    job.bigram_records.write.parquet(f"{base}/bi")
    job.stopword_lines.write.parquet(f"{base}/stop")
    stored = run_collocation_report(spark, f"{base}/uni", f"{base}/bi", f"{base}/stop", out)
    assert stored.count() == 7
    lines = [r.value for r in stages.read_report_lines(spark, f"{out}/report_text").collect()]
    assert lines[0].startswith("199 strong tea\t22.9959")
    with pytest.raises(FileExistsError):
        run_collocation_report(spark, f"{base}/uni", f"{base}/bi", f"{base}/stop", out)


def test_counts_do_not_depend_on_how_rows_are_split(spark):
    rows = record_rows([ngram_line("tea", 1990, 1)] * 1000)
    df = records(spark, rows).repartition(8)
    job = CollocationJob(df, df.limit(0), stop_lines(spark, ["the"]))
    assert [(r.word, r.c) for r in job.word_counts.collect()] == [("tea", 1000)]


def test_pairs_without_a_word_count_in_their_decade_are_dropped(spark):
    uni = records(spark, record_rows([ngram_line("alpha", 1990, 5), ngram_line("beta", 2000, 5)]))
    bi = records(spark, record_rows([ngram_line("alpha beta", 1991, 2)], start_key=50))
    job = CollocationJob(uni, bi, stop_lines(spark, ["the"]))
    assert job.scored.count() == 0
    orphans = counts.orphan_pairs(job.pair_counts, job.word_counts).collect()
    assert [(r.w1, r.w2, r.missing) for r in orphans] == [("alpha", "beta", "w2")]


def test_every_decade_gets_its_own_limit(spark):
    rows = [("eng", d, f"a{i:03d}", f"b{i:03d}", 1, 1, 1, 10, float(i)) for d in (166, 200) for i in range(150)]
    scored = spark.createDataFrame(
        rows, "corpus string, decade int, w1 string, w2 string, c1 bigint, c2 bigint, c12 bigint, n bigint, llr double"
    )
    top = ranking.report(scored, 100)
    assert {(r.decade, r.cnt) for r in top.groupBy("decade").agg(F.count("*").alias("cnt")).collect()} == {
        (166, 100),
        (200, 100),
    }
    top101 = _rows(ranking.report(scored, 101))
    assert [r for r in top101 if r[2] <= 100] == _rows(top)


def test_long_reports_follow_the_same_order(spark):
    rows = [("eng", 200, f"a{i:04d}", "b", 1, 1, 1, 10, float(i // 2)) for i in range(1500)]
    scored = spark.createDataFrame(
        rows, "corpus string, decade int, w1 string, w2 string, c1 bigint, c2 bigint, c12 bigint, n bigint, llr double"
    )
    longer = ranking.report(scored, ranking.GROUP_LIMIT + 1)
    assert longer.schema["rank"].dataType == ranking.report(scored, 5).schema["rank"].dataType
    expected = sorted(rows, key=lambda r: (-r[8], r[2]))[: ranking.GROUP_LIMIT + 1]
    assert _rows(longer) == [(*r[:2], n, *r[2:]) for n, r in enumerate(expected, 1)]


def test_side_tables_are_broadcast_only_within_both_bounds(spark):
    table = spark.createDataFrame([("x" * 1000,)] * 3, "word string")
    assert bounded_local_copy(table, max_rows=3, max_text=3000).count() == 3
    assert bounded_local_copy(table, max_rows=2) is None
    assert bounded_local_copy(table, max_text=2999) is None
