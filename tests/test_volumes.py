"""N-gram corpus, dating and quotations from volumes, against plain Python on small rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import regex

from cooccur.operators import counts
from cooccur.plans import volumes as plans
from cooccur.sources import schemas
from tests.conftest import stop_lines

# Made-up volumes and pages: a dated one with a rescanned page, spaces around the
# year, a range for a year, other digits, no year, an empty page and a null text.
VOLUMES = [
    (1, "eng", "a", "1901"), (2, "eng", "b", " 1899 "), (3, "eng", "c", "1901-02"), (4, "eng", "d", None),
    (5, "heb", "e", "١٩٠١"), (6, "heb", "f", "1955"), (7, "eng", "g", "1901"),
]
PAGES = [
    (10, 1, 1, "Old scan"), (11, 1, 1, "New York, new York! New York"), (12, 1, 2, "York\r\nNew York ét 𝒳𝒳"),
    (13, 2, 1, "in New York  one two three four five six"), (14, 3, 1, "New York undated"), (15, 4, 1, None), (16, 5, 1, "של של"),
    (17, 6, 1, "של \"של\"   של"), (18, 6, 2, ""), (19, 7, 1, "text"), (20, 7, 1, None),
]
COUNTS = [
    ("eng", 190, "York", 8), ("eng", 190, "other", 2), ("eng", 189, "New", 5), ("eng", 189, "York", 1), ("eng", 189, "six", 4),
    ("eng", 188, "unused", 0), ("heb", 195, "של", 3),
]
TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N} \t\r\n]")


@pytest.fixture()
def inputs(spark):
    return spark.createDataFrame(VOLUMES, schemas.VOLUMES), spark.createDataFrame(PAGES, schemas.VOLUME_PAGES)


def counted_pages():
    """(volume, page number, corpus, year or None, tokens) of the newest scans."""
    newest = {}
    for page_id, volume, number, text in sorted(PAGES):
        newest[volume, number] = text
    for volume, corpus, _, published in VOLUMES:
        year = int(published.strip(" ")) if regex.fullmatch(r" *[0-9]{4} *", published or "") else None
        for (owner, number), text in newest.items():
            if owner == volume:
                yield volume, number, corpus, year, TOKEN.findall(text or "")


def test_ngram_counts_by_year(spark, inputs, scratch):
    matches, pages, owners = Counter(), defaultdict(set), defaultdict(set)
    for volume, number, corpus, year, words in counted_pages():
        if year:
            for gram, ngrams in ((1, words), (2, [" ".join(pair) for pair in zip(words, words[1:])])):
                for ngram in ngrams:
                    key = corpus, gram, ngram, year
                    matches[key] += 1
                    pages[key].add((volume, number))
                    owners[key].add(volume)
    found = plans.build_ngram_corpus(*inputs, f"{scratch}/out").collect()
    assert sorted(map(tuple, found)) == sorted((*k, n, len(pages[k]), len(owners[k])) for k, n in matches.items())
    lines = spark.read.option("lineSep", "\n").text(f"{scratch}/out/lines/corpus=eng/gram=2")
    assert "New York\t1901\t3\t2\t1" in {r["value"] for r in lines.collect()}
    assert {r["volume_id"] for r in spark.read.parquet(f"{scratch}/out/undated").collect()} == {3, 4, 5}
    with pytest.raises(FileExistsError):
        plans.build_ngram_corpus(*inputs, f"{scratch}/out")


def test_decades_by_wording(spark, inputs):
    c = {(corpus, decade, word): n for corpus, decade, word, n in COUNTS}
    n, all_c, all_n = Counter(), Counter(), Counter()
    for (corpus, decade, word), count in c.items():
        n[corpus, decade] += count
        all_c[corpus, word] += count
        all_n[corpus] += count
    words = defaultdict(list)
    for volume, _, corpus, _, found in counted_pages():
        words[volume] += [w for w in found if all_c[corpus, w]]
    expected = {}
    for volume, corpus, _, _ in VOLUMES:
        scores = {}
        for owner, decade in n:
            if owner == corpus and words[volume]:
                share = lambda w: c.get((corpus, decade, w), 0) / n[corpus, decade] if n[corpus, decade] else 0
                scores[decade] = sum(math.log(0.5 * share(w) + 0.5 * all_c[corpus, w] / all_n[corpus]) for w in words[volume])
        best = min(scores, key=lambda d: (-scores[d], d)) if scores else None
        expected[volume] = (len(words[volume]), best, scores[best] / len(words[volume]) if scores else None)
    counts = spark.createDataFrame(COUNTS, "corpus string, decade int, word string, c bigint")
    found = {r["volume_id"]: r for r in plans.estimate_decades(*inputs, counts).collect()}
    assert set(found) == set(expected)
    for volume, (tokens, decade, score) in expected.items():
        row = found[volume]
        assert (row["tokens"], row["decade"]) == (tokens, decade)
        assert row["mean_score"] == (None if score is None else pytest.approx(score, abs=1e-9))
    assert {v: r["stated_decade"] for v, r in found.items()} == {1: 190, 2: 189, 3: None, 4: None, 5: None, 6: 195, 7: 190}


def test_quotations(spark, inputs):
    pairs = spark.createDataFrame(
        [("eng", "New", "York"), ("eng", "new", "York"), ("eng", "York", "New"), ("heb", "של", "של"), ("eng", "don't", "York")],
        "corpus string, w1 string, w2 string",
    )
    found = {tuple(r)[:3]: tuple(r)[3:] for r in plans.cite_pairs(pairs, plans.volume_tokens(*inputs)).collect()}
    assert found == {
        ("eng", "New", "York"): (4, 2, 1899, 2, 1, "in New York one two three four five"),
        ("eng", "new", "York"): (1, 1, 1901, 1, 1, "New York , new York ! New York"),
        ("eng", "York", "New"): (1, 1, 1901, 1, 2, "York New York ét 𝒳𝒳"),
        ("heb", "של", "של"): (0, 0, None, None, None, None),
        ("eng", "don't", "York"): (0, 0, None, None, None, None),
    }


def test_report_equals_that_of_the_written_lines(spark, inputs, scratch):
    from cooccur.plans.collocations import CollocationJob
    from tests.conftest import record_rows, records

    stops = stop_lines(spark, ["new"]).limit(1)
    found = plans.run_volume_report(*inputs, stops, f"{scratch}/report", k=3)
    with pytest.raises(FileExistsError):
        plans.run_volume_report(*inputs, stops, f"{scratch}/report")
    tables = []
    for gram in (1, 2):
        lines = spark.read.text(f"{scratch}/report/ngrams/lines").where(f"gram = {gram}").collect()
        tables.append([row for corpus in ("eng", "heb") for row in record_rows([r["value"] for r in lines if r["corpus"] == corpus], corpus)])
    expected = CollocationJob(*[records(spark, rows) for rows in tables], stops, k=3).report
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) and found.count()
    assert spark.read.parquet(f"{scratch}/report/ngrams/undated").count() == 3


def test_counting_tasks_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(plans, "TEXT_PER_TASK", 4)
    pages = spark.createDataFrame([(n, 1, n, "a b, a b") for n in range(40)], "page_id bigint, volume_id bigint, page_no int, text string")
    volumes = spark.createDataFrame([(1, "eng", None, "1901")], "volume_id bigint, corpus string, title string, published string")
    tasks = plans.tasks_for(pages)
    assert tasks == 80
    assert plans.volume_tokens(volumes, pages, tasks).rdd.getNumPartitions() == tasks
    counted = {row["ngram"]: tuple(row)[4:] for row in plans.ngram_counts(plans.volume_tokens(volumes, pages, tasks), tasks).collect()}
    assert counted == {"a": (80, 40, 1), "b": (80, 40, 1), ",": (40, 40, 1), "a b": (80, 40, 1), "b ,": (40, 40, 1), ", a": (40, 40, 1)}


def test_report_shuffles_grow_with_the_text(spark, inputs, scratch, monkeypatch):
    monkeypatch.setattr(plans, "TEXT_PER_TASK", 4)
    before, seen = spark.conf.get("spark.sql.shuffle.partitions"), []
    summed = counts.pair_counts
    monkeypatch.setattr(counts, "pair_counts", lambda kept: seen.append(spark.conf.get("spark.sql.shuffle.partitions")) or summed(kept))
    tasks = plans.tasks_for(inputs[1])
    assert tasks > int(before)
    plans.run_volume_report(*inputs, stop_lines(spark, ["new"]), f"{scratch}/report")
    assert seen == [str(tasks)] and spark.conf.get("spark.sql.shuffle.partitions") == before
