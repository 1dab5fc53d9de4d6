"""Raw-line edge cases: parsing, quarantine reasons, cleaning and splitting.

The record lines below are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from cooccur.operators import prepare
from tests.conftest import record_rows, records, stop_lines

UNIGRAM_CASES = [
    ("tea\t1990\t3\t2", "field_count"),
    ("tea\t1990\t3\t2\t1\t9", "field_count"),
    ("tea\t1990\t3\t2\t", "field_count"),
    ("tea\t1990\t3\t2\t1\t\t", None),
    ("tea\t1990\t3\t\tx", None),
    ("tea\t19x0\t3\t2\t1", "bad_year"),
    ("tea\t 1990\t3\t2\t1", "bad_year"),
    ("tea\t1990\tmany\t2\t1", "bad_count"),
    ("tea\t1990\t12,000\t2\t1", "bad_count"),
    ("tea\t1990\t3.5\t2\t1", "bad_count"),
    ("tea\t1990\t123456789012345678901\t2\t1", "bad_count"),
    ("tea\t1990\t5000000000\t2\t1", None),
    ("t he\t1990\t3\t2\t1", None),
    ("te a\t1990\t3\t2\t1", None),
    ('"ab\t1990\t3\t2\t1', None),
    ("שלום\t1990\t3\t2\t1", None),
    ("😀\t1990\t3\t2\t1", None),
    ("ab\t1990\t3\t2\t1\r", None),
    ("", "field_count"),
]

BIGRAM_CASES = [
    ("new york \t1990\t3\t2\t1", None),
    ("new  york\t1990\t3\t2\t1", "token_count"),
    (" new york\t1990\t3\t2\t1", "token_count"),
    ("york\t1990\t3\t2\t1", "token_count"),
    ("new york city\t1990\t3\t2\t1", "token_count"),
    ("new *\t1990\t3\t2\t1", None),
    ("new york\t19x0\t3\t2\t1", "bad_year"),
]


def test_unigram_reasons(spark):
    df = records(spark, record_rows([line for line, _ in UNIGRAM_CASES]))
    rejected = {r.rec_key: r.reason for r in prepare.rejected_records(df, 1).collect()}
    expected = {i: reason for i, (_, reason) in enumerate(UNIGRAM_CASES) if reason}
    assert rejected == expected
    valid = prepare.parse_records(df, 1).collect()
    assert sorted(r.rec_key for r in valid) == sorted(i for i, (_, reason) in enumerate(UNIGRAM_CASES) if not reason)
    by_key = {r.rec_key: r for r in valid}
    assert by_key[11].occurrences == 5_000_000_000
    assert by_key[14].ngram == '"ab'


def test_bigram_reasons_and_split(spark):
    df = records(spark, record_rows([line for line, _ in BIGRAM_CASES]))
    rejected = {r.rec_key: r.reason for r in prepare.rejected_records(df, 2).collect()}
    assert rejected == {i: reason for i, (_, reason) in enumerate(BIGRAM_CASES) if reason}
    split = prepare.split_bigrams(prepare.parse_records(df, 2)).collect()
    assert sorted((r.w1, r.w2) for r in split) == [("new", "*"), ("new", "york")]
    kept = prepare.drop_short_words(prepare.split_bigrams(prepare.parse_records(df, 2))).collect()
    assert [(r.w1, r.w2) for r in kept] == [("new", "york")]


def test_clean_unigrams_tests_without_spaces_and_counts_raw(spark):
    df = records(spark, record_rows([line for line, _ in UNIGRAM_CASES]))
    stops = prepare.stopword_list(stop_lines(spark, ["the\r", "Tea\r", "\r", "ab "]))
    kept = prepare.clean_unigrams(prepare.parse_records(df, 1), stops).collect()
    words = sorted({r.word for r in kept})
    # 't he' is the stop word 'the' once its space is removed; 'te a' stays
    # under its raw text; an emoji is one code point and so too short; the
    # capitalized entry 'Tea' never matches.
    assert words == sorted(['"ab', "ab", "te a", "tea", "שלום"])


def test_stop_list_entries_are_kept_as_written(spark):
    lines = stop_lines(spark, ["the\r", "the\r", "Tea\r", '"\r', "של"])
    entries = sorted(r.word for r in prepare.stopword_list(lines).collect())
    assert entries == sorted(["the", "Tea", '"', "של"])


def test_stop_words_only_match_their_corpus(spark):
    pairs = spark.createDataFrame(
        [("eng", 1, "alpha", "beta", 1990, 1), ("heb", 2, "alpha", "beta", 1990, 1)],
        "corpus string, rec_key bigint, w1 string, w2 string, year int, occurrences bigint",
    )
    stops = prepare.stopword_list(stop_lines(spark, ["alpha"], corpus="heb"))
    kept = prepare.drop_stopword_pairs(pairs, stops).collect()
    assert [r.corpus for r in kept] == ["eng"]


def test_decade_is_an_index(spark):
    df = spark.createDataFrame([(1990,), (1999,), (2000,), (5,), (-15,)], "year int")
    got = [r.decade for r in prepare.with_decade(df).select(F.col("decade")).collect()]
    assert got == [199, 199, 200, 0, -1]
