"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cooccur.plans import spelling


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(draw, word):
    letters = list(word)
    for _ in range(draw.randint(0, 3)):
        at = draw.randrange(len(letters))
        letters[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "é", "ש", "é"])
    return "".join(letters)


@pytest.fixture(scope="module")
def words():
    """Made-up words of all lengths with misprints, and some that take no part."""
    draw, found = random.Random(8), {}
    for length in [*range(3, 30), 90, 400]:
        for _ in range(5):
            word = "".join(draw.choices("abcd", k=length))
            found["eng", word] = draw.choice([100, 5000, 70_000])
            for _ in range(8):
                found.setdefault((draw.choice(["eng", "eng", "heb"]), edited(draw, word)), draw.choice([0, 1, 3, 50, 5000]))
    return [*((corpus, word, total) for (corpus, word), total in found.items()), ("eng", "abc12", 9), ("eng", "abcd-", 9), ("heb", "aaaaa", -3)]


def test_variants_match_a_comparison_of_all_words(spark, words):
    able = [w for w in words if len(w[1]) >= 5 and w[1][-1] not in "12-"]
    expected = []
    for corpus, word, total in able:
        near = []
        for other_corpus, form, form_total in able:
            if other_corpus == corpus and form != word and form_total > 0 and form_total >= 100 * total and abs(len(form) - len(word)) < 3:
                edits = distance(word, form)
                if edits <= 2:
                    near.append((edits, -form_total, form))
        if near:
            edits, form_total, form = min(near)
            expected.append((corpus, word, total, form, -form_total, edits))
    assert any(len(row[1]) > 80 for row in expected) and any(19 <= len(row[1]) <= 22 for row in expected)
    table = spark.createDataFrame(words, "corpus string, word string, total bigint")
    assert sorted(map(tuple, spelling.find_variants(table).collect())) == sorted(expected)
    assert spelling.find_variants(table.limit(0)).count() == 0


def test_words_within_two_edits_share_a_key(spark):
    draw = random.Random(3)
    rows = [(a, edited(draw, a)) for a in ("".join(draw.choices("abc", k=draw.randint(6, 30))) for _ in range(300))]
    rows = [(a, b) for a, b in rows if distance(a, b) <= 2 and b]
    pairs = spark.createDataFrame(rows, "a string, b string")
    by_remains = F.arrays_overlap(spelling.remains(F.col("a")), spelling.remains(F.col("b")))
    by_parts = F.arrays_overlap(spelling.parts(F.col("a")), spelling.possible_parts(F.col("b")))
    assert pairs.where(~by_remains | ~by_parts).collect() == []
