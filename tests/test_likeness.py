"""Word vectors and alike words against dense linear algebra."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from cooccur.plans import likeness

PAIRS = "corpus string, decade int, w1 string, w2 string, c12 bigint"


def company(rows):
    """Words, their companies as a dense matrix, by corpus."""
    found = {}
    for corpus in {row[0] for row in rows}:
        pairs = Counter()
        for of, _, w1, w2, c12 in rows:
            if of == corpus and c12:
                pairs[w1, w2] += c12
        first, second = Counter(), Counter()
        for (w1, w2), c in pairs.items():
            first[w1] += c
            second[w2] += c
        n = sum(pairs.values())
        kept = {p: math.log(c * n / (first[p[0]] * second[p[1]])) for p, c in pairs.items() if c * n > first[p[0]] * second[p[1]]}
        words = sorted({word for pair in kept for word in pair})
        place = {word: i for i, word in enumerate(words)}
        matrix = np.zeros((len(words), 2 * len(words)))
        for (w1, w2), weight in kept.items():
            matrix[place[w1], place[w2]] = weight
            matrix[place[w2], len(words) + place[w1]] = weight
        found[corpus] = words, matrix
    return found


def check(result, rows):
    for corpus, (words, matrix) in company(rows).items():
        own = {row["word"]: row for row in result if row["corpus"] == corpus}
        assert sorted(own) == words
        assert [own[word]["partners"] for word in words] == np.count_nonzero(matrix, axis=1).tolist()
        vectors = np.array([own[word]["vector"] for word in words])
        assert vectors.shape == (len(words), likeness.DIMENSIONS)
        products = matrix @ matrix.T
        least = (np.linalg.eigvalsh(products)[: -likeness.DIMENSIONS] ** 2).sum()
        assert ((products - vectors @ vectors.T) ** 2).sum() <= 1.02 * least + 1e-6 * (products**2).sum()
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        units = np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)
        cosines = units @ units.T
        np.fill_diagonal(cosines, -2)
        place = {word: i for i, word in enumerate(words)}
        for i, word in enumerate(words):
            alike = own[word]["alike"]
            assert len(set(alike)) == min(likeness.ALIKE, len(words) - 1) and word not in alike
            best = np.sort(cosines[i])[::-1][: len(alike)]
            assert np.allclose([cosines[i, place[other]] for other in alike], best, atol=1e-4)


@pytest.fixture(scope="module")
def rows():
    """Made-up pairs: words of a kind share partners; a hot first word; one small corpus."""
    draw = random.Random(5)
    rows = [("eng", 190, "the", f"w{i}", draw.randint(1, 300)) for i in range(300)]
    for i in range(300):
        for _ in range(12):
            partner = draw.randrange(30) * 10 + i % 10 if draw.random() < 0.7 else draw.randrange(300)
            rows.append(("eng", draw.choice([190, 200]), f"w{i}", f"w{partner}", draw.randint(0, 40)))
    return rows + [("heb", 190, "א", "ב", 3), ("heb", 190, "ב", "ב", 1), ("heb", 190, "ג", "ד", 2), ("heb", 200, "ג", "ד", 2)]


def test_vectors_and_alike_words_match_dense_algebra(spark, rows, monkeypatch):
    # Small blocks, so that words are compared over several of them.
    monkeypatch.setattr(likeness, "SEEKERS", 50)
    monkeypatch.setattr(likeness, "SOUGHT", 70)
    check(likeness.find_words_used_alike(spark.createDataFrame(rows, PAIRS)).collect(), rows)


def test_without_associated_pairs_there_are_no_words(spark):
    # The only pair of a corpus is as frequent as chance has it.
    alone = spark.createDataFrame([("eng", 190, "a", "b", 5)], PAIRS)
    assert likeness.find_words_used_alike(alone).collect() == []


def test_rounds_read_a_matrix_that_is_dealt_out_once(spark, monkeypatch):
    entries = spark.createDataFrame([("eng", 0, 3, 1.0), ("eng", 1, 0, 1.0)], "corpus string, word bigint, partner bigint, weight double")
    words = spark.createDataFrame([("eng", 0, "a"), ("eng", 1, "b")], "corpus string, word bigint, text string")
    seen, times = [], likeness._times
    monkeypatch.setattr(likeness, "_times", lambda matrix, *rest: seen.append((id(matrix), matrix.is_cached)) or times(matrix, *rest))
    assert likeness.leading_directions(entries, words).count() == 2
    assert len(seen) >= 4 and len(set(seen)) == 2 and all(cached for _, cached in seen)
