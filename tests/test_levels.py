"""Level changes against a search through all ways to cut a series."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from cooccur.plans import levels


def best_cut(series):
    n, cuts = len(series), []
    for k in range(max(1, n // 3)):
        for starts in combinations(range(3, n - 2), k):
            bounds = [0, *starts, n]
            if k and min(b - a for a, b in zip(bounds, bounds[1:])) < 3:
                continue
            parts = [series[a:b] for a, b in zip(bounds, bounds[1:])]
            cuts.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + 10 * k, k, starts))
    least = min(cost for cost, _, _ in cuts)
    return min((k, starts) for cost, k, starts in cuts if cost <= least + 1e-9)[1]


def test_levels_match_a_search_of_all_cuts():
    draw = np.random.default_rng(2)
    for n in (1, 3, 5, 6, 7, 11, 13):
        steps = draw.integers(0, 3, (40, n)).cumsum(axis=1) % 7 * 1.5
        flat = np.repeat(draw.integers(0, 9, (40, n // 3 + 1)), 3, axis=1)[:, :n].astype(float)
        for series in np.concatenate([steps, flat, np.zeros((1, n))]):
            (found,) = levels.level_starts(series[None])
            assert tuple(np.flatnonzero(found)) == best_cut(series), series


def test_equal_costs_take_the_earlier_change():
    series = np.array([[0.0, 0, 0, 4, 8, 8, 8]])
    assert np.flatnonzero(levels.level_starts(series)[0]).tolist() == [3]


def test_changes_of_words(spark):
    totals = [("eng", d, 1_000_000 + d) for d in range(180, 190)] + [("eng", 179, 0), ("heb", 180, 5)]
    rows = [("eng", d, "tide", 50 if d < 184 else 5000) for d in range(180, 190)]
    rows += [("eng", d, "late", 900) for d in range(186, 190)] + [("eng", 179, "late", 70), ("eng", 183, "odd", -4), ("heb", 180, "של", 5)]
    rows += [("eng", d, "same", 40) for d in range(180, 190)] + [("none", 180, "lost", 4)]
    counts = spark.createDataFrame(rows, "corpus string, decade int, word string, c bigint")
    found = levels.level_changes(counts, spark.createDataFrame(totals, "corpus string, decade int, n bigint")).collect()
    value = lambda c, d: math.log1p(1e6 * c / (1_000_000 + d))
    mean = lambda c, decades: sum(value(c, d) for d in decades) / len(decades)
    expected = {
        ("tide", 184): (mean(50, range(180, 184)), mean(5000, range(184, 190))),
        ("late", 186): (0.0, mean(900, range(186, 190))),
    }
    assert {(r["word"], r["decade"]): (pytest.approx(r["before"]), pytest.approx(r["after"])) for r in found} == expected


def test_scaling_a_decade_changes_nothing(spark):
    draw = random.Random(1)
    rows = [("eng", d, f"w{w}", draw.choice([1, 20, 3000])) for d in range(180, 192) for w in range(30)]
    counts = spark.createDataFrame(rows, "corpus string, decade int, word string, c bigint")
    scaled = counts.selectExpr("corpus", "decade", "word", "if(decade = 185, c * 1000, c) as c")
    changes = [levels.level_changes(t, t.groupBy("corpus", "decade").sum("c").toDF("corpus", "decade", "n")).collect() for t in (counts, scaled)]
    places = [sorted((r["word"], r["decade"]) for r in part) for part in changes]
    assert places[0] == places[1] and places[0]
