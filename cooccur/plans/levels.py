"""Decades in which the use of a word moves to a new lasting level.

A word's series, the logarithm of its uses per million tokens in each decade, is cut
into levels at the least cost: the squared distances from the means of the levels,
plus a price for each change.  Dynamic programming finds that cut for many words at
once, from the last decade back to the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.plans.collocations import CollocationJob

SHORTEST_LEVEL = 3
PRICE = 10.0
# Costs this close are equal.
CLOSE = 1e-9


def level_starts(series: np.ndarray) -> np.ndarray:
    """For each row of ``series`` (word, decade), which decades start a new level.

    Of equal costs the cut with fewer changes is taken, then the one whose first
    differing change is earlier."""
    words, n = series.shape
    sums = np.pad(series.cumsum(axis=1), ((0, 0), (1, 0)))
    squares = np.pad((series**2).cumsum(axis=1), ((0, 0), (1, 0)))
    spread = lambda i, j: squares[:, j] - squares[:, i] - (sums[:, j] - sums[:, i]) ** 2 / (j - i)
    # Of the decades from i on: least cost, changes in it, and where the next level starts (n: nowhere).
    cost, changes, following = np.zeros((n + 1, words)), np.zeros((n + 1, words), dtype=int), np.full((n + 1, words), n)
    for i in range(max(0, n - SHORTEST_LEVEL), -1, -1):
        ends = [*range(i + SHORTEST_LEVEL, n - SHORTEST_LEVEL + 1), n]
        costs = np.array([spread(i, j) + (cost[j] + PRICE if j < n else 0) for j in ends])
        counts = np.array([changes[j] + 1 if j < n else changes[n] for j in ends])
        equal = costs <= costs.min(axis=0) + CLOSE
        # The first of the ends with the fewest changes.
        chosen = np.where(equal, counts, n).argmin(axis=0)
        every = np.arange(words)
        cost[i], changes[i], following[i] = costs[chosen, every], counts[chosen, every], np.array(ends)[chosen]
    starts, at = np.zeros((words, n + 1), dtype=bool), np.zeros(words, dtype=int)
    while (at < n).any():
        at = following[at, np.arange(words)]
        starts[np.arange(words), at] = True
    return starts[:, :n]


def level_changes(word_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """(corpus, word, decade, before, after): the first decade of each new level, and the
    means of the old and the new one.

    ``word_counts`` holds corpus, decade, word and c, ``totals`` corpus, decade and n.
    Decades without tokens are passed over; a word without a row in a decade has no
    use there, and a negative count is none."""
    used = totals.where("n > 0")
    # One row per corpus and decade.
    decades = {}
    for corpus, decade, n in used.select("corpus", "decade", "n").orderBy("corpus", "decade").collect():
        decades.setdefault(corpus, {})[decade] = n
    uses = F.map_from_entries(F.collect_list(F.struct("decade", "c"))).alias("uses")

    def changes(batches):
        for batch in batches:
            for corpus, part in batch.groupby("corpus"):
                known = decades.get(corpus, {})
                if not known:
                    continue
                counts = np.array([[row.get(decade, 0) for decade in known] for row in map(dict, part["uses"])], dtype=float)
                series = np.log1p(1e6 * np.maximum(counts, 0) / np.array(list(known.values()), dtype=float))
                starts, names = level_starts(series), list(known)
                rows = []
                for word, values, own in zip(part["word"], series, starts):
                    bounds = [0, *np.flatnonzero(own), len(names)]
                    means = [values[a:b].mean() for a, b in zip(bounds, bounds[1:])]
                    rows += [(corpus, word, names[at], means[k], means[k + 1]) for k, at in enumerate(bounds[1:-1])]
                yield pd.DataFrame(rows, columns=["corpus", "word", "decade", "before", "after"])

    by_word = word_counts.groupBy("corpus", "word").agg(uses)
    return by_word.mapInPandas(changes, "corpus string, word string, decade int, before double, after double")


def word_use_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level changes of every kept word of the 1-gram records."""
    job = CollocationJob.from_folder(spark, data_dir)
    return level_changes(job.shared_word_counts, job.totals)
