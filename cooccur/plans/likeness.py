"""Words that are used alike: a short vector for every word, learned from its company.

A word's company is the row of a sparse matrix with a column per partner, one for those
that follow the word and one for those that precede it.  The vectors span the leading
directions of these rows, so that their dot products come as near to those of the rows
as vectors of that length can.

The directions are found by multiplying a narrow matrix with the sparse one and its
transpose again and again.  A multiplication is a join and a grouped sum, so neither
matrix is ever held in one place.  The sparse one is dealt out once by its rows and once by
its columns; after that only the narrow one and its sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.operators import ranking
from cooccur.operators.sizing import SHUFFLE_PARTITIONS
from cooccur.plans import storage
from cooccur.plans.collocations import CollocationJob

DIMENSIONS = 50
ALIKE = 10
# Directions followed at a time; those beyond the ones kept make the search settle sooner.
# One bit of a word's hash starts each of them.
FOLLOWED = 64
DIRECTIONS = [f"d{k}" for k in range(FOLLOWED)]
# The search ends when a round adds less than this share to what the directions explain, measured
# against what the spare ones do, or against all if hardly anything is left to explain.
SETTLED, SETTLED_OF_ALL = 0.02, 1e-8
# Words compared at a time: those that look for others, and those looked at.
SEEKERS, SOUGHT, ROWS_AT_ONCE = 4096, 65536, 256


def weighted_pairs(pairs: DataFrame) -> DataFrame:
    """(corpus, w1, w2, weight) of the ``pairs`` (corpus, w1, w2, c12) seen more often than chance.

    The weight is the logarithm of how many times as often.  Rows of one pair add up."""
    # Kept first, so that the joins can split the pairs of a hot word.
    summed = storage.checkpointed(pairs.groupBy("corpus", "w1", "w2").agg(F.sum("c12").alias("c12")).where("c12 > 0"))
    first = storage.checkpointed(summed.groupBy("corpus", "w1").agg(F.sum("c12").alias("c1")))
    second = storage.checkpointed(summed.groupBy("corpus", "w2").agg(F.sum("c12").alias("c2")))
    totals = F.broadcast(first.groupBy("corpus").agg(F.sum("c1").alias("n")))  # a row per corpus
    joined = summed.join(first, ["corpus", "w1"]).join(second, ["corpus", "w2"]).join(totals, "corpus")
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    by_chance = exact("c1") * exact("c2")
    # The excess is exact, so pairs hardly above chance keep a precise weight.
    excess = (exact("c12") * exact("n") - by_chance).cast("double") / by_chance.cast("double")
    return ranking.positive_association(joined).select("corpus", "w1", "w2", F.log1p(excess).alias("weight"))


def _times(entries: DataFrame, narrow: DataFrame, by: str, *to: str) -> DataFrame:
    """The sparse matrix of ``entries`` times a ``narrow`` one, whose rows are keyed ``by``."""
    sums = [F.sum(F.col("weight") * F.col(name)).alias(name) for name in DIRECTIONS]
    return entries.join(narrow.drop("corpus"), by).groupBy(*to).agg(*sums)


def _products(narrow: DataFrame) -> dict[str, np.ndarray]:
    """Dot products of all columns of a narrow matrix with each other, by corpus."""

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {}
        for batch in batches:
            for corpus, rows in batch.groupby("corpus"):
                values = rows[DIRECTIONS].to_numpy()
                found[corpus] = found.get(corpus, 0) + values.T @ values
        yield pd.DataFrame({"corpus": list(found), "products": [values.ravel() for values in found.values()]})

    parts = narrow.select("corpus", *DIRECTIONS).mapInPandas(multiply, "corpus string, products array<double>")
    placed = parts.select("corpus", F.posexplode("products").alias("place", "product"))
    sums = placed.groupBy("corpus", "place").agg(F.sum("product").alias("product"))
    by_corpus: dict[str, np.ndarray] = {}
    for corpus, place, product in sums.collect():
        by_corpus.setdefault(corpus, np.zeros(FOLLOWED**2))[place] = product
    return {corpus: values.reshape(FOLLOWED, FOLLOWED) for corpus, values in by_corpus.items()}


def _turned(narrow: DataFrame, turns: dict[str, np.ndarray]) -> DataFrame:
    """A narrow matrix times a small square one of each corpus."""

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for corpus, rows in batch.groupby("corpus"):
                turned = pd.DataFrame(rows[DIRECTIONS].to_numpy() @ turns[corpus], columns=DIRECTIONS)
                turned.insert(0, "word", rows["word"].to_numpy())
                turned.insert(0, "corpus", corpus)
                yield turned

    return narrow.select("corpus", "word", *DIRECTIONS).mapInPandas(turn, narrow.schema)


def leading_directions(entries: DataFrame, words: DataFrame) -> DataFrame:
    """(corpus, word, vector) for ``words`` (corpus, word: id, text) from ``entries``
    (corpus, word, partner, weight), which are read many times and should be stored."""
    start = F.xxhash64("corpus", "text")
    bits = [(F.shiftrightunsigned(start, k).bitwiseAND(1) * 2 - 1).cast("double").alias(name) for k, name in enumerate(DIRECTIONS)]
    narrow, explained, settled = words.select("corpus", "word", *bits), {}, False
    tasks = int(entries.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    rows, columns = (entries.repartition(tasks, key).persist(StorageLevel.DISK_ONLY) for key in ("word", "partner"))
    while not settled:
        by_partner = _times(rows, narrow, "word", "partner")
        narrow = storage.checkpointed(_times(columns, by_partner, "partner", "corpus", "word"))
        turns, vectors, settled = {}, {}, True
        for corpus, products in _products(narrow).items():
            squares, axes = np.linalg.eigh(products)
            squares, axes = np.maximum(squares[::-1], 0), axes[:, ::-1]
            strengths = np.sqrt(squares)
            # Directions lost in rounding errors: there are fewer than are followed.
            lengths = np.where(strengths > 1e-7 * strengths[0], strengths, np.inf)
            turns[corpus] = axes / lengths
            vectors[corpus] = axes / np.sqrt(lengths)
            now, before = squares[:DIMENSIONS].sum(), explained.get(corpus)
            enough = max(SETTLED * squares[DIMENSIONS:].sum(), SETTLED_OF_ALL * now)
            # The first round starts from no directions proper, so its strengths mean nothing.
            settled &= before is not None and abs(now - before) <= enough
            explained[corpus] = now
        if not settled:
            narrow = _turned(narrow, turns)
    rows.unpersist()
    columns.unpersist()
    return _turned(narrow, vectors).select("corpus", "word", F.array(*DIRECTIONS[:DIMENSIONS]).alias("vector"))


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Words and unit vectors of a corpus in blocks of about ``size``, as rows (corpus, words, units)."""
    counts = vectors.groupBy("corpus").agg(F.ceil(F.count(F.lit(1)) / size).alias("_blocks"))
    dealt = vectors.join(F.broadcast(counts), "corpus")  # a row per corpus
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform("vector", lambda x: F.when(length > 0, x / length).otherwise(0.0).cast("float"))
    rows = dealt.select("corpus", F.pmod(F.xxhash64("word"), "_blocks").alias("_block"), F.struct("word", unit.alias("unit")).alias("row"))
    block = rows.groupBy("corpus", "_block").agg(F.collect_list("row").alias("rows"))
    return block.select("corpus", F.col("rows.word").alias(f"{name}_words"), F.flatten("rows.unit").alias(f"{name}_units"))


def nearest(vectors: DataFrame, k: int = ALIKE) -> DataFrame:
    """(corpus, word, alike) for stored ``vectors`` (corpus, word: id, vector): the ids of the ``k``
    other words of the corpus with the highest cosine, best first.

    Every word looks at all others, block by block, so the work grows with the square of the
    vocabulary but never the rows: a block hands on ``k`` words for each that looks."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for corpus, seekers, units, sought, others in batch.itertuples(index=False):
                units, others = units.reshape(len(seekers), -1), others.reshape(len(sought), -1).T
                for at in range(0, len(seekers), ROWS_AT_ONCE):
                    words = seekers[at : at + ROWS_AT_ONCE]
                    cosines = units[at : at + ROWS_AT_ONCE] @ others
                    cosines[words[:, None] == sought[None, :]] = -np.inf
                    best = np.argpartition(-cosines, min(k, len(sought) - 1), axis=1)[:, :k]
                    found = pd.DataFrame(
                        {
                            "word": np.repeat(words, best.shape[1]),
                            "other": sought[best].ravel(),
                            "cosine": np.take_along_axis(cosines, best, axis=1).ravel(),
                        }
                    )
                    found.insert(0, "corpus", corpus)
                    yield found[found["cosine"] > -np.inf]

    # A block of words is a row of megabytes; each pair of blocks is worth a task's turn.
    pairs = _blocks(vectors, SEEKERS, "seeker").join(_blocks(vectors, SOUGHT, "sought"), "corpus")
    tasks = vectors.sparkSession.sparkContext.defaultParallelism * 4
    pairs = pairs.select("corpus", "seeker_words", "seeker_units", "sought_words", "sought_units").repartition(tasks)
    found = pairs.mapInPandas(compare, "corpus string, word bigint, other bigint, cosine float")
    order = F.array_sort(F.collect_list(F.struct((-F.col("cosine")).alias("order"), "other")))
    return found.groupBy("corpus", "word").agg(F.slice(order, 1, k)["other"].alias("alike"))


def find_words_used_alike(pairs: DataFrame) -> DataFrame:
    """(corpus, word, partners, vector, alike) for every word with company in ``pairs``
    (corpus, w1, w2, c12).

    ``partners`` counts the words it is associated with, before and after it apart;
    ``vector`` has 50 numbers; ``alike`` lists up to ten words, the most alike first.  Words
    without a pair above chance are left out, and an empty table gives an empty result."""
    weighted = storage.checkpointed(weighted_pairs(pairs))
    both = F.explode(F.array("w1", "w2")).alias("text")
    texts = weighted.select("corpus", both).distinct()
    words = storage.checkpointed(texts.select("corpus", F.monotonically_increasing_id().alias("word"), "text"))
    id_of = lambda name: words.select("corpus", F.col("word").alias(f"id_{name}"), F.col("text").alias(name))
    known = weighted.join(id_of("w1"), ["corpus", "w1"]).join(id_of("w2"), ["corpus", "w2"])
    entry = lambda word, partner: F.struct(F.col(word).alias("word"), partner.alias("partner"), "weight")
    entries = F.array(entry("id_w1", F.col("id_w2") * 2), entry("id_w2", F.col("id_w1") * 2 + 1))
    entries = storage.checkpointed(known.select("corpus", F.inline(entries)))
    vectors = storage.checkpointed(leading_directions(entries, words))
    listed = nearest(vectors).select("word", F.posexplode("alike").alias("place", "other"))
    named = listed.join(words.select(F.col("word").alias("other"), "text"), "other")
    in_order = F.array_sort(F.collect_list(F.struct("place", "text")))["text"]
    alike = named.groupBy("word").agg(in_order.alias("alike"))
    partners = entries.groupBy("word").agg(F.count(F.lit(1)).alias("partners"))
    described = words.join(partners, "word").join(vectors.drop("corpus"), "word").join(alike, "word", "left")
    nobody = F.array().cast("array<string>")
    return described.select("corpus", F.col("text").alias("word"), "partners", "vector", F.coalesce("alike", nobody).alias("alike"))


def words_used_alike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors and the ten most alike words of every word of the 2-gram records."""
    return find_words_used_alike(CollocationJob.from_folder(spark, data_dir).pair_counts)
