"""Rare words that look like misprints or variants of a much more frequent word.

Words within two edits of each other share a string that each becomes by losing at
most two letters.  Such remains are the keys of an index.  A long word has too many
of them, but of its three parts an edited copy still holds one, so its parts are keys
instead.  Spark's Levenshtein distance then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.plans import storage
from cooccur.plans.collocations import CollocationJob

EDITS = 2
SHORTEST_WORD = 5
TIMES_AS_FREQUENT = 100
# Frequent words of up to this many letters are found by their remains, longer ones by their parts.
LONGEST_BY_REMAINS = 20


def _without_each(word: Column) -> Column:
    """The strings that a word becomes by losing one letter."""
    return F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))),
    )


def remains(word: Column) -> Column:
    """A word and what it becomes by losing one or two letters, as hashes."""
    one = F.array_distinct(_without_each(word))
    two = F.flatten(F.transform(one, _without_each))
    return F.transform(F.array_distinct(F.concat(F.array(word), one, two)), lambda text: F.xxhash64(F.lit("remains"), text))


def _part(length: Column, number: int) -> tuple[Column, Column]:
    """Start (from 1) and length of one of the three parts of a word."""
    start = F.floor(length * number / (EDITS + 1)).cast("int")
    return start + 1, F.floor(length * (number + 1) / (EDITS + 1)).cast("int") - start


def parts(word: Column) -> Column:
    """The three parts of a word, with its length, as hashes."""
    length = F.length(word)
    return F.array(*[F.xxhash64(length, F.lit(k), F.substring(word, *_part(length, k))) for k in range(EDITS + 1)])


def possible_parts(word: Column) -> Column:
    """The parts that words within two edits can share with a word, as hashes."""
    found = []
    for change in range(-EDITS, EDITS + 1):
        length = F.length(word) + change
        for k in range(EDITS + 1):
            start, size = _part(length, k)
            found += [F.xxhash64(length, F.lit(k), F.substring(word, start + shift, size)) for shift in range(-EDITS, EDITS + 1)]
    return F.array_distinct(F.array(*found))


def find_variants(words: DataFrame) -> DataFrame:
    """(corpus, word, total, form, form_total, distance): rare ``words`` (corpus, word, total)
    with the nearest word that is a hundred times as frequent, if one lies within two edits.

    Of equally near ones the most frequent is taken, then the first by code point.  Only
    words of five or more letters and combining marks take part.  ``words`` is read
    twice and should be a stored table with one row per word."""
    words = words.where((F.length("word") >= SHORTEST_WORD) & F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    length, nothing = F.length("word"), F.array().cast("array<bigint>")
    short = lambda keys, most: F.when(length <= most, keys).otherwise(nothing)
    long = lambda keys, least: F.when(length >= least, keys).otherwise(nothing)
    form_keys = F.concat(short(remains(F.col("word")), LONGEST_BY_REMAINS), long(parts(F.col("word")), LONGEST_BY_REMAINS + 1))
    own_keys = F.concat(
        short(remains(F.col("word")), LONGEST_BY_REMAINS + EDITS),
        long(possible_parts(F.col("word")), LONGEST_BY_REMAINS + 1 - EDITS),
    )
    # Words that are not a hundred times as frequent as the rarest can't be anyone's form.
    rarest = words.agg(F.min("total")).first()[0] or 0
    forms = words.where(F.col("total") >= max(1, TIMES_AS_FREQUENT * rarest))
    forms = forms.select("corpus", F.explode(form_keys).alias("key"), F.col("word").alias("form"), F.col("total").alias("form_total"))
    keyed = words.select("corpus", F.explode(own_keys).alias("key"), "word", "total")
    near = keyed.join(forms, ["corpus", "key"]).where(F.col("form_total") >= TIMES_AS_FREQUENT * F.col("total"))
    near = near.where(F.col("word") != F.col("form")).withColumn("distance", F.levenshtein("word", "form", EDITS)).where("distance >= 0")
    best = F.min(F.struct("distance", (-F.col("form_total")).alias("order"), "form")).alias("best")
    return near.groupBy("corpus", "word", "total").agg(best).select(
        "corpus", "word", "total", "best.form", (-F.col("best.order")).alias("form_total"), "best.distance"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misprints and variants among the kept words of the 1-gram records, letter case aside."""
    counts = CollocationJob.from_folder(spark, data_dir).word_counts
    words = counts.groupBy("corpus", F.lower("word").alias("word")).agg(F.sum("c").alias("total"))
    return find_variants(storage.checkpointed(words))
