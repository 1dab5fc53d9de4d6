"""Language identification by multilingual mixtures.

A document is read as a mixture of languages, each a distribution of character
trigrams.  Expectation-maximisation estimates the share of every language; a
language stays in the mixture only if the likelihood it adds pays for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.llm.common import in_fold, read_table

# Trigrams are hashed to this many slots (a power of two).
SLOTS = 1 << 16
SMOOTHING = 0.5
EM_STEPS = 30
UNKNOWN = "und"
GUESS = "lang string, score double, shares map<string,double>"

_LETTERS = regex.compile(r"\p{L}+")


def trigrams(text: str | None) -> np.ndarray:
    """Slots of the trigrams of the lower-cased words; empty without letters."""
    words = _LETTERS.findall((text or "").lower())
    if not words:
        return np.zeros(0, dtype=np.uint32)
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    mixed = codes[:-2] * np.uint32(2654435761) + codes[1:-1] * np.uint32(2246822519) + codes[2:] * np.uint32(3266489917)
    return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(SLOTS)


def _count_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            total = counts.setdefault(lang, np.zeros(SLOTS, dtype=np.int64))
            np.add.at(total, trigrams(text), 1)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "slot": used, "n": total[used]})


def learn_languages(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and their log-probabilities per slot, from all ``examples``
    (text, lang); null languages are left out."""
    counted = (
        examples.where("lang is not null").select("lang", "text").mapInPandas(_count_slots, "lang string, slot int, n bigint")
    )
    # At most SLOTS rows per language.
    rows = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.full((len(langs), SLOTS), SMOOTHING)
    counts[np.searchsorted(langs, rows["lang"]), rows["slot"]] += rows["n"]
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _estimate(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages (rows of ``likelihood``) and the log-likelihood."""
    share = np.full(len(likelihood), 1 / len(likelihood))
    for _ in range(EM_STEPS):
        mixture = share @ likelihood
        update = share * (likelihood @ (counts / mixture)) / counts.sum()
        done = np.abs(update - share).max() < 1e-3
        share = update
        if done:
            break
    return share, float(counts @ np.log(share @ likelihood))


def mixture_of(slots: np.ndarray, log_probabilities: np.ndarray) -> dict[int, float]:
    """Share of each language of the set with the best penalised likelihood.

    Every language beyond the first costs half the logarithm of the number of
    trigrams, times three as each letter lies in three of them."""
    slots, counts = np.unique(slots, return_counts=True)
    logs = log_probabilities[:, slots].astype(np.float64)
    price = 1.5 * np.log(counts.sum() + 1)
    alone = logs @ counts
    peak = logs.max(axis=0)
    likelihood = np.exp(logs - peak)
    best = {int(alone.argmax()): 1.0}
    best_value = float(alone.max() - counts @ peak)
    members = np.arange(len(logs))
    while len(members) > 1:
        share, value = _estimate(likelihood[members], counts)
        # A full mixture that gains less than one language's price can't win with fewer either.
        if value - price <= best_value and len(best) == 1:
            break
        if value - price * (len(members) - 1) > best_value:
            best, best_value = dict(zip(members.tolist(), share.tolist())), value - price * (len(members) - 1)
        members = np.delete(members, share.argmin())
    return best


def language_column(text: Column, langs: list[str], log_probabilities: np.ndarray) -> Column:
    """Main language of a text, its share, and the shares of all its languages.

    ``und`` with score 0 for null texts, texts without a letter, and if no language was learned."""

    @F.pandas_udf(GUESS)
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                slots = trigrams(value)
                if not len(slots) or not langs:
                    rows.append((UNKNOWN, 0.0, {}))
                    continue
                shares = mixture_of(slots, log_probabilities)
                main = max(shares, key=shares.get)
                rows.append((langs[main], min(1.0, shares[main]), {langs[k]: v for k, v in shares.items()}))
            yield pd.DataFrame(rows, columns=["lang", "score", "shares"])

    return guess(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out of learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", in_fold(F.col("doc_id"), 4, 2))
    model = learn_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_column(F.col("text"), *model).alias("guess"))
    return found.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.shares")
