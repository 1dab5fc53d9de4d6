"""Finding benchmark text in documents with Wu-Manber multi-pattern search.

Benchmark items are cut into windows of consecutive words, the patterns.  A
table of shifts, indexed by the hash of a short block of bytes, tells how far the
search may skip ahead; where it may not, the block's bucket lists the patterns
that can end there, and a direct comparison confirms each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.llm.common import read_table, store

WINDOW_WORDS = 10
# Benchmark text searched for in one pass over the documents, in bytes.  A larger
# benchmark takes several passes, so that its tables always fit a worker.
BYTES_PER_PASS = 1 << 21
LONGEST_BLOCK = 12

FOUND = "n_words bigint, spans array<struct<first:bigint,last:bigint>>, items array<string>"

# A-Z to a-z; every other ASCII character that is not a digit or a-z to a space.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def normalise(text: str | None) -> bytes:
    """Lower-cased words in UTF-8, each between single spaces; b" " without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    return b" ".join([b"", *words, b""]) if words else b" "


class WuManber:
    """Search for many byte patterns of similar length at once."""

    def __init__(self, patterns: list[bytes]):
        self.length = min(map(len, patterns))
        self.block = max(1, min(LONGEST_BLOCK, self.length // 2))
        farthest = self.length - self.block + 1
        size = 1 << max(12, (8 * len(patterns) * farthest).bit_length())
        self.mask = min(size, 1 << 24) - 1
        self.shifts = bytearray([min(farthest, 255)]) * (self.mask + 1)
        self.buckets: dict[bytes, list[bytes]] = {}
        for pattern in patterns:
            for end in range(self.block, self.length + 1):
                slot = hash(pattern[end - self.block : end]) & self.mask
                self.shifts[slot] = min(self.shifts[slot], self.length - end)
            self.buckets.setdefault(pattern[self.length - self.block : self.length], []).append(pattern)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every (start, pattern) in ``text``."""
        shifts, mask, block, buckets = self.shifts, self.mask, self.block, self.buckets
        end, stop = self.length, len(text)
        while end <= stop:
            suffix = text[end - block : end]
            shift = shifts[hash(suffix) & mask]
            if not shift:
                start = end - self.length
                for pattern in buckets.get(suffix, ()):
                    if text.startswith(pattern, start):
                        yield start, pattern
                shift = 1
            end += shift


class BenchmarkSearch:
    """Windows of benchmark items and the searches for them.

    An item with fewer words than a window, but not none, is one window."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.owners: dict[bytes, set[str]] = {}
        for item_id, text in items:
            words = normalise(text).split()
            for start in range(max(1, len(words) - window + 1) if words else 0):
                pattern = b" ".join([b"", *words[start : start + window], b""])
                self.owners.setdefault(pattern, set()).add(item_id)
        # A short pattern shortens every skip, so patterns are searched by length class.
        classes: dict[int, list[bytes]] = {}
        for pattern in self.owners:
            classes.setdefault(len(pattern).bit_length(), []).append(pattern)
        self.searches = [WuManber(patterns) for patterns in classes.values()]

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, word spans (first, last) that occur, and their items."""
        words = normalise(text)
        n_words = words.count(b" ") - 1
        found = [hit for search in self.searches for hit in search.occurrences(words)]
        if not found:
            return n_words, [], set()
        spaces = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 32)
        firsts = np.searchsorted(spaces, [start for start, _ in found])
        spans = [(int(first), int(first) + pattern.count(b" ") - 2) for first, (_, pattern) in zip(firsts, found)]
        return n_words, spans, set().union(*[self.owners[pattern] for _, pattern in found])


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that touch or overlap made one, in order."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _search_column(items: list[tuple[str, str]], window: int, earlier: Column, text: Column) -> Column:
    """Column with what ``earlier`` passes and this one found."""

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        benchmark = BenchmarkSearch(items, window)
        for texts, before in batches:
            rows = []
            for value, old_spans, old_items in zip(texts, before["spans"], before["items"]):
                n_words, spans, owners = benchmark.find(value)
                spans = merge_spans(spans + [(s["first"], s["last"]) for s in old_spans])
                rows.append((n_words, [{"first": a, "last": b} for a, b in spans], sorted(owners.union(old_items))))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search(text, earlier)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``found``: n_words, the word spans that occur in the benchmark
    (first and last word, counted from 0, merged) and the sorted ids of their items.

    A null text has no words; null or wordless items have no windows; an item
    without an id counts as item ''.  An existing ``found`` column is replaced."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // BYTES_PER_PASS)
    nothing = F.from_json(F.lit('{"n_words":0,"spans":[],"items":[]}'), FOUND)
    docs = docs.withColumn("found", nothing)
    for number in range(max(1, passes)):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(max(1, passes))) == number)
        rows = [(r["id"], r["text"]) for r in part.collect()]
        docs = docs.withColumn("found", _search_column(rows, window, F.col("found"), F.col("text")))
        if number + 1 < passes:
            docs = store(docs, "decontamination-pass")
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text in every document: words hit and items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = find_benchmark_text(docs, benchmark).select("doc_id", "found.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
