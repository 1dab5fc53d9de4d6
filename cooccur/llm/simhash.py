"""Near duplicates by SimHash fingerprints, compared in bit-sliced blocks.

Texts whose 64-bit fingerprints differ in a few bits are linked.  Fingerprints
that close agree in all but a few of eight bytes, so each fingerprint is filed
under every choice of bytes that may agree.  Inside a bucket the fingerprints
stand as vertical bit planes: one word operation compares a bit of 64 pairs, and
carry-save counters add up the distances of all pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cooccur.llm.common import attach, read_table, store
from cooccur.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
# Shingles counted at a time, to bound the memory of very long texts.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 without words.

    A-Z are lower-cased, words end at ASCII white space, and a text of fewer
    words than a shingle is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*[part[i:] for i in range(shingle_words)]) if len(words) >= shingle_words else [part]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column."""

    @F.pandas_udf(LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def close_pairs(values: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the same bucket whose values differ in at most ``radius`` bits.

    ``values`` (uint64) are grouped by ``buckets``.  For each lag, every value is
    compared with the one that many places on: the bit planes are shifted against
    themselves, and the carries of saturating counters run over the planes until
    no pair within the radius is left."""
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(np.r_[starts, len(buckets)])
    size_of_row = np.repeat(sizes, sizes)
    rows = np.arange(len(values))
    left, right = [], []
    lag = 1
    while True:
        # Buckets too small for this lag drop out; the planes are cut anew as lags double.
        if lag & (lag - 1) == 0:
            rows = rows[size_of_row[rows] > lag]
            if not len(rows):
                break
            bits = np.unpackbits(values[rows].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            planes = np.ascontiguousarray(bits.T)
            planes = planes[(planes != planes[:, :1]).any(axis=1)]
            owner = buckets[rows]
        n = len(rows) - lag
        if n <= 0:
            break
        alive = _pack(owner[:-lag] == owner[lag:])
        if not alive.any():
            break
        # Counter bit planes: over[k] holds the pairs with more than k differing bits so far.
        over = [np.zeros_like(alive) for _ in range(radius + 1)]
        for plane in planes:
            carry = _pack(plane[:-lag] != plane[lag:])
            for level in over:
                carry, level[:] = level & carry, level | carry
            if not (alive & ~over[-1]).any():
                break
        close = np.flatnonzero(np.unpackbits((alive & ~over[-1]).view(np.uint8), count=n))
        left.append(rows[close])
        right.append(rows[close + lag])
        lag += 1
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _pack(flags: np.ndarray) -> np.ndarray:
    """Flags as whole 64-bit words."""
    packed = np.packbits(flags)
    return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index linked with each of ``n`` items."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all():
            return root


def _bucket_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links inside buckets from rows sorted by bucket; a bucket may span batches."""
    rest = None

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        values, (bucket, _) = rows["fp"].to_numpy(), pd.factorize(pd.MultiIndex.from_frame(rows[["bytes", "key"]]))
        left, right = close_pairs(values.view(np.uint64), bucket, radius)
        root = _forest(len(values), left, right)
        linked = np.flatnonzero(root != np.arange(len(values)))
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})

    for batch in batches:
        if not len(batch):
            continue
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows.iloc[-1]
        is_last = ((rows["key"] == last["key"]) & (rows["bytes"] == last["bytes"])).to_numpy()
        rest = rows[is_last]
        yield links(rows[~is_last])
    if rest is not None:
        yield links(rest)


def close_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (fp) within ``radius`` bits.

    Two such fingerprints agree in 8 - radius of their bytes at least.  A bucket
    fixes that many bytes, so with a radius of 2 it has 65,536 members at most.
    Of the pairs in a bucket only a spanning forest is returned."""
    byte = lambda i: F.lit(255 << 8 * i if i < 7 else -(1 << 56)).cast("bigint")
    choices = list(combinations(range(8), 8 - radius))
    filed = [
        F.struct(
            F.lit(n).cast("int").alias("bytes"),
            F.col("fp").bitwiseAND(reduce(Column.bitwiseOR, map(byte, choice))).alias("key"),
        )
        for n, choice in enumerate(choices)
    ]
    keyed = fingerprints.select("fp", F.inline(F.array(*filed)))
    sorted_rows = keyed.repartition("bytes", "key").sortWithinPartitions("bytes", "key", "fp")
    return sorted_rows.mapInPandas(lambda batches: _bucket_links(batches, radius), "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, keep: Sequence[str] = ()
) -> DataFrame:
    """``component_id`` of every row of ``docs`` (doc_id, text): the smallest doc_id
    that a chain of near-duplicate texts reaches.

    Returns doc_id, fp, component_id and the short columns named in ``keep``.  Null texts and texts without words have
    fingerprint 0 and are linked like any other.  Rows without a doc_id link
    their neighbours but name no component."""
    rows = store(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), fingerprint_column(F.col("text"), shingle_words).alias("fp"), *keep
        ),
        "fingerprints",
    )
    distinct = store(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "distinct-fp")
    links = store(close_fingerprints(distinct.select("fp"), radius), "fp-links")
    roots = connected_components(links)
    joined = distinct.join(roots, distinct["fp"] == roots["node"], "left")
    joined = store(joined.select("fp", "n", "first_id", F.coalesce("root", "fp").alias("root")), "fp-roots")
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = store(joined.join(smallest, "root").select("fp", "n", "component_id"), "fp-components")
    return attach(rows, named, ["fp"], "n", rows.count()).select("doc_id", "fp", "component_id", *keep)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
