"""Packing documents into training sequences of a fixed number of tokens.

How many pieces there are of each length decides the plan, and there are no more
lengths than tokens in a sequence.  The longest piece left opens a sequence.  Its
gap is looked up among the sums that one, two or three pieces reach: a combination
that fills it exactly is used as often as its pieces last.  Where none does, the
piece that leaves the smallest gap goes in, and the new gap is looked up.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cooccur.llm.common import read_table, store_numbered

SEQUENCE_TOKENS = 2048
# Id that ends every document.
END_OF_DOCUMENT = 0
# Characters of a text encoded at a time, of texts whose words are looked up together, and words (and
# their bytes) whose ids are kept between these groups; all bound a worker's memory.
CHARACTERS_AT_ONCE = 1 << 17
CHARACTERS_TOGETHER = 1 << 22
WORDS_KEPT = 2_000_000
BYTES_KEPT = 1 << 26
# Bytes of new words that the tokenizer gets as one text.
BYTES_AT_ONCE = 1 << 13

# No token holds a space before a word together with what comes before it, so a text may be encoded
# in parts that start there.  The same holds for a line's end after a word.
_NEXT_WORD = re.compile(r" (?=\S)")
_NEXT_PART = re.compile(r" (?=\S)|(?<=\S)\n")
# Any other space, as Arrow's functions find it; control characters count as white space here.
_OTHER_SPACE = r" (?:[\x00-\x20\x7f-\x{a0}\pZ]|\z)"


class LengthSums:
    """Available lengths, and the sums that one, two or three of them reach, as bits of integers."""

    def __init__(self, counts: dict[int, int]):
        self.counts = Counter({n: c for n, c in counts.items() if c})
        self._index()

    def _index(self) -> None:
        self.lengths = sorted(self.counts, reverse=True)
        self.single = sum(1 << n for n in self.lengths)
        self.pairs = self.triples = 0
        for n in self.lengths:
            self.pairs |= (self.single if self.counts[n] > 1 else self.single & ~(1 << n)) << n
        for n in self.lengths:
            self.triples |= self.pairs << n

    def take(self, lengths: Counter[int], times: int = 1) -> None:
        scarce = False
        for n, each in lengths.items():
            self.counts[n] -= each * times
            scarce |= self.counts[n] < 2
            if not self.counts[n]:
                del self.counts[n]
        if scarce:
            self._index()

    def _pair(self, total: int, without: int = 0) -> tuple[int, ...] | None:
        """Two lengths with this sum, the longest first, while one piece of length ``without`` is in use."""
        for n in self.lengths:
            rest = total - n
            if rest > n:
                break
            if rest > 0 and self.single >> rest & 1:
                used = Counter((n, rest, without))
                if all(self.counts[k] >= times for k, times in used.items() if k):
                    return n, rest
        return None

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One to three available lengths that add up to ``gap``."""
        if self.single >> gap & 1:
            return (gap,)
        if self.pairs >> gap & 1:
            return self._pair(gap)
        if self.triples >> gap & 1:
            for n in self.lengths:
                if n < gap and self.pairs >> (gap - n) & 1 and (pair := self._pair(gap - n, without=n)):
                    return n, *pair
        return None

    def best_fit(self, gap: int) -> int | None:
        """The longest available length within ``gap``."""
        below = self.single & ((2 << gap) - 1)
        return below.bit_length() - 1 if below else None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter[int], int]]:
    """Sequences that hold all pieces, as (pieces of each length, number of such sequences).

    Each kind of sequence is used until one of its lengths runs short, so their
    number depends on ``capacity`` and not on that of the pieces."""
    left, plan = LengthSums(counts), []
    while left.counts:
        held, gap = Counter(), capacity
        while gap:
            # An empty sequence takes the longest piece there is.
            chosen = left.filling(gap) if held else None
            if not chosen:
                longest = left.best_fit(gap)
                if longest is None:
                    break
                chosen = (longest,)
            held.update(chosen)
            gap -= sum(chosen)
            left.take(Counter(chosen))
        more = min(left.counts[n] // times for n, times in held.items())
        left.take(held, more)
        plan.append((held, 1 + more))
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (length and any other columns) with ``sequence_id``, counted from 0,
    and ``offset``, the place in it.

    Sequences have no gaps but at their ends.  Lengths must lie between 1 and
    ``capacity``.  Repeated rows are separate pieces; an empty table stays empty.
    Existing columns of the two names are replaced."""
    rows = pieces.drop("sequence_id", "offset")
    rows = store_numbered(rows.withColumn("length", F.col("length").cast("bigint")), ["length"], [], "_rank", "pieces")
    outside = rows.where(~F.col("length").between(1, capacity) | F.col("length").isNull()).limit(1).count()
    if outside:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    places, used, sequence = [], Counter(), 0
    for held, times in plan_sequences(counts, capacity):
        offset = 0
        for n, each in held.items():
            places.append((n, used[n], used[n] + each * times, each, sequence, offset))
            used[n] += each * times
            offset += n * each
        sequence += times
    schema = "_length bigint, _first bigint, _end bigint, _each bigint, _sequence bigint, _offset bigint"
    # A few rows per length, whatever the number of pieces.
    plan = F.broadcast(pieces.sparkSession.createDataFrame(places, schema))
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    nth = F.col("_rank") - F.col("_first")
    placed = rows.join(plan, here).withColumns(
        {
            "sequence_id": F.col("_sequence") + F.expr("(_rank - _first) div _each"),
            "offset": F.col("_offset") + nth % F.col("_each") * F.col("length"),
        }
    )
    return placed.drop("_rank", *plan.columns)


def _text_parts(text: str) -> Iterator[tuple[str, bool]]:
    """One or more parts of a text that can be encoded apart, and whether each is the last."""
    start = 0
    while cut := _NEXT_PART.search(text, start + CHARACTERS_AT_ONCE):
        yield text[start : cut.start()], False
        start = cut.start()
    yield text[start:], True


def _together(texts: Iterable[str | None]) -> Iterator[list[tuple[str, bool]]]:
    """Parts of the texts in groups of about ``CHARACTERS_TOGETHER``."""
    group, size = [], 0
    for text in texts:
        for part in _text_parts(text or ""):
            group.append(part)
            size += len(part[0])
            if size >= CHARACTERS_TOGETHER:
                yield group
                group, size = [], 0
    if group:
        yield group


def _lists(ids: list[np.ndarray], ends: np.ndarray) -> pa.ListArray:
    """Ids in lists that end at the given places."""
    return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), np.concatenate([np.empty(0, np.uint32), *ids]))


class Encoder:
    """A byte-level tokenizer that gets each different word once and remembers its ids, as most were seen before."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # The name of a special token is ordinary text.
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        # Such tokenizers show every byte of a token as one character.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Words that follow a space, and the ids of each together with the space.
        self.words, self.ids = pa.array([], pa.string()), _lists([], np.empty(0))

    def _tokens(self, text: str) -> np.ndarray:
        # The fast way leaves out the places of tokens in the text.
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)

    def _new_words(self, words: pa.StringArray) -> pa.ListArray:
        word_ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        bounds = np.flatnonzero(np.diff(word_ends // BYTES_AT_ONCE, prepend=-1, append=-1)).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(bounds, words), " ") if len(words) else pa.array([], pa.string())
        ids = [self._tokens(f" {text}") for text in joined.to_pylist()]
        # A word's tokens are those that end within its bytes.
        bytes_read = np.cumsum(np.concatenate([np.empty(0, np.int64), *(self.sizes[found] for found in ids)]))
        return _lists(ids, np.searchsorted(bytes_read, word_ends, side="right"))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        column = pa.array(texts, pa.string())
        if pc.any(pc.match_substring_regex(column, _OTHER_SPACE)).as_py():
            split = pa.array(map(_NEXT_WORD.split, texts), pa.list_(pa.string()))
        else:
            split = pc.split_pattern(column, " ")
        words, bounds = split.values, split.offsets.to_numpy()
        # The first word of a text has no space before it.
        first = np.zeros(len(words), bool)
        first[bounds[:-1]] = True
        heads = [self._tokens(word) for word in words.filter(pa.array(first)).to_pylist()]
        coded = pc.if_else(pa.array(first), pa.scalar(None, pa.string()), words).dictionary_encode()

        places = pc.index_in(coded.dictionary, self.words).fill_null(-1).to_numpy(zero_copy_only=False).copy()
        new = places < 0
        places[new] = len(self.words) + np.arange(new.sum())
        fresh = coded.dictionary.filter(pa.array(new))
        self.words = pa.concat_arrays([self.words, fresh])
        self.ids = pa.concat_arrays([self.ids, self._new_words(fresh)])

        wanted = np.empty(len(words), np.int64)
        wanted[~first] = places[coded.indices.drop_null().to_numpy()]
        wanted[first] = len(self.words) + np.arange(len(texts))
        found = pa.concat_arrays([self.ids, _lists(heads, np.cumsum([len(head) for head in heads]))]).take(pa.array(wanted))
        if len(self.words) > WORDS_KEPT or self.words.nbytes > BYTES_KEPT:
            # The words of these texts are the likeliest to come again.
            self.words, self.ids = coded.dictionary, self.ids.take(pa.array(places))
        ids, ends = found.values.to_numpy(), found.offsets.to_numpy()[bounds]
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def documents(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text without special tokens, then the id that ends a document.

        A text that quotes the name of a special token doesn't get the token."""
        parts, end = [], np.array([END_OF_DOCUMENT], np.uint32)
        for group in _together(texts):
            for (_, last), ids in zip(group, self._encode([text for text, _ in group])):
                parts.append(ids)
                if last:
                    yield np.concatenate([*parts, end]).astype("<u4", copy=False)
                    parts = []

    def document(self, text: str | None) -> np.ndarray:
        """Ids of one text, as ``documents`` gives them."""
        (ids,) = self.documents([text])
        return ids


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One per worker, whatever its number of tasks."""
    return Encoder(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Tokens of ``docs`` (doc_id, text), cut where a document is longer than a sequence.

    Returns doc_id, piece (from 0), start (tokens of the document before it) and ids
    (binary, 32 bits each, little-endian).  The first piece takes what full ones leave.
    A null text counts as empty: a piece of the closing id.  The tokenizer's file is
    read here and sent to the tasks."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("array<struct<piece:int,start:bigint,ids:binary>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = []
            for ids in _encoder(definition).documents(texts):
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                starts = [max(0, end - capacity) for end in ends]
                rows.append([{"piece": n, "start": a, "ids": ids[a:b].tobytes()} for n, (a, b) in enumerate(zip(starts, ends))])
            yield pd.Series(rows)

    return docs.select("doc_id", F.inline(cut("text")))


def join_sequences(packed: DataFrame) -> DataFrame:
    """Whole sequences (sequence_id, ids) of packed pieces that carry their ids."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(inside, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = token_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", SEQUENCE_TOKENS)
    length = F.expr("octet_length(ids) div 4").alias("length")
    return pack(pieces.select("doc_id", "piece", "start", length, F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)
