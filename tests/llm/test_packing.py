"""Sequences of tokens: exact filling, round trips and odd rows."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cooccur.llm import packing


def held(plan):
    total = Counter()
    for lengths, times in plan:
        total.update({n: each * times for n, each in lengths.items()})
    return total


@pytest.mark.parametrize("longest, capacity, pieces", [(16, 16, 200), (5, 64, 3000), (64, 64, 3000), (1, 7, 50)])
def test_plan_holds_every_piece_in_almost_the_least_sequences(longest, capacity, pieces):
    draw = random.Random(longest)
    counts = Counter(draw.randint(1, longest) for _ in range(pieces))
    plan = packing.plan_sequences(counts, capacity)
    assert held(plan) == counts
    assert all(sum(lengths.elements()) <= capacity for lengths, _ in plan)
    least = -(-sum(counts.elements()) // capacity)
    assert sum(times for _, times in plan) <= 1.02 * least + 1
    assert len(plan) <= 4 * capacity


def test_gaps_are_filled_by_exact_combinations():
    for counts in ({6: 2, 4: 2}, {6: 1, 3: 1, 1: 1}, {5: 1, 2: 2, 1: 1}, {9: 3, 8: 3, 2: 3, 1: 3}):
        plan = packing.plan_sequences(counts, 10)
        assert all(sum(lengths.elements()) == 10 for lengths, _ in plan)


def test_a_length_is_not_used_more_often_than_there_are_pieces():
    sums = packing.LengthSums({3: 1, 5: 1})
    assert sums.filling(6) is None and sums.filling(9) is None and sums.filling(8) == (5, 3)
    assert packing.LengthSums({3: 3}).filling(9) == (3, 3, 3)
    assert packing.LengthSums({3: 2}).filling(9) is None


def test_many_pieces_take_no_longer_plan():
    assert len(packing.plan_sequences({n: 10**12 + n for n in range(1, 65)}, 64)) <= 256


@pytest.fixture(scope="module")
def tokenizer_path():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def test_packed_documents_read_back_whole(spark, tokenizer_path, monkeypatch):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["ab", "Cde", "é", "12", "\n", "  x"], k=draw.randint(1, 90))) for _ in range(40)]
    texts += [None, "", " ", "<|endoftext|>", texts[0]] + [texts[1]] * 30 + ["word " * 900]
    rows = [(n, t, "mine") for n, t in enumerate(texts)] + [(None, "no id", "mine"), (3, texts[3], "mine")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    pieces = packing.token_pieces(docs, tokenizer_path, 64)
    sized = pieces.withColumn("length", F.expr("octet_length(ids) div 4")).withColumn("offset", F.lit("mine"))
    packed = packing.pack(sized, 64)
    assert sorted(packed.columns) == ["doc_id", "ids", "length", "offset", "piece", "sequence_id", "start"]
    found = packed.collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    whole = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])) for i, t, _ in rows)
    parts = {}
    for r in sorted(found, key=lambda r: r["piece"]):
        if r["doc_id"] != 3:
            parts[r["doc_id"]] = parts.get(r["doc_id"], b"") + bytes(r["ids"])
    assert {i: tuple(np.frombuffer(ids, "<u4").tolist()) for i, ids in parts.items()} == {i: t for i, t in whole if i != 3}
    for sequence_id, ids in packing.join_sequences(packed).collect():
        inside = sorted((r for r in found if r["sequence_id"] == sequence_id), key=lambda r: r["offset"])
        assert bytes(ids) == b"".join(bytes(r["ids"]) for r in inside) and len(ids) <= 4 * 64
        assert [r["offset"] for r in inside] == [sum(r["length"] for r in inside[:k]) for k in range(len(inside))]
    assert packing.pack(sized.limit(0), 64).count() == 0
    with pytest.raises(ValueError):
        packing.pack(sized, 63)


@pytest.mark.parametrize("at_once, kept", [(1, 500), (7, 0), (1 << 20, 500)])
def test_words_encoded_apart_give_the_ids_of_the_whole_text(tokenizer_path, monkeypatch, at_once, kept):
    monkeypatch.setattr(packing, "CHARACTERS_AT_ONCE", at_once)
    monkeypatch.setattr(packing, "WORDS_KEPT", kept)
    encoder = packing.Encoder(open(tokenizer_path, encoding="utf-8").read())
    tokenizer = Tokenizer.from_file(tokenizer_path)
    draw = random.Random(1)
    pieces = [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "\x85", "don't", "'s", "word", "Été", "42", "…", "?!", "🙂", "e\u0301", "_", "\u200b"]
    for _ in range(400):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 12)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.document(text).tolist() == [*expected, 0], repr(text)


@pytest.mark.parametrize("together, kept, at_once", [(1 << 24, 500, 1 << 13), (1, 500, 1), (60, 5, 8), (200, 0, 1 << 13)])
def test_texts_encoded_together_give_the_ids_of_each(tokenizer_path, monkeypatch, together, kept, at_once):
    monkeypatch.setattr(packing, "CHARACTERS_TOGETHER", together)
    monkeypatch.setattr(packing, "WORDS_KEPT", kept)
    monkeypatch.setattr(packing, "BYTES_AT_ONCE", at_once)
    encoder = packing.Encoder(open(tokenizer_path, encoding="utf-8").read())
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    draw = random.Random(2)
    pieces = [" ", " ", "  ", "\n", "\r", "\x1c", "\u2003", "don't", "word", "Été,", "42", "漢字", "🙂", "<|endoftext|>"]
    for n in range(60):
        # Every other group of texts has single spaces only.
        gap, choice = (" ", pieces[7:]) if n % 2 else ("", pieces)
        texts = [None, "", *(gap.join(draw.choices(choice, k=draw.randint(0, 12))) for _ in range(draw.randint(0, 9)))]
        expected = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for text in texts]
        assert [ids.tolist() for ids in encoder.documents(texts)] == expected
    assert list(encoder.documents([])) == []


def test_the_tokenizer_gets_each_different_word_once(tokenizer_path, monkeypatch):
    monkeypatch.setattr(packing, "CHARACTERS_TOGETHER", 1000)
    encoder = packing.Encoder(open(tokenizer_path, encoding="utf-8").read())
    tokens, given = encoder._tokens, Counter()
    monkeypatch.setattr(encoder, "_tokens", lambda text: given.update(text.split()) or tokens(text))
    words = [f"w{n}" for n in range(300)]
    for _ in range(3):
        assert len(list(encoder.documents("First " + " ".join(words[n : n + 50]) for n in range(0, 250, 10)))) == 25
    assert {given[word] for word in words[:290]} == {1}
