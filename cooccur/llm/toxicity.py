"""Toxicity by a bidirectional gated recurrent network with attention pooling.

A word enters the network as the sum of a word vector and the mean vector of its
character trigrams, so that words outside the vocabulary count too.  Both are learned
with the network, from a random start in which one number tells how much the word or
trigram leans to toxic texts.  Texts of any length are read in
overlapping windows; a text is as toxic as its worst window.  The network is
trained in numpy on all windows of a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cooccur.llm.common import in_fold, read_table
from cooccur.llm.labels import labelled_sample

WINDOW = 64
STRIDE = 32
# Labelled documents of each class that the network is trained on, at most.
ROWS_PER_CLASS = 1500
# Words of fewer sample documents enter by their letters alone.
LEAST_DOCUMENTS = 3
# Standard deviations by which a word's toxic share may be off by chance.
CHANCE = 3.0
TRIGRAM_SLOTS = 1 << 13
VECTOR = 8
HIDDEN = 8
STEPS = 300
# Share that word and trigram vectors lose in a step.
FADING = 0.003
BATCH = 192
# Windows read side by side when scoring; their states fit a core's cache.
SIDE_BY_SIDE = 512
# Words read by the network at a time; bounds the memory of a worker.
WORDS_AT_ONCE = 1 << 17

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sum_by(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of ``rows`` per index."""
    order = np.argsort(index, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(index[order]) != 0])
    total = np.zeros((size, rows.shape[1]), dtype=rows.dtype)
    total[index[order][starts]] = np.add.reduceat(rows[order], starts, axis=0)
    return total


class Words:
    """Distinct words as numbers in a vocabulary (0: unknown) and as hashed trigrams."""

    def __init__(self, words: list[str], vocabulary: dict[str, int]):
        self.numbers = np.array([vocabulary.get(w, 0) for w in words], dtype=np.int64)
        codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        mixed = codes[:-2] * np.uint32(2654435761) + codes[1:-1] * np.uint32(2246822519) + codes[2:] * np.uint32(3266489917)
        self.starts = np.r_[0, np.cumsum(self.lengths)[:-1]]
        # A word of n letters has n trigrams; the two between neighbouring words are passed over.
        inside = np.repeat(2 * np.arange(len(words)), self.lengths) + np.arange(self.lengths.sum())
        self.trigrams = ((mixed ^ (mixed >> np.uint32(15))) % np.uint32(TRIGRAM_SLOTS)).astype(np.int64)[inside]

    def only(self, chosen: np.ndarray) -> Words:
        """Some of the words."""
        part = object.__new__(Words)
        part.numbers, part.lengths = self.numbers[chosen], self.lengths[chosen]
        part.starts = np.r_[0, np.cumsum(part.lengths)[:-1]]
        part.trigrams = self.trigrams[np.repeat(self.starts[chosen] - part.starts, part.lengths) + np.arange(part.lengths.sum())]
        return part


def leaning(toxic: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
    """How far the toxic ones of ``n`` documents exceed the expected ``share``, in
    standard deviations beyond chance; 0 where they don't."""
    excess = (toxic - n * share) / np.sqrt(n * share * (1 - share) + 1)
    return np.where(n >= LEAST_DOCUMENTS, np.maximum(0, excess - CHANCE), 0).astype(np.float32)


def leanings(words: Words, distinct: list[str], texts: list[np.ndarray], labels: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
    """Vocabulary of a sample with the leaning of its words (0: unknown), and that of all trigrams."""
    by_word, by_trigram = np.zeros((2, len(distinct))), np.zeros((2, TRIGRAM_SLOTS))
    for text, label in zip(texts, labels):
        present = np.unique(text)
        by_word[label, present] += 1
        by_trigram[label, np.unique(words.only(present).trigrams)] += 1
    share = labels.mean()
    lean = leaning(by_word[1], by_word.sum(axis=0), share)
    chosen = np.flatnonzero(by_word.sum(axis=0) >= LEAST_DOCUMENTS)
    vocabulary = {distinct[k]: n for n, k in enumerate(chosen, 1)}
    return vocabulary, np.r_[np.float32(0), lean[chosen]], leaning(by_trigram[1], by_trigram.sum(axis=0), share)


class Network:
    """The network's weights, its scores and its gradients."""

    def __init__(self, vocabulary: dict[str, int], words: np.ndarray, trigrams: np.ndarray, seed: int = 1):
        self.vocabulary = vocabulary
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
        self.w = {
            "words": normal(len(words), VECTOR, scale=0.05),
            "trigrams": normal(TRIGRAM_SLOTS, VECTOR, scale=0.05),
            "attend": normal(2 * HIDDEN, HIDDEN, scale=0.2),
            "attention": normal(HIDDEN, scale=0.2),
            "out": normal(2 * HIDDEN, scale=0.2),
            "bias": np.zeros(1, dtype=np.float32),
        }
        self.w["words"][:, 0], self.w["trigrams"][:, 1] = words, trigrams
        for side in ("forward", "backward"):
            self.w[f"{side}_in"] = normal(VECTOR, 3 * HIDDEN, scale=0.3)
            self.w[f"{side}_bias"] = np.zeros(3 * HIDDEN, dtype=np.float32)
            self.w[f"{side}_state"] = normal(HIDDEN, 3 * HIDDEN, scale=0.2)

    def vectors(self, words: Words, keep: np.ndarray | None = None) -> np.ndarray:
        """Input vectors; ``keep`` drops word vectors in training, so that letters count too."""
        by_word = self.w["words"][words.numbers]
        if keep is not None:
            by_word = by_word * keep
        by_letters = np.add.reduceat(self.w["trigrams"][words.trigrams], words.starts, axis=0)
        return by_word + by_letters / words.lengths[:, None].astype(np.float32)

    def _run(self, side: str, inputs: np.ndarray, ids: np.ndarray, here: np.ndarray, trace: list | None) -> np.ndarray:
        """States (time, window, hidden) of one direction; padding leaves the state as it is."""
        times = range(len(ids)) if side == "forward" else reversed(range(len(ids)))
        state = np.zeros((ids.shape[1], HIDDEN), dtype=np.float32)
        states = np.empty((len(ids), *state.shape), dtype=np.float32)
        for t in times:
            x, g = inputs[ids[t]], state @ self.w[f"{side}_state"]
            gates = _sigmoid(x[:, : 2 * HIDDEN] + g[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * g[:, 2 * HIDDEN :])
            if trace is not None:
                trace.append((t, state, g[:, 2 * HIDDEN :], update, reset, new))
            state = state + here[t] * (1 - update) * (new - state)
            states[t] = state
        return states

    def logits(self, vectors: np.ndarray, ids: np.ndarray, here: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """A logit per window.  ``ids`` (time, window) points into ``vectors``; ``here`` is 0 for padding."""
        w, both = self.w, []
        for side in ("forward", "backward"):
            steps = None if trace is None else trace.setdefault(side, [])
            both.append(self._run(side, vectors @ w[f"{side}_in"] + w[f"{side}_bias"], ids, here, steps))
        states = np.concatenate(both, axis=2)
        hidden = np.tanh(states @ w["attend"])
        weight = np.where(here[:, :, 0] > 0, hidden @ w["attention"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if trace is not None:
            trace |= {"states": states, "hidden": hidden, "weight": weight, "pooled": pooled}
        return pooled @ w["out"] + w["bias"]

    def gradients(self, words: Words, keep: np.ndarray, vectors: np.ndarray, ids: np.ndarray, here: np.ndarray, trace: dict, error: np.ndarray) -> dict:
        """Gradients of all weights for the ``error`` of each window's logit."""
        w, states, hidden, weight = self.w, trace["states"], trace["hidden"], trace["weight"]
        grad = {"out": trace["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["out"]
        d_states = weight[:, :, None] * d_pooled
        d_weight = np.einsum("tbh,bh->tb", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        grad["attention"] = np.einsum("tbk,tb->k", hidden, d_score)
        d_hidden = d_score[:, :, None] * w["attention"] * (1 - hidden**2)
        grad["attend"] = np.einsum("tbh,tbk->hk", states, d_hidden, optimize=True)
        d_states = d_states + d_hidden @ w["attend"].T
        d_vectors = np.zeros_like(vectors)
        for side, part in (("forward", slice(HIDDEN)), ("backward", slice(HIDDEN, None))):
            d_state, d_input = np.zeros_like(states[0][:, part]), np.empty((*ids.shape, 3 * HIDDEN), dtype=np.float32)
            recurrent = np.zeros_like(w[f"{side}_state"])
            for t, before, g, update, reset, new in reversed(trace[side]):
                d_state = d_state + d_states[t][:, part]
                d_here = d_state * here[t]
                d_new = d_here * (1 - update) * (1 - new**2)
                d_update = d_here * (before - new) * update * (1 - update)
                d_reset = d_new * g * reset * (1 - reset)
                d_gates = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                d_input[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
                recurrent += before.T @ d_gates
                d_state = d_state - d_here * (1 - update) + d_gates @ w[f"{side}_state"].T
            by_word = _sum_by(ids.ravel(), d_input.reshape(-1, 3 * HIDDEN), len(vectors))
            grad[f"{side}_state"], grad[f"{side}_bias"] = recurrent, by_word.sum(axis=0)
            grad[f"{side}_in"] = vectors.T @ by_word
            d_vectors += by_word @ w[f"{side}_in"].T
        grad["words"] = _sum_by(words.numbers, d_vectors * keep, len(w["words"]))
        spread = np.repeat(d_vectors / words.lengths[:, None].astype(np.float32), words.lengths, axis=0)
        grad["trigrams"] = _sum_by(words.trigrams, spread, TRIGRAM_SLOTS)
        return grad


def windows_of(n_words: int) -> list[int]:
    """Starts of the overlapping windows that cover a text."""
    return list(range(0, max(1, n_words - WINDOW + STRIDE), STRIDE))


def _windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of numbered texts: text number, word ids, and presence (0: padding)."""
    starts = [(n, start) for n, text in enumerate(texts) for start in windows_of(len(text))]
    ids = np.zeros((len(starts), WINDOW), dtype=np.int32)
    here = np.zeros((len(starts), WINDOW, 1), dtype=np.float32)
    for row, (n, start) in enumerate(starts):
        part = texts[n][start : start + WINDOW]
        ids[row, : len(part)], here[row, : len(part)] = part, 1
    return np.array([n for n, _ in starts]), ids, here


def _number(texts: list[list[str]]) -> tuple[list[str], list[np.ndarray]]:
    """Distinct words, and the texts as positions among them."""
    known: dict[str, int] = {}
    numbered = [np.array([known.setdefault(w, len(known)) for w in text], dtype=np.int64) for text in texts]
    return list(known), numbered


def _logits(network: Network, words: Words, ids: np.ndarray, here: np.ndarray) -> np.ndarray:
    vectors, found = network.vectors(words), []
    for first in range(0, len(ids), SIDE_BY_SIDE):
        some = slice(first, first + SIDE_BY_SIDE)
        found.append(network.logits(vectors, ids[some].T, here[some].swapaxes(0, 1)))
    return np.concatenate(found)


def score_words(network: Network, texts: Iterable[list[str]], count: int) -> np.ndarray:
    """Toxicity of ``count`` tokenised texts, each the maximum over all its windows."""
    worst = np.full(count, -np.inf)
    waiting: list[tuple[int, list[str]]] = []

    def read() -> None:
        words, numbered = _number([part for _, part in waiting])
        owner, ids, here = _windows(numbered)
        logits = _logits(network, Words(words, network.vocabulary), ids, here)
        np.maximum.at(worst, np.array([n for n, _ in waiting])[owner], logits)
        waiting.clear()

    size = 0
    for n, text in enumerate(texts):
        # Pieces of very long texts overlap like windows do.
        for start in range(0, len(text), WORDS_AT_ONCE):
            part = text[start : start + WORDS_AT_ONCE + WINDOW - STRIDE]
            waiting.append((n, part))
            size += len(part)
            if size >= WORDS_AT_ONCE:
                read()
                size = 0
    if waiting:
        read()
    return np.where(np.isfinite(worst), _sigmoid(worst), 0.0)


def _is_copy(words: list[str], seen: list[set[int]]) -> bool:
    """True if the text shares most of its minimum hashes of word runs with an earlier one."""
    runs = [zlib.crc32(" ".join(words[i : i + 4]).encode("utf-8", "surrogatepass")) for i in range(max(1, len(words) - 3))]
    hashes = np.array(runs, dtype=np.uint32)
    least = [int((hashes * np.uint32(odd) ^ (hashes >> np.uint32(7))).min()) for odd in (2654435761, 2246822519, 3266489917)]
    known = sum(value in old for value, old in zip(least, seen))
    for value, old in zip(least, seen):
        old.add(value)
    return known >= 2


def _tokenise(texts: list[str], labels: list[int]) -> tuple[list[list[str]], np.ndarray]:
    """Words and labels of the texts that have words and aren't near copies, which would
    pass a chance of one text off as a habit of many."""
    tokens, known = [], []
    seen: list[set[int]] = [set(), set(), set()]
    for text, label in zip(texts, labels):
        # Equal words share their memory.
        words = [sys.intern(word) for word in words_of(text)]
        if words and not _is_copy(words, seen):
            tokens.append(words)
            known.append(label)
    return tokens, np.array(known, dtype=np.int64)


def train(texts: list[str], labels: list[int], steps: int = STEPS, seed: int = 1) -> Network | None:
    """A network fitted to labelled texts, or None unless both classes have words.

    A toxic text need not be toxic throughout: of its windows, those count as toxic
    that hold leaning words, later those that the network finds so, and always the
    worst.  One text in four is kept back to set the threshold."""
    tokens, label = _tokenise(texts, labels)
    if len(np.unique(label)) < 2:
        return None
    kept_back = np.zeros(len(label), dtype=bool)
    for k in (0, 1):
        kept_back[np.flatnonzero(label == k)[3::4]] = True
    fitted = [t for t, k in zip(tokens, kept_back) if not k]
    distinct, numbered = _number(fitted)
    vocabulary, *lean = leanings(Words(distinct, {}), distinct, numbered, label[~kept_back])
    network, draw = Network(vocabulary, *lean, seed), np.random.default_rng(seed)
    words = Words(distinct, vocabulary)
    owner, ids, here = _windows(numbered)
    truth = label[~kept_back][owner]
    clean = np.flatnonzero(truth == 0)
    found = np.minimum(1, (lean[0][words.numbers][ids] * here[:, :, 0]).sum(axis=1))
    mean = {k: np.zeros_like(v) for k, v in network.w.items()}
    square = {k: np.zeros_like(v) for k, v in network.w.items()}
    for step in range(steps):
        if step % (steps // 5) == 0:
            if step:
                found = _sigmoid(_logits(network, words, ids, here))
            worst = pd.Series(found).groupby(owner).transform("max").to_numpy() == found
            toxic = np.flatnonzero((truth == 1) & ((worst & (found > 0)) | (found > 0.5)))
            toxic = toxic if len(toxic) else np.flatnonzero(truth == 1)
            # Clean windows that look toxic are shown more often.
            clean_odds = (found[clean] + 0.02) / (found[clean] + 0.02).sum()
        chosen = np.r_[draw.choice(toxic, BATCH // 2), draw.choice(clean, BATCH // 2, p=clean_odds)]
        used, positions = np.unique(ids[chosen].T, return_inverse=True)
        positions, present, some = positions.reshape(WINDOW, -1), here[chosen].swapaxes(0, 1), words.only(used)
        keep = (draw.random((len(used), 1)) < 0.5).astype(np.float32)
        vectors, trace = network.vectors(some, keep), {}
        logits = network.logits(vectors, positions, present, trace)
        error = ((_sigmoid(logits) - truth[chosen]) / BATCH).astype(np.float32)
        grad = network.gradients(some, keep, vectors, positions, present, trace, error)
        for name, g in grad.items():
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            scale = np.sqrt(square[name] / (1 - 0.99 ** (step + 1))) + 1e-6
            if name in ("words", "trigrams"):
                # Vectors that no text needs fade, lest the tables learn the sample by heart.
                network.w[name] *= 1 - FADING
            rate = 0.01 * (1 - 0.9 * step / steps)
            network.w[name] -= rate * mean[name] / (1 - 0.9 ** (step + 1)) / scale
    scores = score_words(network, [t for t, k in zip(tokens, kept_back) if k], int(kept_back.sum()))
    _set_threshold(network, scores, label[kept_back])
    return network


def _set_threshold(network: Network, scores: np.ndarray, labels: np.ndarray) -> None:
    """Shift the logits so that 0 parts the scored texts best; a clean text that is called
    toxic weighs as its class does in most corpora, three times a missed one."""
    scores = np.clip(scores, 1e-6, 1 - 1e-6)
    logits = np.log(scores / (1 - scores))
    if len(np.unique(labels)) < 2:
        return
    order = np.sort(logits)
    cuts = np.r_[(order[1:] + order[:-1]) / 2, 0]
    loss = [3 * (logits[labels == 0] >= c).mean() + (logits[labels == 1] < c).mean() for c in cuts]
    best = cuts[np.isclose(loss, min(loss))]
    network.w["bias"] -= np.float32(np.median(best))


def toxicity_column(text: Column, network: Network | None) -> Column:
    """Toxicity of a text from 0 to 1; 0 for texts without words or without a network."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if network is None:
                yield pd.Series(np.zeros(len(texts)))
                continue
            yield pd.Series(score_words(network, map(words_of, texts), len(texts)))

    return score(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> Network | None:
    """A network trained on a sample of the ``usable`` rows of ``labels`` (doc_id, toxic).

    The sample, at most ``ROWS_PER_CLASS`` documents of each class, is read whole."""
    sample = labelled_sample(docs, labels, "toxic", usable, ROWS_PER_CLASS).select("doc_id", "label", "text")
    found = sample.toPandas().sort_values("doc_id")
    return train(list(found["text"]), list(found["label"]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out of learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    network = learn_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_column(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
