"""Each query over the tables of a data folder: columns, folds, thresholds, and results in plain Python."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

import corpus_pipeline
from cooccur.llm import decontamination, exact, html_text, language, mixing, quality, sharding, simhash, toxicity, url_filter


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.mark.parametrize(
    "query, folds, fold, threshold",
    [(toxicity.document_toxicity, 5, 0, 0.5), (quality.document_quality, 4, 2, 0.7), (language.document_languages, 4, 2, None)],
)
def test_models_score_every_document_and_hold_out_a_fold(spark, folder, docs, query, folds, fold, threshold):
    found = query(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(docs)
    for r in found:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == fold)
        assert 0 <= r["score"] <= 1
        assert threshold is None or r["predicted"] == (r["score"] >= threshold)
    if threshold is None:
        held = [r for r in found if r["held_out"] and docs[r["doc_id"]]["lang"]]
        assert sum(r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in held) >= 0.95 * len(held)


def test_exact_copies(spark, folder, docs):
    groups = defaultdict(list)
    for doc_id, r in docs.items():
        groups[r["text"] or ""].append(doc_id)
    expected = {
        (i, max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    found = exact.exact_duplicates(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert set(map(tuple, found.collect())) == expected


def test_near_copies(spark, folder, docs):
    prints = {i: simhash.fingerprint(r["text"], 3) % 2**64 for i, r in docs.items()}
    first = {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for i in docs:
            least = min(first[j] for j in docs if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= least < first[i]
            first[i] = min(first[i], least)
    found = simhash.near_duplicate_documents(spark, folder).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in found} == {(i, f"{prints[i]:016x}", first[i]) for i in docs}


def test_benchmark_windows(spark, folder, docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    words_of = lambda text: word.findall((text or "").translate(lower))
    items = {r["item_id"]: words_of(r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    windows = defaultdict(set)
    for item_id, words in items.items():
        for start in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[start : start + 10])].add(str(item_id))
    lengths, expected = {len(w) for w in windows}, set()
    for doc_id, r in docs.items():
        words, hit, owners = words_of(r["text"]), set(), set()
        for n in lengths:
            for start in range(len(words) - n + 1):
                if found := windows.get(tuple(words[start : start + n])):
                    owners |= found
                    hit.update(range(start, start + n))
        digest = sha256(",".join(sorted(owners)).encode()).hexdigest()
        expected.add((doc_id, len(words), len(hit), len(owners), digest, bool(hit)))
    found = decontamination.contaminated_documents(spark, folder)
    assert set(map(tuple, found.collect())) == expected and any(row[5] for row in expected)


def test_shards_and_mix(spark, folder, docs):
    shards = defaultdict(list)
    for r in sharding.balanced_shards(spark, folder).collect():
        text = (docs[r["doc_id"]]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 1, zlib.crc32(text), "rows")
        shards[r["shard"]].append(r["slot"])
    assert sorted(shards) == list(range(16)) and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    found = mixing.mixed_sources(spark, folder).collect()
    taken, sizes = Counter(), Counter()
    for r in found:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", docs[r["doc_id"]]["text"] or ""))
        assert r["size"] == size and r["taken"] <= 3 * size
        taken[docs[r["doc_id"]]["source"]] += r["taken"]
        sizes[docs[r["doc_id"]]["source"]] += size
    for r in found:
        source = docs[r["doc_id"]]["source"]
        assert r["source_size"] == sizes[source] and taken[source] == pytest.approx(r["target"], abs=1)
    assert sum({docs[r["doc_id"]]["source"]: r["target"] for r in found}.values()) == pytest.approx(sum(sizes.values()))


def test_pages(spark, folder):
    pages = {r["page_id"]: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in html_text.page_texts(spark, folder).collect():
        assert r["url"] == pages[r["page_id"]]["url"] and r["n_chars"] == len(r["text"])
        assert r["text"] == html_text.main_text(pages[r["page_id"]]["html"])
    for r in url_filter.judged_pages(spark, folder).collect():
        host, _, path = re.sub("[?#].*", "", (pages[r["page_id"]]["url"] or "").partition("://")[2], flags=re.S).partition("/")
        path = f"/{path}" if path or "/" in (pages[r["page_id"]]["url"] or "").partition("://")[2] else ""
        fits = [
            (len(h + p), h + p, verdict)
            for h, p, verdict in url_filter.RULES
            if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (r["host"], r["path"], r["rule"]) == (host.lower(), path, max(fits)[1] if fits else None)
        assert r["verdict"] == max(fits)[2] if fits else r["verdict"] in ("allow", "block")


def test_pipeline_keeps_whole_texts_of_its_documents(spark, folder, docs):
    found = corpus_pipeline.run(spark, folder).collect()
    assert 0.5 * len(docs) < len({r["doc_id"] for r in found}) <= len(docs)
    assert all(r["text"] == docs[r["doc_id"]]["text"] for r in found)
    assert {r["shard"] for r in found} <= set(range(16))
