"""Deduplication, decontamination, mixing and sharding against brute-force versions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cooccur.llm import components, decontamination, exact, mixing, sharding, simhash
from cooccur.llm.common import store
from cooccur.plans import storage

SCHEMA = "doc_id bigint, text string, source string, size string, shard string"


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents with copies, near copies, nulls, empty texts and repeated rows."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    texts = [" ".join(word() for _ in range(draw.randint(5, 60))) for _ in range(60)]
    texts += [texts[0]] * 60 + [t + "." for t in texts[:10]] + [None, None, "", " \n"]
    rows = [(n, t, draw.choice(["a", "b", "c", None]), "mine", "mine") for n, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[5], "a", "mine", "mine")]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates_keep_the_largest_id(spark, documents):
    index = exact.DigestIndex(spark, storage.new_run_dir(spark, "test-index"), 4)
    rows, ids = documents.collect(), defaultdict(list)
    for r in rows:
        ids[r["text"] or ""].append(r["doc_id"])
    expected = Counter((r["doc_id"], max(i for i in ids[r["text"] or ""] if i is not None), len(ids[r["text"] or ""])) for r in rows)
    found = index.deduplicate(documents).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected
    later = spark.createDataFrame([(900, rows[0]["text"]), (901, "new"), (902, "new")], "doc_id bigint, text string")
    assert {r["doc_id"]: r["keep_id"] for r in index.deduplicate(later).collect()} == {900: max(ids[rows[0]["text"]]), 901: 902, 902: 902}
    assert index.deduplicate(later.limit(0)).count() == 0


def test_close_pairs_match_brute_force():
    import numpy as np

    draw = np.random.default_rng(1)
    buckets = np.sort(draw.integers(0, 12, 400))
    values = (buckets.astype(np.uint64) << np.uint64(32)) | draw.integers(0, 64, 400).astype(np.uint64)
    left, right = simhash.close_pairs(values, buckets, 2)
    near = {(i, j) for i in range(400) for j in range(i + 1, 400) if buckets[i] == buckets[j] and int(values[i] ^ values[j]).bit_count() <= 2}
    assert set(zip(left.tolist(), right.tolist())) == near


def test_near_duplicates_match_brute_force(documents):
    rows = [(r["doc_id"], simhash.fingerprint(r["text"], 3) % 2**64) for r in documents.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(i for (i, _), h in zip(rows, group) if h == g and i is not None) for g in group}
    found = simhash.near_duplicates(documents).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter((i, first[g]) for (i, _), g in zip(rows, group))
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_fingerprint_of_known_words():
    import xxhash

    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0
    assert simhash.fingerprint("One\tTWO", 3) % 2**64 == xxhash.xxh64_intdigest("one two", 42)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(90, 80), (80, 90), (5, 5)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert roots == {n: 0 for n in range(41)} | {80: 80, 90: 80}


def test_benchmark_text_is_found_word_by_word(spark):
    items = [(1, "The quick brown fox, jumps over!"), (2, "ab cd"), (3, None), (4, "..."), (None, "zz yy xx")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [(1, "So the QUICK brown fox jumps; over ab-cd ab."), (2, "quick brown"), (3, None), (4, ""), (5, "the quick brown fox " * 9000)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("found", F.lit("mine"))
    found = {r["doc_id"]: r["found"] for r in decontamination.find_benchmark_text(docs, benchmark, window=4).collect()}
    assert found[1]["n_words"] == 10 and found[1]["items"] == ["1", "2"]
    assert [tuple(s) for s in found[1]["spans"]] == [(1, 8)]
    assert not found[2]["spans"] and found[3]["n_words"] == found[4]["n_words"] == 0
    assert [tuple(s) for s in found[5]["spans"]] == [(0, 35999)]


def test_search_in_several_passes_finds_the_same(spark, monkeypatch):
    draw = random.Random(4)
    words = [draw.choice(["aa", "bb", "cc", "dd"]) for _ in range(300)]
    items = [(n, " ".join(words[9 * n : 9 * n + 7])) for n in range(30)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame([(n, " ".join(draw.choices(words, k=200))) for n in range(20)], "doc_id bigint, text string")
    once = decontamination.find_benchmark_text(docs, benchmark, window=4).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "BYTES_PER_PASS", 250)
    assert decontamination.find_benchmark_text(docs, benchmark, window=4).orderBy("doc_id").collect() == once


def test_mix_meets_every_target(documents):
    rows = mixing.mix(documents, [5, 2, 1]).collect()
    assert len(rows) == documents.count()
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=1)
        assert sum(bool(r["size"] and r["taken"] % r["size"]) for r in own) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(documents, [5, 2, 1]).collect()))
    assert mixing.mix(documents.limit(0), [5, 2, 1]).count() == 0


def test_mix_of_whole_texts(spark):
    """Each of many small sources, made up for the test, holds one document or two."""
    rows = [(n, "word " * (5 + n % 7) + f" \n{n}", f"host {n * 2 // 3}") for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix(docs, [5, 2, 1], whole=True).collect()
    assert len(found) == 300 and all(r["taken"] % r["size"] == 0 and r["taken"] <= 3 * r["size"] for r in found)
    assert sum(r["taken"] for r in found) == pytest.approx(sum(r["size"] for r in found), rel=0.1)
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {r["text"] for r in mixed} <= {text for _, text, _ in rows}
    assert sum(len(r["text"].split()) for r in mixed) == pytest.approx(sum(r["size"] for r in found), rel=0.1)


def test_targets_share_out_what_small_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890), (None, 0)], "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, [5, 2, 1]).collect()}
    assert found == pytest.approx({"a": 30, "b": 300, "c": 670, None: 0})


def test_shards_are_even_and_keep_copies_together(documents):
    rows = sharding.assign_shards(documents, 4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 4 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    small = defaultdict(set)
    for r in rows:
        small[bytes(r["link"])].add(r["shard"])
    assert sum(len(s) > 1 for s in small.values()) <= 3
    assert sharding.assign_shards(documents.limit(0), 4).count() == 0


def test_shards_keep_whole_groups_when_every_text_has_copies(spark):
    """Made-up documents: 150 texts with one copy each, and a third of all rows with one text."""
    texts = [f"text {n // 2}" for n in range(300)] + ["same"] * 150
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows, found, slots = sharding.assign_shards(docs, 4).collect(), defaultdict(set), defaultdict(list)
    for r in rows:
        found[texts[r["doc_id"]]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [112, 112, 113, 113]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(found["same"]) == 2 and sum(len(s) > 1 for s in found.values()) <= 2


def test_links_cut_by_shards_fall_with_every_round(spark):
    # Five groups of four rows that all have most rows in the first shard, and one too large for any.
    starts = [(f"g{g}", shard, n) for g in range(5) for shard, n in ((0, 2), (1, 1), (2, 1))] + [("large", 0, 30)]
    members = store(spark.createDataFrame(starts, "link string, start int, n bigint"), "test-members")
    cuts = []
    for rounds in (0, 1, 2, 3, None):
        found = {r["link"]: r["goal"] for r in sharding.propagate(members, [10, 10, 10], rounds).collect()}
        assert set(found) == {link for link, _, _ in starts}
        moved, room = 0, [10, 10, 10]
        for link in sorted(found):
            if link != "large" and room[found[link]] >= 4:
                room[found[link]] -= 4
                moved += 1
        # A group that stays spread over three shards has five of its six links cut.
        cuts.append(5 * (5 - moved))
    assert cuts == [15, 15, 5, 0, 0]


def test_groups_change_places_to_let_another_in():
    plan = sharding.Plan([(3, 0, 2), (2, 0, 4)], [7, 7])
    assert not plan.split and plan.room == [0, 0]
    held = [sorted(size for size, ranges in h.items() for _, first, end in ranges for _ in range(first, end)) for h in plan.held]
    assert held == [[2, 2, 3], [2, 2, 3]]


def test_pipeline_stages_after_the_filter(spark, documents, scratch):
    docs = documents.select("doc_id", "text", F.lit("xx").alias("lang"), "source", F.length("text").alias("n_chars"))
    spark.createDataFrame([(1, docs.where("doc_id = 2").first()["text"])], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    unique = store(corpus_pipeline.drop_near_duplicates(spark, docs, scratch), "test")
    assert unique.where("doc_id between 60 and 119").count() == 0 and unique.where("doc_id = 3").count() == 1
    clean = store(corpus_pipeline.drop_contaminated(spark, unique, scratch), "test")
    assert {r["doc_id"] for r in unique.collect()} - {r["doc_id"] for r in clean.collect()} == {2, 122}  # 122 has the words of 2
    mixed = store(corpus_pipeline.mix_sources(spark, clean, scratch), "test")
    assert mixed.columns == docs.columns
    sharded = corpus_pipeline.shard_documents(spark, mixed, scratch)
    assert sharded.count() == mixed.count() and sharded.columns == [*docs.columns, "shard", "slot"]


def test_pipeline_stages_decide_by_row(spark):
    """Made-up documents of different texts, most without a doc_id and some sharing one."""
    draw = random.Random(9)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(draw.randint(20, 60))) for _ in range(90)]
    ids = [None] * 80 + [7] * 10
    rows = [(i, t, "ab"[n % 2]) for n, (i, t) in enumerate(zip(ids, texts))]
    docs = spark.createDataFrame(rows + rows[:5] + rows[-5:], "doc_id bigint, text string, source string")
    unique = store(corpus_pipeline.drop_near_duplicates(spark, docs, ""), "test")
    assert sorted(r["text"] for r in unique.collect()) == sorted(texts)
    mixed = Counter(r["text"] for r in corpus_pipeline.mix_sources(spark, unique, "").collect())
    words = {s: sum(len(t.split()) * mixed[t] for _, t, source in rows if source == s) for s in "ab"}
    assert words["a"] == pytest.approx(sum(len(t.split()) for t in texts) * 5 / 7, abs=60)
    assert words["b"] == pytest.approx(sum(len(t.split()) for t in texts) * 2 / 7, abs=60)


def test_pipeline_stages_keep_odd_rows_and_own_columns(spark, scratch):
    own = ["size", "taken", "found", "link", "fp", "n", "label", "score", "component_id"]
    # Made-up documents: copies, nulls in every column, an empty and a long text.
    rows = [(1, "a good word " * 5, "a"), (1, "a good word " * 5, "a"), (2, None, None), (None, "no id here", "a"), (3, "", "b"), (4, "long words " * 60_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    docs = store(docs.select("*", *[F.lit(f"own {c}").alias(c) for c in [*own, "shard", "slot"]]), "test")
    spark.createDataFrame([(1, None)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("x", "one two three"), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {"toxicity": 6, "near duplicates": 4, "decontamination": 6}
    for name, stage in corpus_pipeline.STAGES:
        found = store(stage(spark, docs, scratch), "test")
        assert sorted(found.columns) == sorted(docs.columns)
        assert found.where(" or ".join(f"{c} != 'own {c}'" for c in own)).count() == 0
        assert found.count() == kept.get(name, found.count())
        assert store(stage(spark, docs.limit(0), scratch), "test").count() == 0
