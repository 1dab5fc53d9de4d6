"""Merkle proofs against trees built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cooccur.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, place string"


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([manifest.digest(levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_leaf(row):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]]
    return sha256("".join(values).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: a long language, one with a single document, nulls everywhere and repeated rows."""
    rows = [(n * 7 % 600, "s", "aa", 3, f"Text é {n}", "mine") for n in range(600)]
    rows += [(n, None, None, None, None, "mine") for n in range(9)] + [(1000, "s", "z", 1, "", "mine")]
    return rows + [rows[0], rows[0], (None, "s", "aa", 2, "no id", "mine"), (None, "s", "aa", 2, "no id", "mine")]


@pytest.fixture(scope="module")
def built(spark, rows):
    # Small blocks, so that trees are built and proven over several of them.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(manifest, "LEVELS_AT_ONCE", 1)
        patch.setattr(manifest, "BLOCK", 8)
        changed = F.when(F.col("doc_id") % 5 == 0, F.sha2("text", 256))
        built = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), {"changed": changed})
        proofs = built.leaves.withColumn("claimed", F.coalesce("changed", "leaf"))
        few = proofs.where("doc_id in (3, 11, 500, 1000)")
        yield built, manifest.prove(built, proofs).collect(), manifest.prove(built, few).collect()


def test_proofs_match_trees_in_plain_python(rows, built):
    languages = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))):
        languages.setdefault(row[2], []).append(row)
    trees = {lang: levels_of([plain_leaf(r) for r in part]) for lang, part in languages.items()}
    names = sorted(trees, key=lambda lang: (lang is not None, lang))
    top = levels_of([trees[lang][-1][0] for lang in names])
    expected = []
    for number, lang in enumerate(names):
        for place, row in enumerate(languages[lang]):
            proof = ""
            for levels, at in ((trees[lang], place), (top, number)):
                for level in levels[:-1]:
                    run = level[at // 8 * 8 : at // 8 * 8 + 8]
                    proof += "".join(run[: at % 8] + run[at % 8 + 1 :])
                    at //= 8
            expected.append((row[0] is not None, row[0], plain_leaf(row), trees[lang][-1][0], top[-1][0], proof))
    stored, proofs, few = built
    found = [(r["doc_id"] is not None, r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in proofs]
    assert sorted(found) == sorted(expected)
    assert stored.root() == top[-1][0]
    assert {r["doc_id"] for r in few} == {3, 11, 500, 1000}
    assert all(r in proofs for r in few)


def test_only_changed_leaves_fail(built):
    for r in built[1]:
        changed = r["doc_id"] is not None and r["doc_id"] % 5 == 0 and r["subroot"] != r["leaf"]
        if r["doc_id"] is not None and r["doc_id"] > 8:
            assert (r["folded_root"] == r["root"]) == (r["doc_id"] % 5 != 0), (r["doc_id"], changed)


def test_missing_nodes_are_the_fewest():
    assert manifest.missing_nodes(range(20), 20) == []
    assert manifest.missing_nodes([0], 3) == [(0, 1), (0, 2)]
    assert manifest.missing_nodes(range(8), 20) == [(1, 1), (1, 2)]
    assert manifest.missing_nodes([0, 9], 10) == [(0, n) for n in range(1, 9)]


def test_empty_and_single_documents(spark):
    one = spark.createDataFrame([(1, "s", "aa", 1, "x", "mine")], SCHEMA)
    built = manifest.build_manifest(one)
    found = manifest.prove(built, built.leaves.withColumn("claimed", F.col("leaf"))).collect()
    assert [(r["root"], r["proof"]) for r in found] == [(plain_leaf((1, "s", "aa", 1, "x")), "")] and built.root() == found[0]["root"]
    empty = manifest.build_manifest(one.limit(0))
    assert empty.root() is None
    assert manifest.prove(empty, empty.leaves.withColumn("claimed", F.col("leaf"))).count() == 0
