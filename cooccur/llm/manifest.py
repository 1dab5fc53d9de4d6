"""Merkle manifest of a data set, with proofs for any of its documents.

Documents are the leaves, one tree per language; eight nodes in a row make one of
the level above.  The roots of the languages are the leaves of a last tree, whose
root stands for the whole data set.

Proofs are made for many documents at once.  A partition of neighbouring leaves
works out the smallest set of nodes that it lacks, fetches those in one join,
derives all nodes that its documents share, and writes each document's own proof.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.llm.common import read_table, store, store_numbered, union_all

CHILDREN = 8
# Levels that one task builds over a run of neighbouring nodes.
LEVELS_AT_ONCE = 4
BLOCK = CHILDREN**LEVELS_AT_ONCE
# Number of the tree over the roots of the others.
TOP = 0

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODE = "tree bigint, level int, place bigint, hash string, width bigint"
PROOF = "doc_id bigint, leaf string, subroot string, root string, proof string, folded_root string"

# Hashes before and after a node among its siblings, for each level on the way up.
Way = tuple[tuple[str, str], ...]


def digest(hashes: Iterable[str]) -> str:
    return sha256("".join(hashes).encode("ascii")).hexdigest()


def leaf_hash(*values: Column) -> Column:
    """SHA-256 over the values, each as its length in bytes, ``:`` and itself; ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _above(width: int) -> int:
    return -(-width // CHILDREN)


def _build(nodes: DataFrame, level: int) -> DataFrame:
    """The next levels over nodes of one level, up to the root of trees that end there."""

    def build(block: pd.DataFrame) -> pd.DataFrame:
        tree, width = block["tree"].iloc[0], int(block["width"].iloc[0])
        known, rows = dict(zip(block["place"], block["hash"])), []
        for above in range(level + 1, level + LEVELS_AT_ONCE + 1):
            if width == 1:
                break
            runs: dict[int, list[str]] = {}
            for place in sorted(known):
                runs.setdefault(place // CHILDREN, []).append(known[place])
            width, known = _above(width), {place: digest(run) for place, run in runs.items()}
            rows += [(tree, above, place, node, width) for place, node in known.items()]
        return pd.DataFrame(rows, columns=["tree", "level", "place", "hash", "width"])

    block = F.expr(f"place div {BLOCK}")
    return nodes.where("width > 1").groupBy("tree", block.alias("block")).applyInPandas(build, NODE)


def grow(leaves: DataFrame, widest: int) -> list[DataFrame]:
    """All nodes (tree, level, place, hash, width of the level) of trees with up to ``widest`` ``leaves``, in parts."""
    parts, level = [leaves], 0
    while widest > 1:
        parts.append(store(_build(parts[-1].where(F.col("level") == level), level), "manifest-nodes"))
        level, widest = level + LEVELS_AT_ONCE, -(-widest // BLOCK)
    return parts


class Manifest(NamedTuple):
    """``leaves`` are the documents with their tree, place and the width of their tree;
    ``nodes`` the nodes of all trees; ``languages`` the width of the last tree."""

    leaves: DataFrame
    nodes: DataFrame
    languages: int

    def root(self) -> str | None:
        """The hash that stands for the whole data set, or None if it is empty."""
        found = self.nodes.where((F.col("tree") == TOP) & (F.col("width") == 1)).orderBy(F.desc("level")).first()
        return found["hash"] if found else None


def build_manifest(docs: DataFrame, extra: dict[str, Column] | None = None) -> Manifest:
    """Manifest of ``docs`` (doc_id, source, lang, n_chars, text).

    Leaves of a language are in order of doc_id, null first, then of their hash, so
    repeated rows and rows without an id have a place each.  ``extra`` columns are
    computed from the documents and kept with the leaves.  An empty table has an
    empty manifest."""
    hashed = docs.select("lang", "doc_id", leaf_hash(*[F.col(c) for c in FIELDS]).alias("leaf"), *[c.alias(n) for n, c in (extra or {}).items()])
    hashed = store(hashed, "manifest-leaves")
    order = ["lang", "doc_id", "leaf"]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = store_numbered(hashed.repartitionByRange(partitions, *order), ["lang"], order[1:], "place", "manifest-order")
    widths = [(r["lang"], r["count"]) for r in placed.groupBy("lang").count().orderBy("lang").collect()]
    trees = docs.sparkSession.createDataFrame(
        [(lang, tree, width) for tree, (lang, width) in enumerate(widths, TOP + 1)], "_lang string, tree bigint, width bigint"
    )
    leaves = placed.join(F.broadcast(trees), F.col("lang").eqNullSafe(F.col("_lang"))).drop("_lang")
    leaves = store(leaves, "manifest-placed")
    lowest = leaves.select("tree", F.lit(0).alias("level"), "place", F.col("leaf").alias("hash"), "width")
    parts = grow(lowest, max((width for _, width in widths), default=0))
    roots = union_all(parts).where("width = 1")
    width = F.lit(len(widths)).cast("bigint").alias("width")
    top = store(
        roots.select(F.lit(TOP).cast("bigint").alias("tree"), F.lit(0).alias("level"), (F.col("tree") - 1).alias("place"), "hash", width),
        "manifest-roots",
    )
    return Manifest(leaves, union_all(parts + grow(top, len(widths))), len(widths))


def missing_nodes(places: Iterable[int], width: int) -> list[tuple[int, int]]:
    """Smallest set of nodes (level, place) that gives the root together with some leaves."""
    known, level, missing = set(places), 0, []
    while width > 1:
        above = {place // CHILDREN for place in known}
        for parent in sorted(above):
            run = range(parent * CHILDREN, min(width, (parent + 1) * CHILDREN))
            missing += [(level, place) for place in run if place not in known]
        known, width, level = above, _above(width), level + 1
    return missing


def ways_up(known: dict[tuple[int, int], str], places: Iterable[int], width: int) -> tuple[dict[int, Way], str]:
    """The way of each leaf to the root of its tree, and that root.

    ``known`` holds hashes by (level, place): the leaves and their missing nodes.
    Nodes shared by several leaves are derived once."""
    here, level, levels = set(places), 0, []
    while width > 1:
        runs = {}
        for parent in {place // CHILDREN for place in here}:
            places_in_run = range(parent * CHILDREN, min(width, (parent + 1) * CHILDREN))
            runs[parent] = [known[level, place] for place in places_in_run]
            known[level + 1, parent] = digest(runs[parent])
        levels.append((here, runs))
        here, width, level = set(runs), _above(width), level + 1
    ways: dict[int, Way] = {0: ()}
    for here, runs in reversed(levels):
        below = {}
        for place in here:
            run, at = runs[place // CHILDREN], place % CHILDREN
            below[place] = (("".join(run[:at]), "".join(run[at + 1 :])), *ways[place // CHILDREN])
        ways = below
    return ways, known[level, 0]


def fold(leaf: str, way: Way) -> str:
    """The root that follows from a leaf and its siblings."""
    for before, after in way:
        leaf = digest((before, leaf, after))
    return leaf


def prove(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Proofs for some of the manifest's ``leaves``, with ``claimed``, the leaf hash to check.

    Returns doc_id, leaf, subroot (root of the language), root, proof (hashes of the
    siblings, level by level up to the root, from left to right) and folded_root, which
    equals root only if the claimed hash is the leaf's own.  A repeated leaf is proven
    once for each row."""
    languages = manifest.languages
    block = F.expr(f"place div {BLOCK}").alias("block")

    def lacking(asked: pd.DataFrame) -> pd.DataFrame:
        tree, number, width = (int(asked[c].iloc[0]) for c in ("tree", "block", "width"))
        own = [(tree, number, tree, *node) for node in missing_nodes(asked["place"], width)]
        top = [(tree, number, TOP, *node) for node in missing_nodes([tree - 1], languages)]
        return pd.DataFrame(own + top, columns=["tree", "block", "of_tree", "level", "place"])

    schema = "tree bigint, block bigint, of_tree bigint, level int, place bigint"
    lacked = leaves.select("tree", block, "place", "width").groupBy("tree", "block").applyInPandas(lacking, schema)
    lacked = store(lacked, "manifest-lacked")
    nodes = manifest.nodes.select(F.col("tree").alias("of_tree"), "level", "place", "hash")
    # Whole languages lack no leaves, which are most of the nodes, so those levels aren't read.
    lowest = lacked.where(F.col("of_tree") != TOP).agg(F.min("level")).first()[0]
    nodes = nodes.where((F.col("of_tree") == TOP) | (F.col("level") >= F.lit(lowest)))
    fetched = lacked.join(nodes, ["of_tree", "level", "place"])

    def expand(asked: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        if not len(asked):
            return pd.DataFrame(columns=["doc_id", "leaf", "subroot", "root", "proof", "folded_root"])
        tree, width = int(asked["tree"].iloc[0]), int(asked["width"].iloc[0])
        known: dict[bool, dict[tuple[int, int], str]] = {False: {}, True: {}}
        for of_tree, *node, value in fetched[["of_tree", "level", "place", "hash"]].itertuples(index=False):
            known[of_tree == TOP][tuple(node)] = value
        known[False].update({(0, place): leaf for place, leaf in zip(asked["place"], asked["leaf"])})
        ways, subroot = ways_up(known[False], asked["place"], width)
        known[True][0, tree - 1] = subroot
        last, root = ways_up(known[True], [tree - 1], languages)
        rows = []
        for doc_id, place, leaf, claimed in asked[["doc_id", "place", "leaf", "claimed"]].itertuples(index=False):
            way = ways[place] + last[tree - 1]
            rows.append((doc_id, leaf, subroot, root, "".join(before + after for before, after in way), fold(claimed, way)))
        found = pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "root", "proof", "folded_root"])
        return found.astype({"doc_id": "Int64"})

    asked = leaves.select("tree", block, "doc_id", "place", "width", "leaf", "claimed")
    return asked.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInPandas(expand, PROOF)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document, checked after the text of one in three was put in lower case."""
    docs = read_table(spark, data_dir, "documents")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    claimed = leaf_hash(*[F.when(tampered, lowered).otherwise(F.col("text")) if c == "text" else F.col(c) for c in FIELDS])
    manifest = build_manifest(docs, {"claimed": claimed})
    found = prove(manifest, manifest.leaves)
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2("proof", 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
