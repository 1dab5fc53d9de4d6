"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: documents with equal texts are linked.  They start
in shards given by a hash.  In each round, the members of a group ask to move to the
shard that holds most of them and still has room for all; large groups are admitted
first.  Those turned away ask again in the next round, until no group can move.
Groups then change places where that lets another one in whole, a plan over counts.
Unlinked documents fill every shard to its exact size.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.llm.common import attach, number_rows, read_table, store, union_all


class Plan:
    """Shards for groups that are known by size, wished shard and rank among their like.

    ``classes`` holds (size, wished shard, groups).  Larger groups go first.  A
    group that no exchange of two others makes room for is split over as few
    shards as can hold it."""

    def __init__(self, classes: list[tuple[int, int, int]], quotas: list[int]):
        self.room = list(quotas)
        # Per shard and size, the groups in it: (wished shard, first rank, end of ranks).
        self.held: list[dict[int, list[tuple[int, int, int]]]] = [{} for _ in quotas]
        # Split groups: (size, wished shard, rank, [(shard, rows)]).
        self.split: list[tuple[int, int, int, list[tuple[int, int]]]] = []
        by_size: dict[int, list[tuple[int, int]]] = {}
        for size, goal, groups in classes:
            by_size.setdefault(size, []).append((goal, groups))
        for size in sorted(by_size, reverse=True):
            waiting = []
            for goal, groups in sorted(by_size[size]):
                fit = min(groups, self.room[goal] // size)
                self._put(goal, size, goal, 0, fit)
                waiting.append((goal, fit, groups))
            for goal, first, end in waiting:
                while first < end:
                    shard = max(range(len(quotas)), key=self.room.__getitem__)
                    if self.room[shard] < size:
                        shard = self._exchange(size) if size <= max(quotas) else None
                    if shard is None:
                        self.split.append((size, goal, first, self._parts(size)))
                        first += 1
                        continue
                    fit = min(end - first, self.room[shard] // size)
                    self._put(shard, size, goal, first, first + fit)
                    first += fit

    def _put(self, shard: int, size: int, goal: int, first: int, end: int) -> None:
        if first < end:
            self.held[shard].setdefault(size, []).append((goal, first, end))
            self.room[shard] -= size * (end - first)

    def _move(self, size: int, source: int, target: int) -> None:
        """One group of a size from shard to shard."""
        goal, first, end = self.held[source][size].pop()
        if end - first > 1:
            self.held[source][size].append((goal, first, end - 1))
        elif not self.held[source][size]:
            del self.held[source][size]
        self.room[source] += size
        self._put(target, size, goal, end - 1, end)

    def _exchange(self, size: int) -> int | None:
        """The shard that has room for ``size`` after two groups changed places, if any can."""
        sizes = [sorted(held) for held in self.held]
        for shard, own in enumerate(sizes):
            lacking = size - self.room[shard]
            for other, theirs in enumerate(sizes):
                if other == shard or self.room[other] < lacking:
                    continue
                for large in own:
                    # The smallest group of the other shard that leaves room there for the large one.
                    k = bisect_left(theirs, large - self.room[other])
                    if k < len(theirs) and large - theirs[k] >= lacking:
                        small = theirs[k]
                        self._move(large, shard, other)
                        self._move(small, other, shard)
                        return shard
        return None

    def _parts(self, size: int) -> list[tuple[int, int]]:
        parts = []
        while size:
            fitting = [s for s, room in enumerate(self.room) if room >= size]
            shard = min(fitting, key=self.room.__getitem__) if fitting else max(range(len(self.room)), key=self.room.__getitem__)
            rows = min(size, self.room[shard])
            parts.append((shard, rows))
            self.room[shard] -= rows
            size -= rows
        return parts


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table for a broadcast."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return F.broadcast(spark.range(1).select(F.inline(parsed)))


def propagate(members: DataFrame, quotas: list[int], rounds: int | None = None) -> DataFrame:
    """Shard (``goal``) that each group of linked rows moves to: link, n (its rows), goal.

    ``members``, a stored table, tells how many rows (n) of each link start in each
    shard (start).  ``quotas`` are the rows that fit in each.  Groups that found no room,
    or are still turned away after ``rounds`` rounds, get the shard that holds most of them."""
    spark, shards, room = members.sparkSession, len(quotas), list(quotas)
    sizes = members.groupBy("link").agg(F.sum("n").alias("size")).where("size > 1")
    waiting = store(members.join(sizes, "link"), "shard-members")
    # The number of members and their shard in one number, so that the largest names the shard.
    most = F.max(F.col("n") * shards + F.col("start"))
    settled: list[DataFrame] = []
    while rounds is None or len(settled) < rounds:
        has_room = F.array(*[F.lit(rows).cast("bigint") for rows in room])[F.col("start")] >= F.col("size")
        wishes = waiting.where(has_room).groupBy("link", "size").agg((most % shards).alias("goal"))
        wishes = store(wishes.withColumn("kind", F.col("size") * shards + F.col("goal")), "shard-wishes")
        asked = {r["kind"]: r["groups"] for r in wishes.groupBy("kind").agg(F.count(F.lit(1)).alias("groups")).collect()}
        if not asked:
            break
        admitted = []
        for kind in sorted(asked, reverse=True):
            size, goal = divmod(kind, shards)
            groups = min(asked[kind], room[goal] // size)
            room[goal] -= groups * size
            admitted.append({"_kind": kind, "groups": groups})
        ranked = number_rows(wishes, "kind", ["link"], "rank", sum(asked.values()))
        fits = (F.col("kind") == F.col("_kind")) & (F.col("rank") < F.col("groups"))
        moved = ranked.join(_table(spark, admitted, "_kind bigint, groups bigint"), fits)
        settled.append(store(moved.select("link", F.col("size").alias("n"), "goal"), "shard-moved"))
        waiting = store(waiting.join(settled[-1].select("link"), "link", "left_anti"), "shard-members")
    left = waiting.groupBy("link", "size").agg((most % shards).alias("goal")).withColumnRenamed("size", "n")
    return union_all([*settled, left])


def assign_shards(docs: DataFrame, shards: int, keep: Sequence[str] = ()) -> DataFrame:
    """``shard`` and ``slot`` for every row of ``docs`` (doc_id, text).

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, link (digest
    of the text), the columns named in ``keep``, which should be short and sortable,
    shard and slot, a gapless number from 0 in the shard.  Row
    counts of shards differ by one at most.  A null text counts as empty.
    Repeated rows are separate, linked rows.  A group larger than a shard fills
    several.  An empty table gives an empty result."""
    spark, text = docs.sparkSession, F.coalesce(F.col("text"), F.lit(""))
    rows = store(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("link"),
            *keep,
        ),
        "shard-rows",
    )
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    start = F.pmod(F.xxhash64("doc_id", "size"), F.lit(shards))
    members = store(rows.groupBy("link", start.alias("start")).agg(F.count(F.lit(1)).alias("n")), "shard-starts")
    kind = F.col("n") * shards + F.col("goal")
    groups = store(propagate(members, quotas).select("link", "n", kind.alias("kind")), "shard-groups")
    counts = {r["kind"]: r["groups"] for r in groups.groupBy("kind").agg(F.count(F.lit(1)).alias("groups")).collect()}
    plan = Plan([(k // shards, k % shards, n) for k, n in counts.items()], quotas)

    places = [
        {"kind": size * shards + goal, "first": first, "end": end, "shard": shard}
        for shard, held in enumerate(plan.held)
        for size, ranges in held.items()
        for goal, first, end in ranges
    ]
    parts, taken = [], [sum(size * (e - f) for size, ranges in held.items() for _, f, e in ranges) for held in plan.held]
    for number, (size, goal, rank, pieces) in enumerate(plan.split):
        places.append({"kind": size * shards + goal, "first": rank, "end": rank + 1, "split": number})
        begin = 0
        for shard, n in pieces:
            parts.append({"split": number, "begin": begin, "stop": begin + n, "shard": shard, "had": taken[shard]})
            begin, taken[shard] = begin + n, taken[shard] + n
    places = _table(spark, places, "kind bigint, first bigint, end bigint, shard int, split int").withColumnRenamed("kind", "_kind")
    ranked = number_rows(groups, "kind", ["link"], "rank", sum(counts.values()))
    here = (F.col("kind") == F.col("_kind")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    settled = store(ranked.join(places, here).select("link", "n", "shard", "split"), "shard-links")

    placed = store(attach(rows, settled, ["link"], "n", total).drop("n"), "shard-placed")
    order, columns = ["doc_id", "link", "size", *keep], [*rows.columns, "shard", "slot"]
    found = number_rows(placed.where("shard is not null"), "shard", order, "slot", total).select(*columns)
    if parts:
        parts = _table(spark, parts, "split int, begin bigint, stop bigint, shard int, had bigint").withColumnRenamed("split", "_split")
        cut = number_rows(placed.where("split is not null").drop("shard"), "split", order, "_at", total)
        inside = (F.col("split") == F.col("_split")) & (F.col("_at") >= F.col("begin")) & (F.col("_at") < F.col("stop"))
        cut = cut.join(parts, inside).withColumn("slot", F.col("had") + F.col("_at") - F.col("begin"))
        found = found.unionByName(cut.select(*columns))

    # Unlinked rows are numbered as one line that fills the free slots shard by shard.
    waiting = placed.where("shard is null and split is null").drop("shard", "split")
    waiting = waiting.withColumn("line", F.pmod(F.xxhash64(*order), F.lit(shards)))
    counts = {r["line"]: r["n"] for r in waiting.groupBy("line").agg(F.count("*").alias("n")).collect()}
    first_in_line = [sum(counts.get(i, 0) for i in range(line)) for line in range(shards)]
    first_place = F.array(*[F.lit(sum(plan.room[:s])).cast("bigint") for s in range(shards)])
    had = F.array(*[F.lit(n).cast("bigint") for n in taken])
    place = F.element_at(F.array(*[F.lit(n) for n in first_in_line]), (F.col("line") + 1).cast("int")) + F.col("_in_line")
    filled = (
        number_rows(waiting, "line", order, "_in_line", total)
        .withColumn("place", place)
        .withColumn("shard", F.size(F.filter(first_place, lambda first: first <= F.col("place"))) - 1)
        .withColumn("slot", F.col("place") - first_place[F.col("shard")] + had[F.col("shard")])
    )
    return found.unionByName(filled.select(*columns))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), 16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
