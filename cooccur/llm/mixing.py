"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target number of words.  It fixes how often each of its
documents is taken on average, a number that is rarely whole.  The fractions are
rounded together: of two documents, one gives words to the other, in a random
direction that keeps both expectations, until one of them is taken fully or not
at all.  The other goes on to the next pair.  Blocks of documents are rounded in
parallel and their residuals meet in further levels, a reduction tree, so that
each source comes out at its target, whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cooccur.llm.common import read_table, store, union_all

MAX_REPEATS = 3
BLOCK = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[int], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source: source, source_size, target.

    ``sizes`` has one row per source (source, source_size).  Sources in code
    point order, null last, take ``weights`` in turn and share all words by
    them; what exceeds ``max_repeats`` times a source's size goes to the others.
    The targets are then min(max_repeats * size, level * weight), for the one
    level at which they add up to all words."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"),
        F.sum("source_size").over(everything).alias("all"),
        (F.col("source_size") * max_repeats).cast("double").alias("most"),
    )
    full_at = F.col("most") / F.col("weight")
    by_level = Window.orderBy(full_at, F.col("source").asc_nulls_last())
    earlier = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (F.col("all") - earlier) / open_weight)
    level = F.min(F.when(F.col("level") <= full_at, F.struct(full_at, "level"))).over(everything)["level"]
    return levels.withColumn("level", level).select(
        "source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")
    )


def _draw(a: Column, b: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on two documents and the seed alone."""
    return F.pmod(F.xxhash64(a, b, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)


def _pair(a: Column, b: Column, seed: int, names: Sequence[str]) -> tuple[Column, Column]:
    """Move words between two documents until one is settled: (settled, open)."""
    up = F.least(a["size"] - a["mass"], b["mass"])
    down = F.least(a["mass"], b["size"] - b["mass"])
    rises = _draw(a["doc_id"], b["doc_id"], seed) * (up + down) < down

    def settle(x: Column, full: bool) -> Column:
        return _unit(x, x["size"] if full else F.lit(0.0), names)

    def keep(x: Column, mass: Column) -> Column:
        return _unit(x, mass, names)

    a_ends = F.when(rises, a["size"] - a["mass"] <= b["mass"]).otherwise(a["mass"] <= b["size"] - b["mass"])
    settled = F.when(a_ends, F.when(rises, settle(a, True)).otherwise(settle(a, False))).otherwise(
        F.when(rises, settle(b, False)).otherwise(settle(b, True))
    )
    still_open = F.when(a_ends, keep(b, F.when(rises, b["mass"] - up).otherwise(b["mass"] + down))).otherwise(
        keep(a, F.when(rises, a["mass"] + up).otherwise(a["mass"] - down))
    )
    return settled, still_open


def _unit(x: Column, mass: Column, names: Sequence[str]) -> Column:
    return F.struct(*[x[name].alias(name) for name in names], mass.alias("mass"))


def _round_blocks(units: DataFrame, seed: int, keep: Sequence[str]) -> DataFrame:
    """One level of the tree: per block of a source, its settled units and the open one."""
    block = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.col("blocks"))
    gathered = units.groupBy("source", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("size", "doc_id", "mass", *keep)), asc=False).alias("units")
    )
    first, names = F.col("units")[0], ["doc_id", "size", *keep]
    unit_type = units.select(*names, "mass").schema.simpleString()
    nothing = F.array().cast(f"array<{unit_type}>")
    start = F.struct(_unit(first, first["mass"], names).alias("open"), nothing.alias("settled"))

    def step(state: Column, unit: Column) -> Column:
        settled, still_open = _pair(state["open"], unit, seed, names)
        return F.struct(still_open.alias("open"), F.array_append(state["settled"], settled).alias("settled"))

    rest = F.slice(F.col("units"), F.lit(2), F.size("units"))
    return gathered.select("source", F.aggregate(rest, start, step).alias("state"))


def mix(
    docs: DataFrame,
    weights: list[int],
    seed: int = 0,
    max_repeats: int = MAX_REPEATS,
    whole: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How many words of each row of ``docs`` (doc_id, text, source) the mix takes.

    Returns source, doc_id, the short columns named in ``keep``, size (words),
    source_size, target and taken.  ``taken``
    is a whole multiple of ``size`` but for one document per source, of which the
    mix takes a part, so that the source meets its target to the word.  With
    ``whole``, a draw on that part takes the document once more or not, so that
    only whole texts are taken and a source meets its target on average.  Null
    texts have no words; null is a source of its own; repeated rows are rounded
    separately.  Reruns give the same mix."""
    words = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = store(docs.select("source", F.col("doc_id").cast("bigint").alias("doc_id"), *keep, words.alias("size")), "mix-sizes")
    sizes = store(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), "mix-sources")
    targets = source_targets(sizes, weights, max_repeats)
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    # One row per source.
    plan = store(targets.withColumn("repeats", F.floor(rate)).withColumn("part", rate - F.floor(rate)), "mix-plan")
    plan = plan.withColumnRenamed("source", "name")
    same = F.col("source").eqNullSafe(F.col("name"))

    units = rows.join(plan.select("name", "part"), same).select(
        "source", "doc_id", *keep, F.col("size").cast("double").alias("size"), (F.col("size") * F.col("part")).alias("mass")
    )
    longest = sizes.agg(F.max("n")).first()[0] or 0
    counts = sizes.select(F.col("source").alias("name"), "n")
    settled, level = [], 0
    while longest:
        # Sources of n rows have n / BLOCK**(level + 1) blocks.
        blocks = F.greatest(F.lit(1), F.ceil(F.col("n") / float(BLOCK ** (level + 1))))
        dealt = units.join(counts, same).withColumn("blocks", blocks)
        done = store(_round_blocks(dealt, seed + level, keep), "mix-level")
        settled.append(done.select("source", F.inline("state.settled")))
        units = done.select("source", "state.open.*")
        level += 1
        if longest <= BLOCK**level:
            break
    if whole:
        drawn = _draw(F.struct("source", "doc_id"), F.col("size"), seed) * F.col("size") < F.col("mass")
        units = units.withColumn("mass", F.when(drawn, F.col("size")).otherwise(0.0))
    settled.append(units)
    taken = F.col("repeats") * F.col("size") + F.round("mass")
    return (
        union_all(settled)
        .join(plan, same)
        .select(
            "source",
            "doc_id",
            *keep,
            F.col("size").cast("bigint").alias("size"),
            "source_size",
            "target",
            taken.cast("bigint").alias("taken"),
        )
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 5, 2, 1 in turn."""
    mixed = mix(read_table(spark, data_dir, "documents"), [5, 2, 1])
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
