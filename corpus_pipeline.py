"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes the documents the one before kept, written to the shared folder
and read back, so that a failure repeats one stage and not the whole run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.llm.common import read_table, store
from cooccur.llm.decontamination import find_benchmark_text
from cooccur.llm.mixing import mix
from cooccur.llm.sharding import assign_shards
from cooccur.llm.simhash import near_duplicates
from cooccur.llm.toxicity import learn_toxicity, toxicity_column

WEIGHTS = [5, 2, 1]
SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below one half."""
    network = learn_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return docs.where(toxicity_column(F.col("text"), network) < 0.5)


def number(docs: DataFrame) -> DataFrame:
    """Documents with a number of their row, ``_row``, which is fixed once stored.

    It tells apart copies of a document and documents without a doc_id."""
    return store(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id,
    or any if none has one."""
    numbered = number(docs)
    rows = numbered.select(F.col("_row").alias("doc_id"), "text", F.col("doc_id").alias("_own_id"))
    order = F.struct(F.col("_own_id").isNull(), "_own_id", F.col("doc_id").alias("_row"))
    first = near_duplicates(rows, keep=["_own_id"]).groupBy("component_id").agg(F.min(order).alias("first"))
    return numbered.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    # A column of the documents' own that is called ``found`` steps aside for the search.
    found = find_benchmark_text(docs.withColumnRenamed("found", "_own_found"), benchmark)
    clean = found.where(F.size("found.spans") == 0).drop("found")
    return clean.withColumnRenamed("_own_found", "found").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row as often as the mix takes it, always with its whole text."""
    numbered = number(docs)
    # Draws depend on what a row holds and not on its number, so that reruns give the same mix.
    rows = numbered.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", "source", "_row")
    plan = mix(rows, WEIGHTS, whole=True, keep=["_row"]).where("taken > 0")
    plan = plan.select("_row", F.expr("cast(taken / size as int)").alias("_mix_copies"))
    taken = numbered.join(plan, "_row").withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
    return taken.select(docs.columns)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their place in it, which replace columns of
    the documents' own called ``shard`` and ``slot``."""
    numbered = number(docs.drop("shard", "slot"))
    placed = assign_shards(numbered.select("doc_id", "text", "_row"), SHARDS, keep=["_row"])
    return numbered.join(placed.select("_row", "shard", "slot"), "_row").drop("_row")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
