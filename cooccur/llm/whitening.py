"""Whitening of embeddings by a covariance over distinct vectors.

Vectors are rounded down to a grid, and equal ones become one row with their
multiplicity.  The fit weighs a distinct vector by that count, or by one.  Tasks
multiply their centred vectors and pass on one matrix each; its eigenvectors are
found once.  Each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.llm.common import attach, read_table, store

# Entries of an embedding become whole multiples of one part in this many.
GRID = 256
COMPONENTS = 4
# Variance below this share of the largest is rounding, and can't be scaled to one.
LEAST_VARIANCE = 1e-12


class Fit(NamedTuple):
    """Moments of the fitted vectors: ``n`` by weight, sums per dimension, mean and covariance."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray


def on_grid(vector: Column, grid: int) -> Column:
    """Entries times ``grid``, rounded down to whole numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * grid))


def is_usable(vector: Column, grid: int) -> Column:
    """True for vectors with entries that are all finite, and within 62 bits on the grid."""
    fits = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < 2.0**62 / grid), F.lit(False)))
    return F.coalesce(fits & (F.size(vector) > 0), F.lit(False))


def _sums(rows: DataFrame, part: str, values: str, measure) -> np.ndarray:
    """Sum over all tasks of the array that ``measure`` (vectors, weights) makes of a batch."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                found = measure(np.stack(batch[part]), batch["weight"].to_numpy())
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    summed = rows.select(part, "weight").mapInPandas(per_task, f"place int, value {values}")
    found = summed.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("place")["value"].to_numpy()


def fit(rows: DataFrame, part: str, values: str) -> Fit:
    """Moments of the vectors in column ``part`` (entries of type ``values``) by their ``weight``."""
    with_count = lambda x, weight: np.append(weight @ x, weight.sum())
    *sums, n = _sums(rows, part, values, with_count)
    mean = np.array(sums, dtype=float) / float(n)

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = x - mean
        return ((centred * weight[:, None]).T @ centred).ravel()

    covariance = _sums(rows, part, "double", products).reshape(len(mean), -1) / float(n)
    return Fit(int(n), np.array(sums), mean, covariance)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over dimensions of (n * x - sums)^2 per vector, exact; None beyond 64 bits."""
    largest = n * int(np.abs(x).max()) + max(abs(int(s)) for s in sums)
    if largest**2 * x.shape[1] >= 2**63:
        x, sums = x.astype(object), sums.astype(object)
    found = ((n * x - sums) ** 2).sum(axis=1)
    return [int(d) if d < 2**63 else None for d in found]


def whiten(vectors: DataFrame, components: int, grid: int = GRID, by_count: bool = False) -> DataFrame:
    """Whitened ``vectors`` (vec_id, embedding) on their leading principal components.

    Returns vec_id, n (fitted vectors, by weight), deviation (squared distance from the
    mean times n squared, in grid steps, exact; null beyond 64 bits), whitened (an entry
    per component, by falling variance), explained (their shares of the variance) and
    identity_error (how far the covariance of ``whitened`` is from the identity).

    Left out are null and empty vectors, vectors with a null or non-finite entry, and
    those of another length than the most frequent one.  Components without variance are
    left out too; without any, as for a single distinct vector, the result is empty.
    Repeated rows stay."""
    spark = vectors.sparkSession
    usable = vectors.where(is_usable(F.col("embedding"), grid)).select("vec_id", on_grid(F.col("embedding"), grid).alias("x"))
    rows = store(usable, "embeddings")
    distinct = store(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "distinct-embeddings")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"))
    commonest = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    empty = spark.createDataFrame(
        [],
        "vec_id bigint, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double",
    )
    if commonest is None:
        return empty
    weight = F.col("copies") if by_count else F.lit(1).cast("bigint")
    fitted = distinct.where(F.size("x") == commonest["length"]).withColumn("weight", weight)
    found = fit(fitted, "x", "bigint")
    variances, axes = np.linalg.eigh(found.covariance)
    chosen = [k for k in np.argsort(-variances, kind="stable")[:components] if variances[k] > LEAST_VARIANCE * variances.max()]
    if not chosen:
        return empty
    scaled = axes[:, chosen] / np.sqrt(variances[chosen])

    @F.pandas_udf("deviation bigint, whitened array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch) if len(batch) else np.zeros((0, len(scaled)), dtype=np.int64)
            deviation = deviations(x, found.n, found.sums) if len(x) else []
            yield pd.DataFrame({"deviation": pd.array(deviation, dtype="Int64"), "whitened": list((x - found.mean) @ scaled)})

    once = store(fitted.select("x", "copies", "weight", project("x").alias("found")).select("*", "found.*").drop("found"), "whitened")
    error = np.abs(fit(once, "whitened", "double").covariance - np.eye(len(chosen))).max()
    joined = attach(rows, once.drop("weight"), ["x"], "copies", rows.count()).where("whitened is not null")
    return joined.select(
        "vec_id",
        F.lit(found.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(float(variances[k] / np.trace(found.covariance))) for k in chosen]).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading components, a row for each."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = whiten(vectors, COMPONENTS)
    by_component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return found.select("vec_id", "n", "deviation", "identity_error", by_component).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "value.whitened",
        "value.explained",
        "identity_error",
    )
