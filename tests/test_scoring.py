"""Score formulas against high-precision arithmetic and known vectors."""

from __future__ import annotations

from decimal import Decimal, getcontext

import pytest
from pyspark.sql import functions as F

from cooccur.functions.scoring import binomial_parameters, excess, g2_score, is_undefined, product_score, zero_if_undefined

getcontext().prec = 60


def g2_exact(c1, c2, c12, n):
    """G-squared from the 2x2 table in 60-digit decimals: 2 * sum O ln(O/E)."""
    cells = [(c12, c1, c2), (c1 - c12, c1, n - c2), (c2 - c12, n - c1, c2), (n - c1 - c2 + c12, n - c1, n - c2)]
    if any(o < 0 for o, _, _ in cells):
        return None
    total = Decimal(0)
    for o, row, col in cells:
        if o == 0:
            continue
        expected = Decimal(row) * Decimal(col) / Decimal(n)
        total += Decimal(o) * (Decimal(o) / expected).ln()
    return float(2 * total)


VECTORS = [
    (10, 10, 1, 100),
    (10, 10, 10, 100),
    (10, 10, 0, 100),
    (100, 10, 10, 100),
    (1000, 70, 5, 1_000_000),
    (1000, 80, 5, 1_000_000),
    (100, 100, 100, 1_000_000),
    (1000, 1000, 500, 1_000_000),
    (50, 40, 30, 100_000_000_000),
    (20_000_000, 10_000_000, 5_000_000, 100_000_000_000),
    (5, 10, 8, 100),
    (0, 10, 3, 100),
    (0, 0, 3, 0),
]


def _scores(spark, vectors, expr):
    df = spark.createDataFrame(vectors, "c1 bigint, c2 bigint, c12 bigint, n bigint")
    cols = [F.col(c) for c in ("c1", "c2", "c12", "n")]
    return [r[0] for r in df.select(expr(*cols)).collect()]


def test_stable_score_matches_high_precision(spark):
    got = _scores(spark, VECTORS, g2_score)
    for vector, value in zip(VECTORS, got):
        expected = g2_exact(*vector)
        if expected is None:
            assert value is None, vector
        else:
            assert value == pytest.approx(expected, rel=1e-12, abs=1e-9), vector


def test_score_properties(spark):
    vectors = [(30, 40, 12, 1000), (40, 30, 12, 1000), (300, 400, 120, 10000), (20, 50, 1, 1000)]
    a, b, scaled, _ = _scores(spark, vectors, g2_score)
    # Symmetric in c1 and c2, and linear in the counts.
    assert a == pytest.approx(b, rel=1e-12)
    assert scaled == pytest.approx(10 * a, rel=1e-9)
    independent = _scores(spark, [(10, 10, 1, 100), (200, 50, 10, 1000)], g2_score)
    assert independent == pytest.approx([0.0, 0.0], abs=1e-9)


def test_product_form_underflows_where_stable_does_not(spark):
    def cleaned(*counts):
        return zero_if_undefined(product_score(*counts))

    got = _scores(spark, VECTORS, cleaned)
    expected = [0.0, 65.016595, 2.226817, 0.0, 33.207379, 0.0, 0.0, 0.0, 1263.346345, 0.0, 0.0, 7.697132, 0.0]
    assert [round(v, 6) for v in got] == pytest.approx(expected, abs=1e-5)


def test_undefined_scores_become_zero(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (None,), (1.5,)], "s double")
    rows = df.select(is_undefined(F.col("s")).alias("u"), zero_if_undefined(F.col("s")).alias("z")).collect()
    assert [r.u for r in rows] == [True, True, True, True, False]
    assert [r.z for r in rows] == [0.0, 0.0, 0.0, 0.0, 1.5]


def test_binomial_parameter_fallbacks(spark):
    df = spark.createDataFrame([(0, 0, 3, 0), (10, 20, 5, 10), (10, 20, 5, 100)], "c1 bigint, c2 bigint, c12 bigint, n bigint")
    p, p1, p2 = binomial_parameters(F.col("c1"), F.col("c2"), F.col("c12"), F.col("n"))
    rows = df.select(p.alias("p"), p1.alias("p1"), p2.alias("p2")).collect()
    assert (rows[0].p, rows[0].p1, rows[0].p2) == (0.5, 0.25, -1.5)
    # n = c1, so p2 falls back to (c2 - c12) / 2.
    assert rows[1].p2 == 7.5
    assert rows[2].p == pytest.approx(0.2) and rows[2].p1 == pytest.approx(0.5)
    assert rows[2].p2 == pytest.approx(15 / 90)


def test_excess_is_exact_on_both_sides_of_64_bits(spark):
    rows = [(3, 5, 2, 4_000_001), (2**31, 2**31 - 1, 2**31 - 3, 2**31 + 1), (2**40, 2**39 + 1, 2**38, 2**41 + 3), (0, 0, 0, 0)]
    table = spark.createDataFrame(rows, "c1 bigint, c2 bigint, c12 bigint, n bigint")
    found = table.select("*", excess(*[table[name] for name in ("c1", "c2", "c12", "n")]).alias("excess")).collect()
    assert {tuple(row)[:4]: row.excess for row in found} == {(c1, c2, c12, n): float(c12 * n - c1 * c2) for c1, c2, c12, n in rows}
