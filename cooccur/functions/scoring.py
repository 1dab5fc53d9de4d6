"""Log-likelihood ratio of a word pair as column expressions.

For a pair counted c12 times, whose first word occurs c1 times and second word
c2 times among n tokens of a decade, the 2x2 contingency table is

    a = c12            b = c1 - c12
    c = c2 - c12       d = n - c1 - c2 + c12

and Dunning's statistic is G-squared = 2 * sum(O * ln(O / E)).  Writing every
ratio O / E as 1 + x with x = +-D / (row total * column total), where
D = c12 * n - c1 * c2, and evaluating ln(1 + x) with log1p keeps full precision
when O is close to E, which is the usual case for large n.  D is exact: where
c12 * n or c1 * c2 may overflow a 64-bit integer, it is computed in 38-digit
decimals, which take many times as long.  The denominators are products of
doubles.

The literal product-of-powers form is kept for comparison: it takes powers of
probabilities before logarithms and so underflows on frequent words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"
# Two products below this bound and their difference fit into 64 bits.
_FITS = float(1 << 62)


def _dbl(col: Column) -> Column:
    return col.cast("double")


def excess(c1: Column, c2: Column, c12: Column, n: Column) -> Column:
    """c12 * n - c1 * c2 as the nearest double to the exact value."""
    fits = lambda a, b: F.abs(_dbl(a) * _dbl(b)) < _FITS
    wide = c12.cast(_EXACT) * n.cast(_EXACT) - c1.cast(_EXACT) * c2.cast(_EXACT)
    return F.when(fits(c12, n) & fits(c1, c2), _dbl(c12 * n - c1 * c2)).otherwise(_dbl(wide))


def g2_score(c1: Column, c2: Column, c12: Column, n: Column) -> Column:
    """G-squared of the pair's 2x2 table in natural logs.

    A cell that is 0 adds 0.  If any cell is negative the counts contradict
    each other and the result is null (see ``zero_if_undefined``).
    """
    a = c12
    b = c1 - c12
    c = c2 - c12
    d = n - c1 - c2 + c12
    diff = excess(c1, c2, c12, n)
    row1, row2 = _dbl(c1), _dbl(n - c1)
    col1, col2 = _dbl(c2), _dbl(n - c2)

    def term(cell: Column, signed_diff: Column, row: Column, col: Column) -> Column:
        return F.when(cell > 0, _dbl(cell) * F.log1p(signed_diff / (row * col))).otherwise(F.lit(0.0))

    total = (
        term(a, diff, row1, col1)
        + term(b, -diff, row1, col2)
        + term(c, -diff, row2, col1)
        + term(d, diff, row2, col2)
    )
    consistent = (a >= 0) & (b >= 0) & (c >= 0) & (d >= 0)
    return F.when(consistent, F.lit(2.0) * total)


def is_undefined(score: Column) -> Column:
    """True for a null, NaN or infinite score."""
    return score.isNull() | F.isnan(score) | (F.abs(score) == F.lit(float("inf")))


def zero_if_undefined(score: Column) -> Column:
    """The score, or 0.0 when it is null, NaN or infinite."""
    return F.when(is_undefined(score), F.lit(0.0)).otherwise(score)


def ranking_score(score: Column, decimals: int = 6) -> Column:
    """The score rounded for ranking, so that values equal to the stated
    precision tie and are then ordered by the words."""
    return F.round(score, decimals)


def binomial_parameters(c1: Column, c2: Column, c12: Column, n: Column) -> tuple[Column, Column, Column]:
    """(p, p1, p2) of the binomial model behind the score.

    p = c2 / n (0.5 when n = 0); p1 = c12 / c1 (0.25 when c1 = 0);
    p2 = (c2 - c12) / (n - c1), or (c2 - c12) / 2 when n = c1.  Division is in
    double precision and nothing is clipped to [0, 1].
    """
    p = F.when(n == 0, F.lit(0.5)).otherwise(_dbl(c2) / _dbl(n))
    p1 = F.when(c1 == 0, F.lit(0.25)).otherwise(_dbl(c12) / _dbl(c1))
    p2 = F.when(n == c1, _dbl(c2 - c12) / F.lit(2.0)).otherwise(_dbl(c2 - c12) / _dbl(n - c1))
    return p, p1, p2


def _log_likelihood(k: Column, m: Column, x: Column) -> Column:
    """ln(x^k * (1 - x)^(m - k)) with the powers and product in IEEE doubles,
    as the literal formula does; null where the product is not positive."""
    product = F.pow(x, _dbl(k)) * F.pow(F.lit(1.0) - x, _dbl(m - k))
    return F.when(product > 0, F.log(product))


def product_score(c1: Column, c2: Column, c12: Column, n: Column) -> Column:
    """The literal likelihood-ratio formula; null, NaN or infinite where the
    powers underflow or overflow (clean it with ``zero_if_undefined``)."""
    p, p1, p2 = binomial_parameters(c1, c2, c12, n)
    k2, m2 = c2 - c12, n - c1
    return F.lit(-2.0) * (
        _log_likelihood(c12, c1, p)
        + _log_likelihood(k2, m2, p)
        - _log_likelihood(c12, c1, p1)
        - _log_likelihood(k2, m2, p2)
    )
