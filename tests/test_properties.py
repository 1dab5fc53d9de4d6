"""Property checks against brute-force versions written in plain Python."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cooccur.functions.scoring import g2_score, zero_if_undefined
from cooccur.operators import prepare, ranking
from tests.conftest import record_rows, records
from tests.test_scoring import g2_exact

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@st.composite
def tables(draw):
    n = draw(st.integers(min_value=1, max_value=10**12))
    c1 = draw(st.integers(min_value=0, max_value=n))
    c2 = draw(st.integers(min_value=0, max_value=n))
    c12 = draw(st.integers(min_value=0, max_value=min(c1, c2) + 3))
    return c1, c2, c12, n


@SETTINGS
@given(st.lists(tables(), min_size=1, max_size=30))
def test_stable_score_equals_high_precision(spark, vectors):
    df = spark.createDataFrame(vectors, "c1 bigint, c2 bigint, c12 bigint, n bigint")
    cols = [F.col(c) for c in ("c1", "c2", "c12", "n")]
    got = [r[0] for r in df.select(zero_if_undefined(g2_score(*cols))).collect()]
    for vector, value in zip(vectors, got):
        expected = g2_exact(*vector)
        expected = 0.0 if expected is None else expected
        assert abs(value - expected) <= 1e-9 * max(1.0, abs(expected)), vector


def _python_parse(line: str):
    """Plain-Python statement of a valid record line: (ngram, year, count) or None."""
    fields = re.sub(r"\t+\Z", "", line).split("\t")
    if len(fields) != 5:
        return None
    number = re.compile(r"[+-]?[0-9]+")
    if not number.fullmatch(fields[1]) or not number.fullmatch(fields[2]):
        return None
    year, count = int(fields[1]), int(fields[2])
    if not -(2**31) <= year < 2**31 or not -(2**63) <= count < 2**63:
        return None
    return fields[0], year, count


field_text = st.text(alphabet=st.sampled_from(list("ab 1-+\t\r,.9x")), max_size=6)
numbers = st.one_of(st.integers(-(2**65), 2**65).map(str), field_text)


@SETTINGS
@given(st.lists(st.tuples(field_text, numbers, numbers, field_text, field_text, st.sampled_from(["", "\t", "\t\t"])), max_size=30))
def test_parser_agrees_with_a_plain_statement(spark, parts):
    lines = ["\t".join(p[:5]) + p[5] for p in parts]
    df = records(spark, record_rows(lines))
    got = {r.rec_key: (r.ngram, r.year, r.occurrences) for r in prepare.parse_records(df, 1).collect()}
    expected = {i: _python_parse(line) for i, line in enumerate(lines)}
    assert got == {i: v for i, v in expected.items() if v is not None}
    rejected = {r.rec_key for r in prepare.rejected_records(df, 1).collect()}
    assert rejected == {i for i, v in expected.items() if v is None}


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from([190, 191]), st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["x", "y", "z"]),
                  st.sampled_from([0.0, 1.0, 1.0000004, 2.5, 7.0])),
        max_size=40,
        unique_by=lambda t: (t[0], t[1], t[2]),
    ),
    st.integers(min_value=1, max_value=5),
)
def test_top_k_equals_a_sorted_prefix(spark, rows, k):
    data = [("eng", d, w1, w2, 1, 1, 1, 10, llr) for d, w1, w2, llr in rows]
    scored = spark.createDataFrame(
        data, "corpus string, decade int, w1 string, w2 string, c1 bigint, c2 bigint, c12 bigint, n bigint, llr double"
    )
    got = sorted((r.decade, r.rank, r.w1, r.w2) for r in ranking.report(scored, k).collect())
    expected = []
    for decade in {d for d, *_ in rows}:
        group = sorted((r for r in rows if r[0] == decade), key=lambda r: (-round(r[3], 6), r[1], r[2]))
        expected += [(decade, i + 1, r[1], r[2]) for i, r in enumerate(group[:k])]
    assert got == sorted(expected)
