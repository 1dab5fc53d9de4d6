"""Corpus files as delivered: SequenceFiles, text lines and stop-list files."""

from __future__ import annotations

import pytest

from cooccur.operators import prepare


def test_failing_parse_stops_at_a_malformed_record(spark, scratch):
    from tests.conftest import record_rows, records

    df = records(spark, record_rows(["tea\t1990\t3\t1\t1", "tea\t1990\tmany\t1\t1"]))
    assert prepare.parse_records(df, 1, on_error="drop").count() == 1
    with pytest.raises(Exception, match="malformed record"):
        prepare.parse_records(df, 1, on_error="fail").collect()
