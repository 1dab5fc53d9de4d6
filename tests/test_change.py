"""Report comparison, shifts of meaning, and reports from delivered files."""

from __future__ import annotations

import os

import pytest
from cooccur.plans.collocations import run_collocation_report_from_files
from tests.test_golden import BIGRAMS, EXPECTED, UNIGRAMS, _rows
from tests.conftest import ngram_line

PAIR = "corpus string, decade int, w1 string, w2 string"


def test_report_from_sequence_files(spark, scratch):
    for name, rows in (("uni", UNIGRAMS), ("bi", BIGRAMS)):
        # Keys above 2^31 are written as 64-bit ones.
        pairs = spark.sparkContext.parallelize([(2**33 + i, ngram_line(*row)) for i, row in enumerate(rows)], 2)
        pairs.saveAsNewAPIHadoopFile(
            f"{scratch}/{name}",
            "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
            "org.apache.hadoop.io.LongWritable",
            "org.apache.hadoop.io.Text",
        )
    with open(f"{scratch}/stop.txt", "w", encoding="utf-8", newline="") as out:
        out.write("the\r\nof")
    corpora = {"eng": (f"{scratch}/uni", f"{scratch}/bi", f"{scratch}/stop.txt")}
    found = _rows(run_collocation_report_from_files(spark, corpora, f"{scratch}/out"))
    assert [r[:9] for r in found] == [r[:9] for r in sorted(EXPECTED)]
    with pytest.raises(FileExistsError):
        run_collocation_report_from_files(spark, corpora, f"{scratch}/out")
