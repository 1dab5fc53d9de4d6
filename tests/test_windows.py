"""Sliding windows of decades."""

from conftest import ngram_line, record_rows, records, stop_lines
from cooccur.plans.collocations import CollocationJob
from cooccur.plans.windows import window_report


def test_windows_of_one_decade_are_the_report(spark, data_root):
    job = CollocationJob.from_folder(spark, f"{data_root}/sf0.001")
    one = window_report(job, width=1).drop("end_decade").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, job.report.collect()))


def test_counts_are_summed_over_the_window(spark):
    unigrams = [ngram_line("red", 1900, 5), ngram_line("red", 1930, 7), ngram_line("car", 1910, 4)]
    job = CollocationJob(
        records(spark, record_rows(unigrams)), records(spark, record_rows([ngram_line("red car", 1920, 2)])), stop_lines(spark, ["the"])
    )
    found = [(r["start_decade"], r["end_decade"], r["c1"], r["c2"], r["c12"], r["n"]) for r in window_report(job).collect()]
    assert sorted(found) == [(190, 192, 5, 4, 2, 9), (191, 193, 7, 4, 2, 11)]
