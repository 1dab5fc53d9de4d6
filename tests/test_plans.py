"""Physical plan checks of the main job."""

from __future__ import annotations

import re

import pytest

from cooccur.plans import analysis, windows
from cooccur.plans.collocations import CollocationJob


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_stays_in_the_jvm_and_limits_groups_early(spark, data_root):
    job = CollocationJob.from_folder(spark, f"{data_root}/sf0.01")
    plan = _plan(job.report)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # A partial and a final group limit around the shuffle of the ranking.
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_read_only_the_needed_columns(spark, data_root):
    job = CollocationJob.from_folder(spark, f"{data_root}/sf0.01")
    plan = _plan(job.word_counts)
    assert "ReadSchema: struct<rec_key:bigint,line:string,corpus:string>" in plan
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_profiles_read_the_pairs_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    both_sides = _plan(analysis.word_association_profile(spark, folder, word="any"))
    steps = _plan(analysis.decade_corpus_profile(spark, folder))
    for plan in (both_sides, steps):
        assert len(re.findall(r"Location: InMemoryFileIndex[^\n]*bigram_records", plan)) == 1


def _joins(plan) -> list[list[str]]:
    """For each sort-merge join of a physical plan, what stands below the sorts of its two sides."""
    children = plan.children()
    below = [children.apply(i) for i in range(children.size())]
    if plan.nodeName() == "AdaptiveSparkPlan":
        below = [plan.initialPlan()]
    found = [join for child in below for join in _joins(child)]
    if plan.nodeName() == "SortMergeJoin":
        found.append([child.children().apply(0).nodeName() for child in below])
    return found


@pytest.mark.parametrize(
    "query", [windows.collocations_by_corpus_window, analysis.orphan_pairs]
)
def test_word_joins_shuffle_both_sides(spark, data_root, query):
    """Spark splits the partition of a hot word only if both sides of the join are shuffled."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins = _joins(query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(joins) >= 2
    assert all(side == "Exchange" for join in joins for side in join), joins
