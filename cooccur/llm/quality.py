"""Text quality by a sparse ensemble of rules.

Trees grown on text statistics give conjunctive rules, one for each path.  A
logistic regression with a lasso penalty keeps the few that matter, and these
become one Spark column expression.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.llm.common import in_fold, read_table, store
from cooccur.llm.labels import labelled_sample

# Labelled documents of each class that the rules are fitted on, at most.
ROWS_PER_CLASS = 4000
TREES = 20
DEPTH = 3
PENALTY = 0.002

# (statistic, "<=" or ">", threshold)
Condition = tuple[str, str, float]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; those of an empty or null text are 0."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, r"\s+"), F.split(text, "\n")
    left = lambda removed: F.length(F.regexp_replace(text, removed, ""))
    return {
        "n_words": F.size(words).cast("double"),
        "word_length": F.length(text) / F.size(words),
        "symbol_share": left(r"[\p{L}\p{M}\p{N}\s.,;:'\"()-]+") / length,
        "capital_share": left(r"\P{Lu}+") / length,
        "digit_share": left(r"\P{N}+") / length,
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": F.length(text) / F.size(lines),
    }


def tree_paths(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Conjunctive rules of all nodes below the roots of the described trees."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(found[2])], found[3], float(found[4]))))
            rules.add(tuple(sorted({condition for _, condition in path})))
        elif "Tree" in line:
            path = []
    return rules


def rule_column(rule: tuple[Condition, ...]) -> Column:
    """1.0 where all conditions hold, else 0.0."""
    holds = F.lit(True)
    for name, sign, threshold in rule:
        holds &= F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold
    return F.when(holds, 1.0).otherwise(0.0)


def fit_rules(sample: DataFrame) -> tuple[float, dict[tuple[Condition, ...], float]]:
    """Intercept and weighted rules from ``sample`` (text, label).

    With labels of one class only there are no rules; without labels the score is one half."""
    names = list(statistics(F.col("text")))
    measured = store(sample.select("label", *[c.alias(n) for n, c in statistics(F.col("text")).items()]), "quality-sample")
    classes = {r["label"]: r["n"] for r in measured.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(classes) < 2:
        return {(): 0.0, (0,): -4.0, (1,): 4.0}[tuple(classes)], {}
    # The sample is bounded, so one task holds it and the fit needs no shuffles.
    rows = VectorAssembler(inputCols=names, outputCol="statistics").transform(measured.coalesce(1)).cache()
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, seed=1).fit(rows)
    rules = sorted(tree_paths(forest.toDebugString, names))
    columns = [rule_column(rule).alias(f"r{n}") for n, rule in enumerate(rules)]
    tested = VectorAssembler(inputCols=[f"r{n}" for n in range(len(rules))], outputCol="rules").transform(
        rows.select("label", *columns)
    )
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, maxIter=60)
    model = lasso.fit(tested.select("label", "rules").cache())
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients.toArray()) if abs(w) > 1e-6}
    return float(model.intercept), weights


def score_quality(docs: DataFrame, intercept: float, rules: dict[tuple[Condition, ...], float]) -> DataFrame:
    """``docs`` (text) with ``quality``, from 0 to 1; an existing column is replaced."""
    kept = [c for c in docs.columns if c != "quality"]
    # The documents travel as one struct, apart from the names of the statistics.
    measured = docs.select(F.struct(*kept).alias("_doc"), *[c.alias(n) for n, c in statistics(F.col("text")).items()])
    total = F.lit(intercept)
    for rule, weight in rules.items():
        total += rule_column(rule) * weight
    return measured.select("_doc.*", (1 / (1 + F.exp(-total))).alias("quality"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one fold in four is held out of learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_rules(labelled_sample(docs, labels, "quality", ~held_out, ROWS_PER_CLASS))
    scored = score_quality(docs, *model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"),
    )
