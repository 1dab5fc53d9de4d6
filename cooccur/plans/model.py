"""A learned filter for extracted pairs, trained on the manual reviews.

Reviewers mark pairs as good collocations or bad ones (names, numbers,
symbols, function words...).  A logistic regression over count statistics
and word-shape features of each pair predicts the chance that a reviewer
would call it good; the filtered report drops pairs predicted bad before
ranking.  Training and scoring are Spark ML stages, so both run distributed
and inside the JVM.

Features of a pair (all computed with built-in expressions):

* log counts: ln(1 + c1), ln(1 + c2), ln(1 + c12), ln(1 + n), ln(1 + llr);
* pointwise mutual information ln(c12 * n / (c1 * c2)), 0 when undefined;
* per word: code-point length, all digits, any character that is not a
  letter or combining mark, starts with an upper-case letter;
* whether both words are the same, and whether the pair was scored at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.operators import ranking
from cooccur.plans.collocations import DEFAULT_K, CollocationJob
from cooccur.plans.reviews import PAIR_KEY, latest_reviews, only_reviewed
from cooccur.sources import tables

GOOD_THRESHOLD = 0.5
# Share of reviewed pairs held out (by a hash of the pair) to measure accuracy.
HOLDOUT_SHARE = 0.2


def _word_features(word: Column, prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}_len": F.length(word).cast("double"),
        f"{prefix}_digits": word.rlike(r"^[0-9]+$").cast("double"),
        f"{prefix}_symbol": word.rlike(r"[^\p{L}\p{M}]").cast("double"),
        f"{prefix}_upper": word.rlike(r"^\p{Lu}").cast("double"),
    }


def pair_features(pairs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Adds the feature columns to rows holding w1, w2 and (possibly null)
    c1, c2, c12, n, llr; returns the frame and the feature names."""

    def log1p(name: str) -> Column:
        return F.log1p(F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)))

    pmi = F.log(
        F.try_divide(
            F.col("c12").cast("double") * F.col("n").cast("double"),
            F.col("c1").cast("double") * F.col("c2").cast("double"),
        )
    )
    columns = {
        "f_c1": log1p("c1"),
        "f_c2": log1p("c2"),
        "f_c12": log1p("c12"),
        "f_n": log1p("n"),
        "f_llr": log1p("llr"),
        "f_pmi": F.coalesce(F.when(F.col("c12") > 0, pmi), F.lit(0.0)),
        "f_same": (F.col("w1") == F.col("w2")).cast("double"),
        "f_scored": F.col("llr").isNotNull().cast("double"),
        **_word_features(F.col("w1"), "f_w1"),
        **_word_features(F.col("w2"), "f_w2"),
    }
    out = pairs.select("*", *[expr.alias(name) for name, expr in columns.items()])
    return out, list(columns)


def labelled_pairs(reviews: DataFrame, scored: DataFrame) -> DataFrame:
    """Every pair with a current verdict, its counts where it was scored, and
    label 1.0 for 'good'."""
    latest = latest_reviews(reviews).select(*PAIR_KEY, "verdict")
    joined = latest.join(only_reviewed(scored, latest), PAIR_KEY, "left")
    return joined.withColumn("label", (F.col("verdict") == "good").cast("double"))


def _holdout() -> Column:
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in PAIR_KEY]), F.lit(1000))
    return bucket < int(HOLDOUT_SHARE * 1000)


@dataclass
class VerdictModel:
    model: PipelineModel
    features: list[str]
    holdout_auc: float | None
    holdout_accuracy: float | None

    def score(self, pairs: DataFrame) -> DataFrame:
        """Adds p_good and predicted_good to rows of scored pairs."""
        featured, _ = pair_features(pairs)
        scored = self.model.transform(featured)
        p_good = F.get(vector_to_array(F.col("probability")), 1)
        return scored.select(*pairs.columns, p_good.alias("p_good")).withColumn(
            "predicted_good", F.col("p_good") >= GOOD_THRESHOLD
        )


def train_verdict_model(reviews: DataFrame, scored: DataFrame) -> VerdictModel:
    """Fit the filter on the reviewed pairs outside the held-out share and
    measure it on the rest; the returned model is refitted on all of them."""
    labelled, names = pair_features(labelled_pairs(reviews, scored))
    # One row per reviewed pair: small, and read by every fitting pass.
    labelled = labelled.persist()
    assembler = VectorAssembler(inputCols=names, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    pipeline = Pipeline(stages=[assembler, scaler, lr])
    held = labelled.where(_holdout())
    train = labelled.where(~_holdout())
    auc = accuracy = None
    if train.select("label").distinct().count() == 2 and held.limit(1).count() == 1:
        fitted = pipeline.fit(train)
        predicted = fitted.transform(held)
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(predicted)
        accuracy = predicted.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    try:
        model = pipeline.fit(labelled)
    finally:
        labelled.unpersist()
    return VerdictModel(model, names, auc, accuracy)


def review_verdict_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the verdict filter from the reviews and score every pair of the
    collocation report with its probability of being judged good."""
    job = CollocationJob.from_folder(spark, data_dir)
    model = train_verdict_model(tables.pair_reviews(spark, data_dir), job.shared_scores)
    return model.score(ranking.report(job.shared_scores, job.k)).select(
        "corpus", "decade", "rank", "w1", "w2", "llr", "p_good", "predicted_good"
    )


def filtered_report(model: VerdictModel, scored: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top ``k`` of the scored pairs per corpus and decade that the model calls good."""
    kept = model.score(scored).where(F.col("predicted_good"))
    return ranking.best_pairs(kept, k).select(*ranking.REPORT_COLUMNS, "p_good")


def filtered_collocation_report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top k pairs per corpus and decade after removing pairs the learned
    filter predicts to be bad."""
    job = CollocationJob.from_folder(spark, data_dir)
    model = train_verdict_model(tables.pair_reviews(spark, data_dir), job.shared_scores)
    return filtered_report(model, job.shared_scores, k)
