"""Reviews, the learned verdict filter and the approximate statistics."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cooccur.plans import approx, model, reviews
from cooccur.plans.collocations import CollocationJob
from cooccur.sources import schemas


def _reviews(spark, rows):
    # Made-up reviews of made-up pairs.
    return spark.createDataFrame(rows, schemas.PAIR_REVIEWS)


def test_latest_verdict_is_trimmed_lower_cased_and_skips_pending(spark):
    t = datetime(2026, 6, 1)
    rows = [
        (1, "eng", 199, "tea ", "cup", " Good", "noun", "r1", t, None),
        (2, "eng", 199, "tea", "cup", "BAD ", "noun", "r2", t + timedelta(days=1), None),
        (3, "eng", 199, "tea", "cup", None, None, "r3", t + timedelta(days=2), None),
        (4, "eng", 199, "tea", "cup", "good", "name", "r1", t + timedelta(days=1), None),
    ]
    latest = reviews.latest_reviews(_reviews(spark, rows)).collect()
    assert len(latest) == 1
    row = latest[0]
    # Reviews 2 and 4 tie on time; the larger id wins.  The pending review is ignored.
    assert (row.w1, row.verdict, row.reviewer, row.category, row.reviews) == ("tea", "good", "r1", "name", 3)


def test_verdict_model_beats_chance_on_held_out_pairs(spark):
    rng = random.Random(7)
    scored_rows, review_rows = [], []
    t = datetime(2026, 6, 1)
    for i in range(400):
        good = i % 2 == 0
        w1 = f"word{i}" if good else str(1000 + i)
        w2 = f"mate{i}"
        c1, c2 = rng.randint(50, 500), rng.randint(50, 500)
        c12 = min(c1, c2) // (2 if good else 40) + 1
        n = 1_000_000
        llr = 2 * c12 * math.log(c12 * n / (c1 * c2)) if c12 * n > c1 * c2 else 0.0
        scored_rows.append(("eng", 199, w1, w2, c1, c2, c12, n, llr))
        review_rows.append((i, "eng", 199, w1, w2, "good" if good else "bad", None, "r1", t, None))
    scored = spark.createDataFrame(
        scored_rows, "corpus string, decade int, w1 string, w2 string, c1 bigint, c2 bigint, c12 bigint, n bigint, llr double"
    )
    trained = model.train_verdict_model(_reviews(spark, review_rows), scored)
    assert trained.holdout_accuracy is not None and trained.holdout_accuracy >= 0.8
    assert trained.holdout_auc >= 0.8
    scored_out = trained.score(scored).where(F.col("p_good").isNull()).count()
    assert scored_out == 0


def test_approximate_counts_stay_within_their_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    job = CollocationJob.from_folder(spark, folder)
    exact_words = {
        (r.corpus, r.decade): r.cnt
        for r in job.kept_unigrams.groupBy("corpus", "decade").agg(F.countDistinct("word").alias("cnt")).collect()
    }
    for r in approx.approx_vocabulary_size_per_decade(spark, folder).collect():
        exact = exact_words[(r.corpus, r.decade)]
        assert abs(r.words_est - exact) <= 0.05 * exact + 1
    exact_pairs = {
        (r.corpus, r.decade): r.cnt
        for r in job.kept_pairs.groupBy("corpus", "decade").agg(F.countDistinct("w1", "w2").alias("cnt")).collect()
    }
    got = approx.approx_distinct_pairs_per_decade(spark, folder).collect()
    assert {(r.corpus, r.decade) for r in got} == set(exact_pairs)
    for r in got:
        exact = exact_pairs[(r.corpus, r.decade)]
        assert abs(r.pairs_est - exact) <= 0.05 * exact + 1


def test_approximate_quantiles_are_scores_near_the_exact_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = {}
    for r in CollocationJob.from_folder(spark, folder).scored.select("corpus", "decade", "llr").collect():
        scores.setdefault((r.corpus, r.decade), []).append(r.llr)
    for r in approx.approx_score_quantiles(spark, folder).collect():
        values = sorted(scores[(r.corpus, r.decade)])
        m = len(values)
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.corpus, r.decade, q)
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * m + 1e-9
