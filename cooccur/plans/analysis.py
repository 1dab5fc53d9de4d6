"""Analyses over the stages of the collocation job: corpus profiles, word
frequencies, score distributions, report comparisons and data checks.

All of them are aggregations, semi/anti joins or bounded top-k windows over
the job's tables; none gathers an unbounded group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cooccur.functions.scoring import ranking_score
from cooccur.functions.text import code_points, without_spaces
from cooccur.operators import counts, prepare, ranking
from cooccur.operators.sizing import side_table
from cooccur.plans import storage
from cooccur.plans.collocations import CollocationJob


def _job(spark: SparkSession, data_dir: str) -> CollocationJob:
    return CollocationJob.from_folder(spark, data_dir)


def _top(df: DataFrame, partition: list[str], order: list, k: int, name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group; the filter on the window lets
    Spark limit each group before the shuffle."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)


# ---- stage tables as queries ---------------------------------------------------


def pair_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """p, p1 and p2 of every scored pair."""
    return ranking.pair_probabilities(_job(spark, data_dir).scored)


def pair_scores_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal product-form score beside the stable one for every pair."""
    return ranking.product_scores(_job(spark, data_dir).scored)


def clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product-form score with undefined values flagged and set to 0."""
    return ranking.clean_scores(_job(spark, data_dir).scored)


def orphan_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted pairs the joins drop because a word has no word count."""
    job = _job(spark, data_dir)
    return counts.orphan_pairs(job.pair_counts, job.shared_word_counts)


def inconsistent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pairs whose counts contradict each other (a negative cell)."""
    scored = _job(spark, data_dir).scored
    c1, c2, c12, n = (F.col(c) for c in ("c1", "c2", "c12", "n"))
    reason = (
        F.when(c12 > c1, F.lit("c12_above_c1"))
        .when(c12 > c2, F.lit("c12_above_c2"))
        .when(c1 + c2 - c12 > n, F.lit("cells_exceed_n"))
    )
    return scored.select("corpus", "decade", "w1", "w2", "c1", "c2", "c12", "n", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# ---- profiles ---------------------------------------------------------------------


def decade_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per corpus and decade with the rows at every step of the job.

    Each valid record is flagged kept or not in the same pass that counts it
    (stop entries attached with a left join on the broadcast stop list).  The
    stored word and pair counts give the other steps.  The per-decade rows are
    stacked and summed."""
    job = _job(spark, data_dir)
    metrics = ["uni_valid", "uni_kept", "n", "words", "bi_valid", "bi_kept", "pairs", "scored"]

    def stop_flag(df: DataFrame, key, name: str) -> DataFrame:
        listed = job.stopwords.select("corpus", F.col("word").alias("_key"), F.lit(True).alias(name))
        return df.withColumn("_key", key).join(listed, ["corpus", "_key"], "left").drop("_key")

    def stacked(df: DataFrame, **sums) -> DataFrame:
        grouped = df.groupBy("corpus", "decade").agg(*[F.sum(v).alias(k) for k, v in sums.items()])
        return grouped.select(
            "corpus", "decade", *[(F.col(m) if m in sums else F.lit(0)).cast("bigint").alias(m) for m in metrics]
        )

    one = F.lit(1)
    t = without_spaces(F.col("ngram"))
    uni = stop_flag(prepare.with_decade(job.valid_unigrams), F.lower(t), "_stop")
    uni_kept = (code_points(t) >= prepare.MIN_WORD_LENGTH) & F.col("_stop").isNull()
    uni_part = stacked(
        uni,
        uni_valid=one,
        uni_kept=uni_kept.cast("bigint"),
        n=F.when(uni_kept, F.col("occurrences")).otherwise(F.lit(0)),
    )
    split = prepare.with_decade(prepare.split_bigrams(job.valid_bigrams, keep_others=True))
    split = stop_flag(stop_flag(split, F.lower(F.col("w1")), "_stop1"), F.lower(F.col("w2")), "_stop2")
    bi_kept = (
        F.col("w1").isNotNull()
        & (code_points(F.col("w1")) >= prepare.MIN_WORD_LENGTH)
        & (code_points(F.col("w2")) >= prepare.MIN_WORD_LENGTH)
        & F.col("_stop1").isNull()
        & F.col("_stop2").isNull()
    )
    word_counts = job.shared_word_counts
    pair_counts = job.pair_counts.checkpoint()
    joined = counts.attach_first_count(pair_counts, job.word_counts_with_totals)
    parts = [
        uni_part,
        stacked(word_counts, words=one),
        stacked(split, bi_valid=one, bi_kept=bi_kept.cast("bigint")),
        stacked(pair_counts, pairs=one),
        stacked(counts.attach_second_count(joined, word_counts), scored=one),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    profile = union.groupBy("corpus", "decade").agg(*[F.sum(m).alias(m) for m in metrics])
    valid_any = (F.col("uni_valid") > 0) | (F.col("bi_valid") > 0)
    return profile.where(valid_any).select("corpus", "decade", *metrics)


def frequent_words_per_decade(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent kept words of every corpus and decade, with their
    share of the decade total."""
    wc = _job(spark, data_dir).word_counts_with_totals
    top = _top(wc, ["corpus", "decade"], [F.desc("c"), F.asc("word")], k)
    return top.select("corpus", "decade", "rank", "word", "c", F.try_divide("c", "n").alias("share"))


def stopword_token_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each decade's tokens (of 1-grams long enough to test) that
    the stop list removes."""
    job = _job(spark, data_dir)
    valid = prepare.with_decade(job.valid_unigrams)
    t = without_spaces(F.col("ngram"))
    tested = valid.where(code_points(t) >= prepare.MIN_WORD_LENGTH).withColumn("_stop_key", F.lower(t))
    stops = job.stopwords.select("corpus", F.col("word").alias("_stop_key"), F.lit(True).alias("_is_stop"))
    flagged = tested.join(stops, ["corpus", "_stop_key"], "left")
    return (
        flagged.groupBy("corpus", "decade")
        .agg(
            F.sum("occurrences").alias("tokens"),
            F.sum(F.when(F.col("_is_stop"), F.col("occurrences")).otherwise(F.lit(0))).alias("stop_tokens"),
        )
        .select(
            "corpus",
            "decade",
            "tokens",
            "stop_tokens",
            F.when(F.col("tokens") != 0, F.col("stop_tokens") / F.col("tokens")).alias("share"),
        )
    )


def word_frequency_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly count of every kept word and its share of the year's kept tokens."""
    kept = _job(spark, data_dir).kept_unigrams
    per_word = storage.checkpointed(kept.groupBy("corpus", "year", "word").agg(F.sum("occurrences").alias("c")))
    per_year = per_word.groupBy("corpus", "year").agg(F.sum("c").alias("_year_total"))
    return per_word.join(side_table(per_year), ["corpus", "year"], "inner").select(
        "corpus", "year", "word", "c", F.try_divide("c", "_year_total").alias("share")
    )


def yearly_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept records and tokens per corpus and year."""
    kept = _job(spark, data_dir).kept_unigrams
    return kept.groupBy("corpus", "year").agg(
        F.count(F.lit(1)).alias("records"), F.sum("occurrences").alias("tokens")
    )


def word_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last decade of every kept word, its number of decades and
    its total count."""
    wc = _job(spark, data_dir).word_counts
    return wc.groupBy("corpus", "word").agg(
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
        F.count(F.lit(1)).alias("decades"),
        F.sum("c").alias("total"),
    )


def rising_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per corpus and decade, the k words whose share of the text grew most
    since the previous decade (a word absent there had share 0)."""
    job = _job(spark, data_dir)
    wc = job.word_counts_with_totals.withColumn("share", F.try_divide("c", "n"))
    previous = wc.select(
        "corpus", (F.col("decade") + 1).alias("decade"), "word", F.col("share").alias("prev_share")
    )
    has_previous = side_table(job.totals.select("corpus", (F.col("decade") + 1).alias("decade")))
    current = wc.join(has_previous, ["corpus", "decade"], "left_semi")
    changed = current.join(previous, ["corpus", "decade", "word"], "left").select(
        "corpus",
        "decade",
        "word",
        "share",
        F.coalesce("prev_share", F.lit(0.0)).alias("prev_share"),
    ).withColumn("change", F.col("share") - F.col("prev_share"))
    top = _top(changed, ["corpus", "decade"], [F.desc("change"), F.asc("word")], k)
    return top.select("corpus", "decade", "rank", "word", "share", "prev_share", "change")


def pair_rows_by_first_word(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Skew profile: the k first words carrying most 2-gram records per corpus.

    The per-word counts are pre-aggregated on the map side, so a hot first
    word costs one row per task before the shuffle."""
    split = _job(spark, data_dir).split_bigrams
    per_word = split.groupBy("corpus", "w1").agg(
        F.count(F.lit(1)).alias("records"), F.sum("occurrences").alias("occurrences")
    )
    storage.work_root(spark)
    per_word = per_word.checkpoint()
    per_corpus = per_word.groupBy("corpus").agg(F.sum("records").alias("_all"))
    top = _top(per_word, ["corpus"], [F.desc("records"), F.asc("w1")], k)
    return top.join(side_table(per_corpus), ["corpus"], "inner").select(
        "corpus", "rank", "w1", "records", F.try_divide("records", "_all").alias("share"), "occurrences"
    )


def case_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs counted apart only because of letter case, per corpus and decade."""
    pc = _job(spark, data_dir).pair_counts
    return (
        pc.groupBy("corpus", "decade", F.lower("w1").alias("lw1"), F.lower("w2").alias("lw2"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("c12").alias("c12_total"))
        .where(F.col("variants") >= 2)
    )


def stopword_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop entry with how often it is listed, whether it can ever
    match a tested word, and how many valid 1-gram records it removes."""
    job = _job(spark, data_dir)
    entries = job.stopword_lines.select("corpus", F.translate("line", "\r", "").alias("word"))
    listed = entries.groupBy("corpus", "word").agg(F.count(F.lit(1)).alias("listed"))
    word = F.col("word")
    dead = (word != F.lower(word)) | word.contains(" ") | word.contains("\t") | (code_points(word) < 2)
    t = without_spaces(F.col("ngram"))
    tested = job.valid_unigrams.where(code_points(t) >= prepare.MIN_WORD_LENGTH).select(
        "corpus", F.lower(t).alias("word")
    )
    removed = tested.join(job.stopwords, ["corpus", "word"], "left_semi").groupBy("corpus", "word").agg(
        F.count(F.lit(1)).alias("removed_records")
    )
    return listed.join(removed, ["corpus", "word"], "left").select(
        "corpus",
        "word",
        "listed",
        dead.alias("dead"),
        F.coalesce("removed_records", F.lit(0).cast("bigint")).alias("removed_records"),
    )


# ---- scores -------------------------------------------------------------------


def pair_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pairs per corpus, decade and doubling bin floor(log2(1 + llr))."""
    scored = _job(spark, data_dir).scored
    bin_ = F.floor(F.log2(F.lit(1.0) + F.col("llr"))).cast("int")
    return scored.groupBy("corpus", "decade", bin_.alias("bin")).agg(F.count(F.lit(1)).alias("pairs"))


def self_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k best-scoring reduplicated pairs (w1 = w2) per corpus and decade."""
    scored = _job(spark, data_dir).scored.where(F.col("w1") == F.col("w2"))
    top = _top(scored, ["corpus", "decade"], [F.desc(ranking_score(F.col("llr"))), F.asc("w1"), F.asc("w2")], k)
    return top.select("corpus", "decade", "rank", F.col("w1").alias("word"), "c1", "c12", "n", "llr")


def symmetric_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs scored in both word orders, both scores side by side.

    Both orders share one unordered key, so a single grouping pass brings
    them together without a self-join."""
    scored = _job(spark, data_dir).scored.where(F.col("w1") != F.col("w2"))
    forward = F.col("w1") < F.col("w2")
    grouped = scored.groupBy(
        "corpus", "decade", F.least("w1", "w2").alias("lo"), F.greatest("w1", "w2").alias("hi")
    ).agg(
        F.max(F.when(forward, F.col("llr"))).alias("llr_forward"),
        F.max(F.when(~forward, F.col("llr"))).alias("llr_reverse"),
        F.max(F.when(forward, F.col("c12"))).alias("c12_forward"),
        F.max(F.when(~forward, F.col("c12"))).alias("c12_reverse"),
    )
    return grouped.where(F.col("c12_forward").isNotNull() & F.col("c12_reverse").isNotNull()).select(
        "corpus",
        "decade",
        F.col("lo").alias("w1"),
        F.col("hi").alias("w2"),
        "llr_forward",
        "llr_reverse",
        "c12_forward",
        "c12_reverse",
    )


def top_partners_of_word(spark: SparkSession, data_dir: str, word: str | None = None, k: int = 10) -> DataFrame:
    """For one first word, its k best-scoring second words in every decade of
    the 'eng' corpus.  By default the word is the first word carrying the
    most valid 'eng' 2-gram records (ties: smallest)."""
    job = _job(spark, data_dir)
    if word is None:
        word = busiest_first_word(job, "eng")
    rows = job.scored.where((F.col("corpus") == "eng") & (F.col("w1") == F.lit(word)))
    top = _top(rows, ["corpus", "decade"], [F.desc(ranking_score(F.col("llr"))), F.asc("w1"), F.asc("w2")], k)
    return top.select("corpus", "decade", "rank", "w1", "w2", "c12", "llr")


# ---- report comparisons ------------------------------------------------------


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).report


def collocation_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs listed in the top 100 of at least two decades."""
    report = _report(spark, data_dir)
    return (
        report.groupBy("corpus", "w1", "w2")
        .agg(
            F.count(F.lit(1)).alias("decades"),
            F.min("decade").alias("first_decade"),
            F.max("decade").alias("last_decade"),
            F.min("rank").alias("best_rank"),
        )
        .where(F.col("decades") >= 2)
    )


def _stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report checkpointed, for queries that read it twice; it is short, and
    its pairs are then counted and scored once."""
    storage.work_root(spark)
    return _report(spark, data_dir).checkpoint(eager=True)


def collocation_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movement of pairs listed in two consecutive decades."""
    report = _stored_report(spark, data_dir)
    previous = report.select(
        "corpus", (F.col("decade") + 1).alias("decade"), "w1", "w2", F.col("rank").alias("prev_rank")
    )
    return report.join(previous, ["corpus", "decade", "w1", "w2"], "inner").select(
        "corpus", "decade", "w1", "w2", "prev_rank", "rank", (F.col("prev_rank") - F.col("rank")).alias("change")
    )


def new_collocations_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed pairs that were not listed in the previous decade."""
    report = _stored_report(spark, data_dir)
    previous = report.select("corpus", (F.col("decade") + 1).alias("decade"), "w1", "w2")
    return report.join(previous, ["corpus", "decade", "w1", "w2"], "left_anti").select(
        "corpus", "decade", "w1", "w2", "rank", "llr"
    )


def score_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus and decade, how many listed pairs the product-form score
    loses to zero, and the largest difference among the others."""
    report = _report(spark, data_dir)
    rows = ranking.product_scores(report)
    zeroed = (F.col("llr_product") == 0) & (F.col("llr") > 0)
    return rows.groupBy("corpus", "decade").agg(
        F.count(F.lit(1)).alias("listed"),
        F.sum(zeroed.cast("bigint")).alias("zeroed"),
        F.coalesce(F.max(F.when(~zeroed, F.abs(F.col("llr_product") - F.col("llr")))), F.lit(0.0)).alias(
            "max_abs_diff"
        ),
    )



def pair_score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How steady a listed pair's association is across decades.

    For every pair in the top 100 of at least two decades of a corpus: the
    number of decades listed, the span from first to last listed decade, the
    mean, smallest and largest score, the sample standard deviation of the
    score and the mean rank.  Lasting collocations have many listed decades
    and a small spread; one-decade spikes never reach this table."""
    report = _report(spark, data_dir)
    return (
        report.groupBy("corpus", "w1", "w2")
        .agg(
            F.count(F.lit(1)).alias("decades"),
            (F.max("decade") - F.min("decade") + 1).alias("span"),
            F.avg("llr").alias("mean_llr"),
            F.min("llr").alias("min_llr"),
            F.max("llr").alias("max_llr"),
            F.stddev_samp("llr").alias("stddev_llr"),
            F.avg("rank").alias("mean_rank"),
        )
        .where(F.col("decades") >= 2)
    )


def busiest_first_word(job: CollocationJob, corpus: str = "eng") -> str | None:
    """The first word carrying the most valid 2-gram records of a corpus
    (ties: smallest by code point); one small aggregation, one value back."""
    busiest = (
        job.split_bigrams.where(F.col("corpus") == corpus)
        .groupBy("w1")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.asc("w1"))
        .limit(1)
        .collect()
    )
    return busiest[0]["w1"] if busiest else None


def word_association_profile(
    spark: SparkSession, data_dir: str, word: str | None = None, corpus: str = "eng", k: int = 10
) -> DataFrame:
    """A word's strongest partners on both sides, per decade.

    side 'right' ranks the pairs (word, partner), side 'left' the pairs
    (partner, word); each side keeps its k best by the report ordering
    (score rounded to six decimals, then the words).  By default the word is
    the busiest first word of the corpus."""
    job = _job(spark, data_dir)
    if word is None:
        word = busiest_first_word(job, corpus)
    first, second = F.col("w1") == F.lit(word), F.col("w2") == F.lit(word)
    scored = job.scored.where((F.col("corpus") == corpus) & (first | second))
    # A pair of the word with itself stands on both sides.
    right = F.when(first, F.struct(F.lit("right").alias("side"), F.col("w2").alias("partner")))
    left = F.when(second, F.struct(F.lit("left").alias("side"), F.col("w1").alias("partner")))
    both = scored.select("corpus", "decade", "w1", "w2", "c12", "llr", F.inline(F.array_compact(F.array(right, left))))
    order = [F.desc(ranking_score(F.col("llr"))), F.asc("w1"), F.asc("w2")]
    top = _top(both, ["corpus", "decade", "side"], order, k)
    return top.select("corpus", "decade", "side", "rank", "partner", "c12", "llr")
