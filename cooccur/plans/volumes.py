"""Jobs over dated volumes of text: the n-gram corpus they make, the decade their
wording points to, and quotations for the collocations.

A volume is scanned page by page, and a page may be scanned again; the newest
scan counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.functions.parsing import evaluate_once
from cooccur.functions.text import decade_of
from cooccur.operators.sizing import shuffle_tasks, side_table
from cooccur.plans import storage
from cooccur.plans.collocations import DEFAULT_K, CollocationJob
from cooccur.sources import stages, tables
from cooccur.sources.documents import tokens

# Tokens quoted on each side of a cited pair.
CONTEXT = 5
# Characters of text whose n-grams a task counts at a time.
TEXT_PER_TASK = 1 << 21


def stated_year(published: Column) -> Column:
    """The year of a volume that states four ASCII digits, spaces around them aside; else null."""
    stated = F.trim(published)
    return F.when(stated.rlike(r"\A[0-9]{4}\z"), stated.try_cast("int"))


def tasks_for(pages: DataFrame) -> int:
    """Tasks that keep the n-grams of each small: they take far more memory than their text."""
    characters = pages.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(pages.sparkSession.sparkContext.defaultParallelism, -(-characters // TEXT_PER_TASK))


def volume_tokens(volumes: DataFrame, pages: DataFrame, tasks: int | None = None) -> DataFrame:
    """(volume_id, page_no, corpus, year, tokens) of the newest scan of every page, in ``tasks`` parts if given.

    ``year`` is null for undated volumes.  A null text has null tokens."""
    newest = pages.groupBy("volume_id", "page_no").agg(F.max_by("text", "page_id").alias("text"))
    dated = volumes.select("volume_id", "corpus", stated_year(F.col("published")).alias("year"))
    texts = newest.join(dated, "volume_id")
    if tasks:
        texts = texts.repartition(tasks, "volume_id", "page_no")
    return evaluate_once(texts, ["volume_id", "page_no", "corpus", "year"], tokens=tokens(F.col("text")))


# ---- n-gram corpus ---------------------------------------------------------------


def _repeats(items: Column) -> Column:
    """Array of (ngram, n): each distinct item of an array without nulls, and how often it is there."""
    # A sorted array has the copies side by side: a run ends where the next one starts.
    starts = lambda found: F.filter(F.sequence(F.lit(1), F.size(found)), lambda i: (i == 1) | (F.get(found, i - 1) != F.get(found, i - 2)))
    lengths = lambda found, at: F.transform(
        at, lambda i, k: F.struct(F.get(found, i - 1).alias("ngram"), (F.coalesce(F.get(at, k + 1), F.size(found) + 1) - i).alias("n"))
    )
    runs = lambda found: F.transform(F.array(starts(found)), lambda at: lengths(found, at))[0]
    none = F.array().cast("array<struct<ngram:string,n:int>>")
    return F.when(F.size(items) > 0, F.transform(F.array(F.sort_array(items)), runs)[0]).otherwise(none)


def ngram_counts(pages: DataFrame, tasks: int) -> DataFrame:
    """(corpus, gram, ngram, year, match_count, page_count, volume_count) of the
    dated ``pages`` with their tokens, a row per page.

    Counts are summed within the page's row, then by volume, then in all, so that an
    n-gram on every page is added up in ``tasks`` tasks and no distinct values are gathered."""
    last = F.greatest(F.size("tokens") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("tokens", 1, last), F.slice("tokens", 2, last), lambda a, b: F.concat_ws(" ", a, b))
    of_length = lambda gram, ngrams: F.struct(F.lit(gram).alias("gram"), _repeats(ngrams).alias("ngrams"))
    grams = F.array(of_length(1, F.col("tokens")), of_length(2, pairs))
    by_gram = pages.where("year is not null").select("volume_id", "corpus", "year", F.inline(grams))
    by_page = by_gram.select("volume_id", "corpus", "year", "gram", F.inline("ngrams")).repartition(tasks, "volume_id", "ngram")
    key = ["corpus", "gram", "ngram", "year"]
    by_volume = by_page.groupBy("volume_id", *key).agg(F.sum("n").alias("match_count"), F.count(F.lit(1)).alias("page_count"))
    return by_volume.groupBy(*key).agg(
        F.sum("match_count").alias("match_count"),
        F.sum("page_count").alias("page_count"),
        F.count(F.lit(1)).alias("volume_count"),
    )


def build_ngram_corpus(volumes: DataFrame, pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the n-gram corpus of the dated volumes and return its stored counts.

    ``output_dir``, which must not exist, gets ``counts`` (typed), ``lines``
    ('ngram<TAB>year<TAB>match_count<TAB>page_count<TAB>volume_count', one folder per
    corpus and gram) and ``undated`` (the volumes left out)."""
    spark = volumes.sparkSession
    storage.require_absent(spark, output_dir)
    volumes.where(stated_year(F.col("published")).isNull()).write.parquet(f"{output_dir}/undated")
    tasks = tasks_for(pages)
    with shuffle_tasks(spark, tasks):
        ngram_counts(volume_tokens(volumes, pages, tasks), tasks).write.parquet(f"{output_dir}/counts")
    counted = spark.read.parquet(f"{output_dir}/counts")
    fields = [F.col(c).cast("string") for c in ("ngram", "year", "match_count", "page_count", "volume_count")]
    lines = counted.select("corpus", "gram", F.concat_ws("\t", *fields).alias("value"))
    lines.write.option("lineSep", stages.LINE_SEPARATOR).partitionBy("corpus", "gram").text(f"{output_dir}/lines")
    return counted


def ngram_corpus_from_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly match, page and volume counts of the 1-grams and 2-grams of all dated volumes."""
    volumes, pages = tables.volumes(spark, data_dir), tables.volume_pages(spark, data_dir)
    return build_ngram_corpus(volumes, pages, storage.new_run_dir(spark, "ngram_corpus"))


def run_volume_report(volumes: DataFrame, pages: DataFrame, stopword_lines: DataFrame, output_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top ``k`` pairs per corpus and decade of the dated volumes, stored and read back.

    ``output_dir``, which must not exist, gets ``ngrams`` (the n-gram corpus, with the
    undated volumes), ``report`` (typed) and ``report_text`` (lines 'decade w1 w2<TAB>llr',
    each decade together, best first)."""
    spark = volumes.sparkSession
    storage.require_absent(spark, output_dir)
    counted = build_ngram_corpus(volumes, pages, f"{output_dir}/ngrams")
    typed = counted.select("gram", "corpus", F.lit(None).cast("bigint").alias("rec_key"), "ngram", "year", F.col("match_count").alias("occurrences"))
    unigrams, bigrams = (typed.where(F.col("gram") == gram).drop("gram") for gram in (1, 2))
    with shuffle_tasks(spark, tasks_for(pages)):
        CollocationJob.from_typed(unigrams, bigrams, stopword_lines, k).report.write.parquet(f"{output_dir}/report")
    stored = spark.read.parquet(f"{output_dir}/report")
    stages.write_report(stored, f"{output_dir}/report_text")
    return stored


def ngram_report_from_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocation report of the dated volumes, from pages to ranked pairs."""
    inputs = [table(spark, data_dir) for table in (tables.volumes, tables.volume_pages, tables.stopword_lines)]
    return run_volume_report(*inputs, storage.new_run_dir(spark, "volume_report"))


# ---- dating by wording -------------------------------------------------------------


def decade_evidence(word_counts: DataFrame) -> DataFrame:
    """(corpus, word, decade, value): what one use of a word says about its decade.

    A word's chance in a decade is the mean of its share there and its share in
    all decades.  The row without a decade holds the logarithm of half the
    overall share; a decade's row holds what its own share adds to that.  A
    decade without the word adds nothing and needs no row."""
    totals = side_table(word_counts.groupBy("corpus", "decade").agg(F.sum("c").alias("n")))
    everything = side_table(totals.groupBy("corpus").agg(F.sum("n").alias("all_n")))
    overall = word_counts.groupBy("corpus", "word").agg(F.sum("c").alias("all_c")).where("all_c > 0")
    overall = overall.join(everything, "corpus").withColumn("share", F.col("all_c") / F.col("all_n"))
    own_share = F.coalesce(F.try_divide("c", "n"), F.lit(0.0))
    by_decade = word_counts.join(totals, ["corpus", "decade"]).join(overall, ["corpus", "word"])
    return by_decade.select("corpus", "word", "decade", F.log1p(own_share / F.col("share")).alias("value")).unionByName(
        overall.select("corpus", "word", F.lit(None).cast("int").alias("decade"), F.log(0.5 * F.col("share")).alias("value"))
    )


def estimate_decades(volumes: DataFrame, pages: DataFrame, word_counts: DataFrame) -> DataFrame:
    """The decade of ``word_counts`` (corpus, decade, word, c) that each volume's words
    fit best: volume_id, corpus, stated_decade, tokens, decade, mean_score.

    ``tokens`` counts the words known in the corpus; without any, decade and
    mean_score are null.  Of equal decades the earliest is taken."""
    words = volume_tokens(volumes, pages).select("volume_id", "corpus", F.explode("tokens").alias("word"))
    used = words.groupBy("volume_id", "corpus", "word").agg(F.count(F.lit(1)).alias("times"))
    summed = (
        used.join(decade_evidence(word_counts), ["corpus", "word"])
        .groupBy("volume_id", "decade")
        .agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.col("value")).alias("value"))
    )
    overall = F.col("decade").isNull()
    best = F.max(F.when(~overall, F.struct("value", (-F.col("decade")).alias("order"))))
    found = summed.groupBy("volume_id").agg(
        F.max(F.when(overall, F.col("times"))).alias("tokens"),
        F.max(F.when(overall, F.col("value"))).alias("base"),
        best.alias("best"),
    )
    return volumes.join(found, "volume_id", "left").select(
        "volume_id",
        "corpus",
        decade_of(stated_year(F.col("published"))).alias("stated_decade"),
        F.coalesce("tokens", F.lit(0).cast("bigint")).alias("tokens"),
        (-F.col("best.order")).alias("decade"),
        ((F.col("base") + F.col("best.value")) / F.col("tokens")).alias("mean_score"),
    )


def volume_decade_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decade that every volume's wording points to, beside the one it states."""
    job = CollocationJob.from_folder(spark, data_dir)
    return estimate_decades(tables.volumes(spark, data_dir), tables.volume_pages(spark, data_dir), job.shared_word_counts)


# ---- quotations ----------------------------------------------------------------------


def cite_pairs(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Uses of ``pairs`` (corpus, w1, w2) in dated ``pages`` with their tokens, and the
    earliest quotation: citations, volumes, year, volume_id, page_no, quote.

    Pairs without a use have counts of 0 and nulls."""
    first = lambda i: F.greatest(i - CONTEXT, F.lit(1))
    places = F.transform(
        F.sequence(F.lit(1), F.size("tokens") - 1),
        lambda i: F.struct(
            i.alias("place"),
            F.get("tokens", i - 1).alias("w1"),
            F.get("tokens", i).alias("w2"),
            F.slice("tokens", first(i), i + CONTEXT + 2 - first(i)).alias("context"),
        ),
    )
    key = ["corpus", "w1", "w2"]
    uses = pages.where("year is not null and size(tokens) > 1").select("corpus", "year", "volume_id", "page_no", F.inline(places))
    earliest = F.struct("year", "volume_id", "page_no", "place", F.array_join("context", " ").alias("quote"))
    by_volume = (
        uses.join(pairs, key).groupBy("volume_id", *key).agg(F.count(F.lit(1)).alias("n"), F.min(earliest).alias("earliest"))
    )
    cited = by_volume.groupBy(*key).agg(
        F.sum("n").alias("citations"), F.count(F.lit(1)).alias("volumes"), F.min("earliest").alias("earliest")
    )
    zero = F.lit(0).cast("bigint")
    return pairs.join(cited, key, "left").select(
        *key,
        F.coalesce("citations", zero).alias("citations"),
        F.coalesce("volumes", zero).alias("volumes"),
        *[f"earliest.{name}" for name in ("year", "volume_id", "page_no", "quote")],
    )


def collocation_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the dated volumes use each pair of the collocation report, and its earliest quotation."""
    pairs = side_table(CollocationJob.from_folder(spark, data_dir).report.select("corpus", "w1", "w2").distinct())
    return cite_pairs(pairs, volume_tokens(tables.volumes(spark, data_dir), tables.volume_pages(spark, data_dir)))
