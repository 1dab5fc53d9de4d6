"""The collocation job: raw 1-gram and 2-gram records and stop lists to the
top pairs of every corpus and decade.

    1-grams -> parse -> clean -> decade -> word counts c --+-> totals n
                                                            +-> c1, n (first word)
    2-grams -> parse -> split -> keep  -> decade -> c12 ------> c2 (second word) -> llr -> top k

``CollocationJob`` composes the operators into one lazy plan and exposes every
intermediate table, so each stage can be inspected, stored or reused.  The
word counts feed the totals and both joins and are checkpointed once per run.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from cooccur.operators import counts, prepare, ranking
from cooccur.operators.sizing import side_table
from cooccur.plans import storage
from cooccur.sources import files, schemas, stages, tables

DEFAULT_K = 100


class CollocationJob:
    """Lazy tables of one collocation run over record DataFrames."""

    def __init__(
        self,
        unigram_records: DataFrame,
        bigram_records: DataFrame,
        stopword_lines: DataFrame,
        k: int = DEFAULT_K,
        drop_repeated_records: bool = False,
    ) -> None:
        if drop_repeated_records:
            unigram_records = prepare.drop_repeated_records(unigram_records)
            bigram_records = prepare.drop_repeated_records(bigram_records)
        self.unigram_records = unigram_records
        self.bigram_records = bigram_records
        self.stopword_lines = stopword_lines
        self.k = k

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, **options) -> CollocationJob:
        """Job over the record and stop-list tables of a data folder."""
        return cls(
            tables.unigram_records(spark, data_dir),
            tables.bigram_records(spark, data_dir),
            tables.stopword_lines(spark, data_dir),
            **options,
        )

    @classmethod
    def from_typed(cls, unigrams: DataFrame, bigrams: DataFrame, stopword_lines: DataFrame, k: int = DEFAULT_K) -> CollocationJob:
        """Job over rows that are typed already: corpus, rec_key, ngram, year, occurrences."""
        job = cls(unigrams, bigrams, stopword_lines, k)
        job.valid_unigrams, job.valid_bigrams = unigrams, bigrams
        return job

    # ---- stop list -------------------------------------------------------
    @cached_property
    def stopwords(self) -> DataFrame:
        """Distinct stop entries, broadcast after a size check."""
        return side_table(prepare.stopword_list(self.stopword_lines))

    # ---- 1-grams ---------------------------------------------------------
    @cached_property
    def valid_unigrams(self) -> DataFrame:
        return prepare.parse_records(self.unigram_records, prepare.UNIGRAM)

    @cached_property
    def kept_unigrams(self) -> DataFrame:
        return prepare.with_decade(prepare.clean_unigrams(self.valid_unigrams, self.stopwords))

    @cached_property
    def word_counts(self) -> DataFrame:
        """(corpus, decade, word, c)."""
        return counts.word_counts(self.kept_unigrams)

    @cached_property
    def shared_word_counts(self) -> DataFrame:
        """The word counts as read by the totals check and both pair joins.

        They are checkpointed once to the shared checkpoint folder, so the
        1-grams are scanned and summed a single time.  Both sides of the pair
        joins are then shuffled, which lets Spark split the partition of a
        word that starts a large share of all pairs."""
        return storage.checkpointed(self.word_counts)

    @cached_property
    def totals(self) -> DataFrame:
        """(corpus, decade, n)."""
        return counts.decade_totals(self.shared_word_counts)

    @cached_property
    def word_counts_with_totals(self) -> DataFrame:
        """(corpus, decade, word, c, n)."""
        return counts.attach_totals(self.shared_word_counts, self.totals)

    # ---- 2-grams ---------------------------------------------------------
    @cached_property
    def valid_bigrams(self) -> DataFrame:
        return prepare.parse_records(self.bigram_records, prepare.BIGRAM)

    @cached_property
    def split_bigrams(self) -> DataFrame:
        return prepare.split_bigrams(self.valid_bigrams)

    @cached_property
    def kept_pairs(self) -> DataFrame:
        return prepare.with_decade(prepare.kept_bigrams(self.split_bigrams, self.stopwords))

    @cached_property
    def pair_counts(self) -> DataFrame:
        """(corpus, decade, w1, w2, c12)."""
        return counts.pair_counts(self.kept_pairs)

    # ---- joins, scores, report ---------------------------------------------
    @cached_property
    def first_word_joined(self) -> DataFrame:
        """(corpus, decade, w1, w2, c1, c12, n)."""
        return counts.attach_first_count(self.pair_counts, self.word_counts_with_totals)

    @cached_property
    def scored(self) -> DataFrame:
        """(corpus, decade, w1, w2, c1, c2, c12, n, llr) for every joined pair."""
        joined = counts.attach_second_count(self.first_word_joined, self.shared_word_counts)
        return ranking.score_pairs(joined).select(*ranking.SCORED_COLUMNS)

    @cached_property
    def shared_scores(self) -> DataFrame:
        """The scored pairs, checkpointed once for jobs that read them several times."""
        return storage.checkpointed(self.scored)

    @cached_property
    def report(self) -> DataFrame:
        """Top k pairs per corpus and decade."""
        return ranking.report(self.scored, self.k)

    # ---- quarantine --------------------------------------------------------
    @cached_property
    def rejected(self) -> DataFrame:
        """(corpus, gram, rec_key, line, reason) of both record tables."""
        return prepare.rejected_records(self.unigram_records, prepare.UNIGRAM).unionByName(
            prepare.rejected_records(self.bigram_records, prepare.BIGRAM)
        )

    # ---- execution -----------------------------------------------------------
    def write_outputs(self, output_dir: str) -> DataFrame:
        """Write the quarantine, the typed report and the text report under
        ``output_dir`` (which must not exist) and return the stored report."""
        spark = self.unigram_records.sparkSession
        storage.require_absent(spark, output_dir)
        self.rejected.write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
        self.report.write.mode("errorifexists").parquet(f"{output_dir}/report")
        stored = spark.read.parquet(f"{output_dir}/report")
        stages.write_report(stored, f"{output_dir}/report_text")
        return stored


def run_collocation_report(
    spark: SparkSession,
    unigram_path: str,
    bigram_path: str,
    stopword_path: str,
    output_dir: str,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Top ``k`` collocations from record and stop-list tables at the given
    paths.  Writes ``quarantine`` (rejected records with their reason),
    ``report`` (typed) and ``report_text`` (lines 'decade w1 w2<TAB>llr', each
    decade in one file, best first) under ``output_dir`` and refuses to
    overwrite it.  Returns the stored report."""
    job = CollocationJob(
        spark.read.schema(schemas.RECORDS).parquet(unigram_path),
        spark.read.schema(schemas.RECORDS).parquet(bigram_path),
        spark.read.schema(schemas.STOPWORD_LINES).parquet(stopword_path),
        k=k,
    )
    return job.write_outputs(output_dir)


def run_collocation_report_from_files(
    spark: SparkSession,
    corpora: dict[str, tuple[str, str, str]],
    output_dir: str,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Top ``k`` collocations from files as delivered.  ``corpora`` gives for each
    corpus the paths of its 1-gram SequenceFiles, its 2-gram SequenceFiles and
    its text stop list.  Outputs are those of ``run_collocation_report``."""
    unigrams, bigrams, stops = [], [], []
    for corpus, (unigram_path, bigram_path, stopword_path) in corpora.items():
        unigrams.append(files.read_sequence_file_lines(spark, unigram_path, corpus))
        bigrams.append(files.read_sequence_file_lines(spark, bigram_path, corpus))
        stops.append(files.read_stopword_file(spark, stopword_path, corpus))
    job = CollocationJob(*[reduce(DataFrame.unionByName, part) for part in (unigrams, bigrams, stops)], k=k)
    return job.write_outputs(output_dir)


def _paths(data_dir: str) -> tuple[str, str, str]:
    base = data_dir.rstrip("/")
    return (f"{base}/unigram_records.parquet", f"{base}/bigram_records.parquet", f"{base}/stopword_lines.parquet")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 pairs per corpus and decade by log-likelihood ratio, written to
    a fresh run folder with its quarantine and text report."""
    uni, bi, stop = _paths(data_dir)
    return run_collocation_report(spark, uni, bi, stop, storage.new_run_dir(spark, "collocation_report"))


def deduplicated_collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the collocation report, but rows sharing a record key (copies of
    one delivered record) count once."""
    job = CollocationJob.from_folder(spark, data_dir, drop_repeated_records=True)
    return job.report


def positive_association_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 per corpus and decade among pairs seen more often than chance
    predicts; the plain two-sided score also ranks rarer-than-chance pairs."""
    job = CollocationJob.from_folder(spark, data_dir)
    return ranking.report(ranking.positive_association(job.scored), DEFAULT_K)


def top_k_pairs_per_decade(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The best k pairs of every corpus and decade (k = 10 by default)."""
    return CollocationJob.from_folder(spark, data_dir, k=k).report


def report_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report as text lines 'decade w1 w2<TAB>llr', one per ranked pair,
    also written as text with each decade's lines together, best first."""
    job = CollocationJob.from_folder(spark, data_dir)
    out = storage.new_run_dir(spark, "report_text_lines")
    job.report.write.parquet(f"{out}/report")
    stored = spark.read.parquet(f"{out}/report")
    stages.write_report(stored, f"{out}/report_text")
    return stages.report_lines(stored)


def order_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored pair in report order with its position in the decade."""
    return ranking.order_all_pairs(CollocationJob.from_folder(spark, data_dir).scored)

