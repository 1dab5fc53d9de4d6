"""The collocation job as restartable stages stored as text tables.

Stages, in order: quarantine, totals, word counts, pair counts, first-word
join, scores, report.  Each stage reads its inputs back from the stored text
of earlier stages with their explicit schemas, so a stage's output is exactly
what later runs will see.

A stage writes into a fresh attempt folder and, only after the write has
committed, creates an empty completion mark in it.  On restart a stage with a
marked attempt is skipped and read from that attempt; attempts without a mark
(a run stopped mid-write) are never read and the stage is redone in a new
attempt.  Nothing is deleted, so a restart never depends on cleaning up.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.operators import counts, prepare, ranking
from cooccur.operators.sizing import side_table
from cooccur.plans import storage
from cooccur.plans.collocations import DEFAULT_K, CollocationJob
from cooccur.sources import stages

STAGES = ("quarantine", "totals", "word_counts", "pair_counts", "joined", "scores", "report")
COMPLETE_MARK = "_STAGE_COMPLETE"


class StageStopped(Exception):
    """Raised when a run is asked to stop after a given stage."""


class StagedCollocationRun:
    """One run folder holding every stage of the collocation job."""

    def __init__(self, job: CollocationJob, run_dir: str, k: int = DEFAULT_K, stop_after: str | None = None) -> None:
        if stop_after is not None and stop_after not in STAGES:
            raise ValueError(f"unknown stage: {stop_after!r}")
        self.job = job
        self.spark: SparkSession = job.unigram_records.sparkSession
        self.run_dir = run_dir.rstrip("/")
        self.k = k
        self.stop_after = stop_after
        self.executed: list[str] = []
        self._claim_folder()

    def _claim_folder(self) -> None:
        """Note k, the stop list and the input files with the run; refuse a folder made with others."""
        inputs = {*self.job.unigram_records.inputFiles(), *self.job.bigram_records.inputFiles()}
        stamps = storage.file_stamps(self.spark, list(inputs))
        # A sum of hashes, whatever the order of the entries.
        entry = F.xxhash64("corpus", "word").cast("decimal(38,0)")
        stops = prepare.stopword_list(self.job.stopword_lines).agg(F.count(F.lit(1)), F.sum(entry)).first()
        settings = json.dumps(
            {
                "k": self.k,
                "inputs": hashlib.sha256("\n".join(stamps).encode()).hexdigest(),
                "stop_entries": [str(value) for value in stops],
            }
        )
        mark = f"{self.run_dir}/settings.json"
        known = storage.read_small_file(self.spark, mark)
        if known is None:
            storage.write_small_file(self.spark, mark, settings)
        elif known != settings:
            raise ValueError(f"{self.run_dir} was made with another k, stop list or input")

    # ---- attempts and marks ------------------------------------------------
    def complete_attempt(self, stage: str) -> str | None:
        """Folder of the first marked attempt of a stage, if any."""
        base = f"{self.run_dir}/{stage}"
        for name in storage.list_names(self.spark, base):
            if name.startswith("attempt-") and storage.exists(self.spark, f"{base}/{name}/{COMPLETE_MARK}"):
                return f"{base}/{name}"
        return None

    def _ensure(self, stage: str, write: Callable[[str], None]) -> str:
        done = self.complete_attempt(stage)
        if done is None:
            attempt = f"{self.run_dir}/{stage}/attempt-{uuid.uuid4().hex}"
            write(attempt)
            storage.write_small_file(self.spark, f"{attempt}/{COMPLETE_MARK}", "")
            self.executed.append(stage)
            done = attempt
        if stage == self.stop_after:
            raise StageStopped(stage)
        return done

    # ---- stages --------------------------------------------------------------
    def quarantine(self) -> DataFrame:
        path = self._ensure("quarantine", lambda p: self.job.rejected.write.parquet(f"{p}/rejected"))
        return self.spark.read.parquet(f"{path}/rejected")

    def totals(self) -> DataFrame:
        """(corpus, decade, n) read back from 'decade<TAB>n' text."""
        path = self._ensure("totals", lambda p: stages.write_stage(self.job.totals, f"{p}/text", "totals"))
        return stages.read_stage(self.spark, f"{path}/text", "totals")

    def word_counts(self) -> DataFrame:
        """(corpus, decade, word, c, n) read back from the word-count text."""

        def write(p: str) -> None:
            with_n = counts.attach_totals(self.job.shared_word_counts, self.totals())
            stages.write_stage(with_n, f"{p}/text", "word_counts")

        path = self._ensure("word_counts", write)
        return stages.read_stage(self.spark, f"{path}/text", "word_counts").select(
            "corpus", "decade", "word", "c", "n"
        )

    def pair_counts(self) -> DataFrame:
        """(corpus, decade, w1, w2, c12) read back from the pair-count text."""
        path = self._ensure(
            "pair_counts", lambda p: stages.write_stage(self.job.pair_counts, f"{p}/text", "pair_counts")
        )
        return stages.read_stage(self.spark, f"{path}/text", "pair_counts").select(
            "corpus", "decade", "w1", "w2", "c12"
        )

    def joined(self) -> DataFrame:
        """(corpus, decade, w1, w2, c1, c12, n) read back from the joined text."""

        def write(p: str) -> None:
            joined = counts.attach_first_count(self.pair_counts(), self.word_counts())
            stages.write_stage(joined, f"{p}/text", "joined")

        path = self._ensure("joined", write)
        return stages.read_stage(self.spark, f"{path}/text", "joined").select(
            "corpus", "decade", "w1", "w2", "c1", "c12", "n"
        )

    def scores(self) -> DataFrame:
        """Every scored pair with its counts (typed copy of the scores stage)."""

        def write(p: str) -> None:
            both = counts.attach_second_count(self.joined(), self.word_counts().select("corpus", "decade", "word", "c"))
            scored = ranking.score_pairs(both).select(*ranking.SCORED_COLUMNS)
            scored.write.parquet(f"{p}/typed")
            stages.write_stage(self.spark.read.parquet(f"{p}/typed"), f"{p}/text", "scores")

        path = self._ensure("scores", write)
        return self.spark.read.parquet(f"{path}/typed")

    def score_lines(self) -> DataFrame:
        """(corpus, w1, w2, decade, llr) read back from 'w1<TAB>w2<TAB>decade<TAB>llr' text."""
        self.scores()
        path = self.complete_attempt("scores")
        return stages.read_stage(self.spark, f"{path}/text", "scores").select("corpus", "decade", "w1", "w2", "llr")

    def report(self) -> DataFrame:
        """Top k per corpus and decade, ranked from the stored score text."""

        def write(p: str) -> None:
            winners = ranking.best_pairs(self.score_lines(), self.k).select(
                "corpus", "decade", "rank", "w1", "w2", "llr"
            )
            # Short reports are broadcast to pick their counts out of the scores
            # table without shuffling it.
            with_counts = self.scores().select("corpus", "decade", "w1", "w2", "c1", "c2", "c12", "n").join(
                side_table(winners), ["corpus", "decade", "w1", "w2"], "inner"
            )
            with_counts.select(*ranking.REPORT_COLUMNS).write.parquet(f"{p}/typed")
            stages.write_report(self.spark.read.parquet(f"{p}/typed"), f"{p}/text")

        path = self._ensure("report", write)
        return self.spark.read.parquet(f"{path}/typed")

    def run(self) -> DataFrame:
        """Run (or resume) every stage in order and return the report."""
        self.quarantine()
        self.totals()
        self.word_counts()
        self.pair_counts()
        self.joined()
        self.scores()
        return self.report()


def _run(spark: SparkSession, data_dir: str, name: str) -> StagedCollocationRun:
    return StagedCollocationRun(CollocationJob.from_folder(spark, data_dir), storage.new_run_dir(spark, name))


def decade_totals_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token total n per corpus and decade, stored as 'decade<TAB>n' text
    beside the quarantine of rejected records."""
    run = _run(spark, data_dir, "decade_totals_stage")
    run.quarantine()
    return run.totals()


def word_counts_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with their decade total, stored as word-count text lines
    after reading the stored totals stage."""
    run = _run(spark, data_dir, "word_counts_stage")
    return run.word_counts()


def pair_counts_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pair counts per corpus and decade, stored as pair-count text
    lines beside the quarantine of rejected records."""
    run = _run(spark, data_dir, "pair_counts_stage")
    run.quarantine()
    return run.pair_counts()


def first_word_join_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts with the first word's count and the decade total, joined
    from the stored word and pair count stages and stored as text."""
    return _run(spark, data_dir, "first_word_join_stage").joined()


def pair_scores_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined pair with the second word's count and its score, from
    the stored stages; scores stored as 'w1<TAB>w2<TAB>decade<TAB>llr' text."""
    return _run(spark, data_dir, "pair_scores_stage").scores()


def top_pairs_report_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 100 of every corpus and decade ranked from the stored score
    text, written as the final text report."""
    return _run(spark, data_dir, "top_pairs_report_stage").report()


def resume_collocation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged job up to its pair counts, as if it had been stopped
    there, and take it up again in the same folder: complete stages are read."""
    folder = storage.new_run_dir(spark, "resume_collocation_run")
    try:
        StagedCollocationRun(CollocationJob.from_folder(spark, data_dir), folder, stop_after="pair_counts").run()
    except StageStopped:
        pass
    return StagedCollocationRun(CollocationJob.from_folder(spark, data_dir), folder).run()


def stage_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word-count stage as unquoted tab-separated text and read it
    back with its explicit schema."""
    job = CollocationJob.from_folder(spark, data_dir)
    out = storage.new_run_dir(spark, "stage_table_roundtrip")
    stages.write_stage(job.word_counts_with_totals, out, "word_counts")
    return stages.read_stage(spark, out, "word_counts").select("corpus", "decade", "word", "c", "n")
