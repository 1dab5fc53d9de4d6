"""Shared fixtures: one local Spark session and helpers to build inputs."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from cooccur.sources import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cooccur-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="cooccur-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cooccur-test-run-")


def record_rows(lines, corpus="eng", start_key=0, loaded_at=None):
    """Record tuples for the given lines, one key per line."""
    stamp = loaded_at or datetime(2026, 5, 1, 12, 0, 0)
    return [(start_key + i, line, corpus, "test-file", stamp) for i, line in enumerate(lines)]


def records(spark, rows):
    return spark.createDataFrame(rows, schemas.RECORDS)


def stop_lines(spark, entries, corpus="eng"):
    return spark.createDataFrame([(corpus, i + 1, e) for i, e in enumerate(entries)], schemas.STOPWORD_LINES)


def ngram_line(ngram, year, count):
    """A record line with the two unread count fields set to 1."""
    return f"{ngram}\t{year}\t{count}\t1\t1"
