"""Stage tables as tab-separated text, and the ranked text report.

The text layouts are fixed (see ``schemas.STAGE_LAYOUTS``): fields joined by
tabs, no quoting or escaping, one folder per corpus.  Lines are separated by
LF only, on both write and read, so that a CR or a quote inside a word is data
and round-trips unchanged.  Reading splits each line on tabs and applies the
layout's explicit schema with strict number parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.functions.parsing import strict_bigint, strict_int
from cooccur.sources.schemas import STAGE_LAYOUTS, stage_schema

LINE_SEPARATOR = "\n"


def _text_of(name: str, kind: str):
    if kind == "literal":
        return F.lit(name)
    if kind == "string":
        return F.col(name)
    return F.col(name).cast("string")


def stage_lines(df: DataFrame, layout: str) -> DataFrame:
    """(corpus, value) rows holding the layout's text line for every row."""
    parts = [_text_of(name, kind) for name, kind in STAGE_LAYOUTS[layout]]
    return df.select("corpus", F.concat_ws("\t", *parts).alias("value"))


def write_stage(df: DataFrame, path: str, layout: str, mode: str = "errorifexists") -> None:
    """Store a stage table as tab-separated text, one folder per corpus.

    The default mode refuses to overwrite an existing output.
    """
    (
        stage_lines(df, layout)
        .write.mode(mode)
        .option("lineSep", LINE_SEPARATOR)
        .partitionBy("corpus")
        .text(path)
    )


def read_stage(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a stage table written by ``write_stage`` with its explicit schema.

    A line with the wrong number of fields or a number that does not parse
    means that a finished stage was damaged, and fails the read.
    """
    columns = STAGE_LAYOUTS[layout]
    lines = (
        spark.read.schema("value string, corpus string")
        .option("lineSep", LINE_SEPARATOR)
        .text(path)
    )
    fields = F.split(F.col("value"), "\t", -1)
    typed = []
    checks = [F.size(fields) == len(columns)]
    for i, (name, kind) in enumerate(columns):
        text = F.get(fields, i)
        if kind == "literal":
            checks.append(text == F.lit(name))
            continue
        if kind == "int":
            value = strict_int(text)
        elif kind == "bigint":
            value = strict_bigint(text)
        elif kind == "double":
            value = text.try_cast("double")
        else:
            value = text
        if kind != "string":
            checks.append(value.isNotNull())
        typed.append(value.alias(name))
    ok = checks[0]
    for check in checks[1:]:
        ok = ok & check
    schema = stage_schema(layout)
    damaged = F.raise_error(F.concat(F.lit("damaged stage line: "), F.col("value"))).cast("boolean")
    out = lines.where(F.when(ok, True).otherwise(damaged)).select(F.col("corpus"), *typed)
    return out.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _report_line() -> Column:
    """'decade w1 w2<TAB>llr'.

    The decade is its index (199 for the 1990s); the score is printed as the
    shortest decimal text that parses back to the same double.
    """
    pair = F.concat_ws(" ", F.col("decade").cast("string"), "w1", "w2")
    return F.concat_ws("\t", pair, F.col("llr").cast("string"))


def report_lines(report: DataFrame) -> DataFrame:
    """(corpus, decade, rank, line) of a ranked report."""
    return report.select("corpus", "decade", "rank", _report_line().alias("line"))


def write_report(report: DataFrame, path: str, mode: str = "errorifexists", folders: tuple[str, ...] = ("corpus",)) -> None:
    """Write the ranked report as text, one folder per value of ``folders``.

    All lines of a decade go to one task and so to one file, best rank first.
    The report holds at most k rows per decade, so this shuffle is small.
    """
    (
        report.select(*folders, "decade", "rank", _report_line().alias("value"))
        .repartition(*folders, "decade")
        .sortWithinPartitions(*folders, "decade", "rank")
        .select(*folders, "value")
        .write.mode(mode)
        .option("lineSep", LINE_SEPARATOR)
        .partitionBy(*folders)
        .text(path)
    )


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """(corpus, value) lines of a written report, in file order per file."""
    return spark.read.schema("value string, corpus string").option("lineSep", LINE_SEPARATOR).text(path)
