"""Strict parsing of tab-separated record lines with built-in expressions.

Lines are split as the corpus line format defines: trailing tabs do not make
fields, while leading and doubled tabs do.  Numbers must be an
optional sign followed by ASCII digits; anything else (spaces, commas,
decimals, exponents, or a value beyond the column's range) is invalid rather
than coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional sign and ASCII digits, anchored to the whole value.  \z (not $)
# so that a value ending in a line terminator such as CR never matches.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def strip_trailing_tabs(line: Column) -> Column:
    """The line without its trailing tab characters."""
    return F.regexp_replace(line, r"\t+\z", "")


def strip_trailing_spaces(text: Column) -> Column:
    """The text without its trailing U+0020 spaces."""
    return F.regexp_replace(text, r" +\z", "")


def tab_fields(line: Column) -> Column:
    """Array of the tab-separated fields of a line, trailing tabs ignored."""
    return F.split(strip_trailing_tabs(line), "\t", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based element of a field array, null when absent."""
    return F.get(fields, index)


def strict_int(text: Column) -> Column:
    """32-bit integer of a sign-and-digits text, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def strict_bigint(text: Column) -> Column:
    """64-bit integer of a sign-and-digits text, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def evaluate_once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``df.select(*keep, *columns)`` with every new column evaluated once per row.

    Catalyst substitutes a column's expression wherever a later filter uses
    it and pushes the filter below the projection, so an expensive parse
    referenced by several predicates would run once per reference.  The new
    columns are produced here by a generator over a one-element array;
    predicates on a generator's output stay above it, so the parse runs
    exactly once for each row.
    """
    bundle = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(bundle)))
