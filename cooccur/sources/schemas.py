"""Explicit schemas of the input tables and of every stage table."""

from __future__ import annotations

from pyspark.sql import types as T

RECORDS = T.StructType(
    [
        T.StructField("rec_key", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STOPWORD_LINES = T.StructType(
    [
        T.StructField("corpus", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SAVED_COUNT_LINES = T.StructType(
    [
        T.StructField("part_file", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

PAIR_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("decade", T.IntegerType()),
        T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SAVED_PART_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("part_file", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

VOLUMES = T.StructType(
    [
        T.StructField("volume_id", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("published", T.StringType()),
    ]
)

VOLUME_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("volume_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

# Typed n-gram rows as the parser produces them.
NGRAMS = T.StructType(
    [
        T.StructField("corpus", T.StringType()),
        T.StructField("rec_key", T.LongType()),
        T.StructField("ngram", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("occurrences", T.LongType()),
    ]
)

# Stage tables: column names and types in the order of their text layout.
# Literal fields of a layout (the '*' marker, the unused zero and one
# columns) are written as given and checked on reading.
STAGE_LAYOUTS: dict[str, list[tuple[str, str]]] = {
    # decade<TAB>n
    "totals": [("decade", "int"), ("n", "bigint")],
    # word<TAB>*<TAB>decade<TAB>n<TAB>c<TAB>1
    "word_counts": [("word", "string"), ("*", "literal"), ("decade", "int"), ("n", "bigint"), ("c", "bigint"), ("1", "literal")],
    # w1<TAB>w2<TAB>decade<TAB>0<TAB>0<TAB>c12
    "pair_counts": [("w1", "string"), ("w2", "string"), ("decade", "int"), ("0", "literal"), ("0", "literal"), ("c12", "bigint")],
    # w1<TAB>w2<TAB>decade<TAB>c1<TAB>c12<TAB>n
    "joined": [("w1", "string"), ("w2", "string"), ("decade", "int"), ("c1", "bigint"), ("c12", "bigint"), ("n", "bigint")],
    # w1<TAB>w2<TAB>decade<TAB>llr
    "scores": [("w1", "string"), ("w2", "string"), ("decade", "int"), ("llr", "double")],
}


def stage_schema(layout: str) -> T.StructType:
    """Schema of a stage table read back from text, corpus first."""
    type_of = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}
    fields = [T.StructField("corpus", T.StringType())]
    fields += [T.StructField(name, type_of[kind]) for name, kind in STAGE_LAYOUTS[layout] if kind != "literal"]
    return T.StructType(fields)
