"""From raw record lines to kept, typed 1-gram and 2-gram rows.

A record line is ``ngram<TAB>year<TAB>match_count<TAB>x<TAB>x``; only the first
three fields are read.  Malformed records are never coerced: they go to a
quarantine table with the first reason they fail, in this order:

* ``field_count``: not exactly five fields once trailing tabs are removed;
* ``bad_year``: the year is not a 32-bit sign-and-digits integer;
* ``bad_count``: the count is not a 64-bit sign-and-digits integer;
* ``token_count`` (2-grams only): the n-gram, without trailing spaces, does
  not split at single spaces into exactly two words.

A 1-gram is tested with its spaces removed but counted under its raw text.
Only the stop-list lookup is lower-cased, so ``New`` and ``new`` are counted
apart, and a stop entry holding capitals or spaces never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooccur.functions.parsing import (
    evaluate_once,
    field,
    strict_bigint,
    strict_int,
    strip_trailing_spaces,
    tab_fields,
)
from cooccur.functions.text import code_points, decade_of, without_spaces

UNIGRAM = 1
BIGRAM = 2
MIN_WORD_LENGTH = 2


def _word_pieces(ngram: Column) -> Column:
    return F.split(strip_trailing_spaces(ngram), " ", -1)


def _typed(records: DataFrame, keep: list[str], gram: int) -> DataFrame:
    """Records with their typed fields, the field count and (for 2-grams)
    the number of words; the line is split and parsed once per row."""
    split = evaluate_once(records, keep, _f=tab_fields(F.col("line")))
    fields = F.col("_f")
    typed = {
        "ngram": field(fields, 0),
        "year": strict_int(field(fields, 1)),
        "occurrences": strict_bigint(field(fields, 2)),
        "_nf": F.size(fields),
    }
    if gram == BIGRAM:
        typed["_nw"] = F.size(_word_pieces(field(fields, 0)))
    return evaluate_once(split, keep, **typed)


def _is_valid() -> Column:
    return (F.col("_nf") == 5) & F.col("year").isNotNull() & F.col("occurrences").isNotNull()


def parse_records(
    records: DataFrame, gram: int = UNIGRAM, keep_loaded_at: bool = False, on_error: str = "drop"
) -> DataFrame:
    """Typed rows (corpus, rec_key, ngram, year, occurrences) of every valid
    record, repeats included.  The ngram is field 1 exactly as written; a
    2-gram is not split here, so a 2-gram with the wrong number of words is
    still a valid 2-gram record (``split_bigrams`` drops it).

    ``on_error='drop'`` leaves malformed records to ``rejected_records``;
    ``on_error='fail'`` stops the job at the first malformed record."""
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    extra = ["loaded_at"] if keep_loaded_at else []
    typed = _typed(records, ["corpus", "rec_key", *extra], UNIGRAM)
    if on_error == "fail":
        message = F.concat(F.lit("malformed record, key "), F.col("rec_key").cast("string"))
        checked = typed.where(F.when(_is_valid(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    else:
        checked = typed.where(_is_valid())
    return checked.select("corpus", "rec_key", "ngram", "year", "occurrences", *extra)


def _fault(gram: int) -> Column:
    """The first reason why a typed record is rejected, or null."""
    reason = (
        F.when(F.col("_nf") != 5, F.lit("field_count"))
        .when(F.col("year").isNull(), F.lit("bad_year"))
        .when(F.col("occurrences").isNull(), F.lit("bad_count"))
    )
    return reason.when(F.col("_nw") != 2, F.lit("token_count")) if gram == BIGRAM else reason


def parted_records(records: DataFrame, gram: int, keep_loaded_at: bool = False) -> DataFrame:
    """The rows of ``parse_records`` and ``rejected_records`` in one table, from one parse.

    ``output`` is ``valid`` or ``quarantine``; the columns of the other are null.  A
    2-gram with valid numbers but not exactly two words has a row in each."""
    extra = ["loaded_at"] if keep_loaded_at else []
    typed = _typed(records, ["corpus", "rec_key", "line", *extra], gram)
    outputs = F.array_compact(F.array(F.when(_is_valid(), "valid"), F.when(_fault(gram).isNotNull(), "quarantine")))
    rows = typed.select("*", _fault(gram).alias("reason"), F.explode(outputs).alias("output"))
    only = lambda output, *names: [F.when(F.col("output") == output, F.col(name)).alias(name) for name in names]
    return rows.select(
        "output",
        F.lit(gram).alias("gram"),
        "corpus",
        "rec_key",
        *only("valid", "ngram", "year", "occurrences", *extra),
        *only("quarantine", "line", "reason"),
    )


def rejected_records(records: DataFrame, gram: int) -> DataFrame:
    """Quarantine: (corpus, gram, rec_key, line, reason) for every record that
    fails parsing, or for a 2-gram that does not hold exactly two words.  The
    raw line is kept unchanged.  Rows dropped later as short or stop words are
    not rejections."""
    typed = _typed(records, ["corpus", "rec_key", "line"], gram)
    return (
        typed.withColumn("reason", _fault(gram))
        .where(F.col("reason").isNotNull())
        .select("corpus", F.lit(gram).alias("gram"), "rec_key", "line", "reason")
    )


def ngram_lines(records: DataFrame, gram: int) -> DataFrame:
    """Every record value as a text line, byte for byte: (gram, corpus, rec_key, line)."""
    return records.select(F.lit(gram).alias("gram"), "corpus", "rec_key", "line")


def stopword_list(lines: DataFrame) -> DataFrame:
    """Distinct stop entries per corpus: each line with every CR removed.

    No trimming and no case change, so an entry with a capital or a trailing
    space is kept as written (and can never match a tested word); an empty
    line gives the empty entry."""
    return lines.select("corpus", F.translate("line", "\r", "").alias("word")).distinct()


def drop_stop_key(df: DataFrame, key: Column, stopwords: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not a stop entry of their own corpus."""
    stops = stopwords.select("corpus", F.col("word").alias("_stop_key"))
    return df.withColumn("_stop_key", key).join(stops, ["corpus", "_stop_key"], "left_anti").drop("_stop_key")


def clean_unigrams(unigrams: DataFrame, stopwords: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Kept 1-grams (corpus, rec_key, word, year, occurrences).

    With t the n-gram without its spaces, a row is kept when t has at least
    ``min_length`` code points and lower(t) is not a stop entry of the
    corpus.  The word is the raw n-gram, spaces and case kept."""
    tested = evaluate_once(
        unigrams, ["corpus", "rec_key", "ngram", "year", "occurrences"], _t=without_spaces(F.col("ngram"))
    )
    long_enough = tested.where(code_points(F.col("_t")) >= min_length)
    kept = drop_stop_key(long_enough, F.lower(F.col("_t")), stopwords)
    return kept.select("corpus", "rec_key", F.col("ngram").alias("word"), "year", "occurrences")


def split_bigrams(bigrams: DataFrame, keep_others: bool = False) -> DataFrame:
    """Ordered words of valid 2-gram rows: (corpus, rec_key, w1, w2, year, occurrences).

    Trailing spaces are removed and the n-gram is split at every single
    space; only rows giving exactly two pieces are kept, so a leading or
    doubled space (an empty piece) drops the row.  With ``keep_others`` such
    rows stay, with null words."""
    pieces = evaluate_once(
        bigrams, ["corpus", "rec_key", "year", "occurrences"], _pieces=_word_pieces(F.col("ngram"))
    )
    two = F.size("_pieces") == 2
    first, second = F.get("_pieces", 0), F.get("_pieces", 1)
    if keep_others:
        first, second = F.when(two, first), F.when(two, second)
    else:
        pieces = pieces.where(two)
    return pieces.select("corpus", "rec_key", first.alias("w1"), second.alias("w2"), "year", "occurrences")


def drop_short_words(pairs: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Split 2-gram rows whose two words both have at least ``min_length``
    code points; '*', single letters, punctuation and a lone emoji go."""
    return pairs.where((code_points(F.col("w1")) >= min_length) & (code_points(F.col("w2")) >= min_length))


def drop_stopword_pairs(pairs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Split 2-gram rows in which neither lower-cased word is a stop entry of
    the row's corpus; the words keep their case."""
    first = drop_stop_key(pairs, F.lower(F.col("w1")), stopwords)
    return drop_stop_key(first, F.lower(F.col("w2")), stopwords)


def kept_bigrams(pairs: DataFrame, stopwords: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Split 2-gram rows that pass both the length and the stop-word tests."""
    return drop_stopword_pairs(drop_short_words(pairs, min_length), stopwords)


def with_decade(df: DataFrame) -> DataFrame:
    """Adds ``decade`` = year div 10, truncated toward zero."""
    return df.withColumn("decade", decade_of(F.col("year")))


def drop_repeated_records(records: DataFrame) -> DataFrame:
    """One row per record key: rows sharing a key are copies of one record.
    Records with different keys stay apart even when their lines are equal."""
    return records.dropDuplicates(["rec_key"])
