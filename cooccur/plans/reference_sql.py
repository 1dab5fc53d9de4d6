"""Reference SQL (DuckDB dialect) stating what the collocation queries return.

The tests run these statements on DuckDB over the same Parquet tables,
registered as views under their table names, and compare the results with the
Spark queries.  The statements are written independently of the Spark code
path: plain SQL over whole tables, no Spark functions.

Shared steps are common table expressions; each query's statement is
``WITH <the steps it needs> SELECT ...``.
"""

from __future__ import annotations

# ln(1 + x) accurate for small x (DuckDB has no log1p); Goldberg's formula.
_LOG1P = "(CASE WHEN 1 + ({x}) = 1 THEN ({x}) ELSE ln(1 + ({x})) * ({x}) / ((1 + ({x})) - 1) END)"


def _log1p(x: str) -> str:
    return _LOG1P.format(x=x)


def _term(cell: str, x: str) -> str:
    return f"(CASE WHEN ({cell}) > 0 THEN ({cell})::DOUBLE * {_log1p(x)} ELSE 0 END)"


def g2_sql(c1: str = "c1", c2: str = "c2", c12: str = "c12", n: str = "n") -> str:
    """G-squared of the 2x2 table as a DuckDB expression (0 when undefined)."""
    d = f"(({c12})::HUGEINT * ({n}) - ({c1})::HUGEINT * ({c2}))::DOUBLE"
    r1, r2 = f"({c1})::DOUBLE", f"(({n}) - ({c1}))::DOUBLE"
    k1, k2 = f"({c2})::DOUBLE", f"(({n}) - ({c2}))::DOUBLE"
    a, b, c, dd = c12, f"({c1}) - ({c12})", f"({c2}) - ({c12})", f"({n}) - ({c1}) - ({c2}) + ({c12})"
    total = " + ".join(
        [
            _term(a, f"{d} / ({r1} * {k1})"),
            _term(b, f"-{d} / ({r1} * {k2})"),
            _term(c, f"-{d} / ({r2} * {k1})"),
            _term(dd, f"{d} / ({r2} * {k2})"),
        ]
    )
    return (
        f"(CASE WHEN ({a}) >= 0 AND ({b}) >= 0 AND ({c}) >= 0 AND ({dd}) >= 0 "
        f"THEN CASE WHEN isfinite(2 * ({total})) THEN 2 * ({total}) ELSE 0 END ELSE 0 END)"
    )


def _parsed(table: str, gram: int) -> str:
    return f"""
  {table}_fields AS (
    SELECT corpus, rec_key, line, loaded_at,
           string_split(regexp_replace(line, '\\t+\\z', ''), chr(9)) AS f
    FROM {table}
  ),
  {table}_typed AS (
    SELECT corpus, rec_key, line, loaded_at, f,
           CASE WHEN len(f) = 5 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
           CASE WHEN len(f) = 5 AND regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS occurrences
    FROM {table}_fields
  ),
  valid_{gram} AS (
    SELECT corpus, rec_key, f[1] AS ngram, year, occurrences, loaded_at
    FROM {table}_typed WHERE len(f) = 5 AND year IS NOT NULL AND occurrences IS NOT NULL
  )"""


STOPWORDS = """
  stopwords AS (
    SELECT DISTINCT corpus, replace(line, chr(13), '') AS word FROM stopword_lines
  )"""

VALID_UNIGRAMS = _parsed("unigram_records", 1)
VALID_BIGRAMS = _parsed("bigram_records", 2)

CLEAN_UNIGRAMS = """
  clean_unigrams AS (
    SELECT v.corpus, v.rec_key, v.ngram AS word, v.year, v.occurrences
    FROM valid_1 v
    WHERE length(replace(v.ngram, ' ', '')) >= 2
      AND NOT EXISTS (SELECT 1 FROM stopwords s
                      WHERE s.corpus = v.corpus AND s.word = lower(replace(v.ngram, ' ', '')))
  )"""

SPLIT_BIGRAMS = """
  split_pieces AS (
    SELECT corpus, rec_key, year, occurrences,
           string_split(regexp_replace(ngram, ' +\\z', ''), ' ') AS p
    FROM valid_2
  ),
  split_bigrams AS (
    SELECT corpus, rec_key, p[1] AS w1, p[2] AS w2, year, occurrences
    FROM split_pieces WHERE len(p) = 2
  )"""

KEPT_BIGRAMS = """
  kept_bigrams AS (
    SELECT b.* FROM split_bigrams b
    WHERE length(b.w1) >= 2 AND length(b.w2) >= 2
      AND NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.corpus = b.corpus AND s.word = lower(b.w1))
      AND NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.corpus = b.corpus AND s.word = lower(b.w2))
  )"""

WORD_COUNTS = """
  word_only AS (
    SELECT corpus, CAST((year - year % 10) // 10 AS INTEGER) AS decade, word, CAST(sum(occurrences) AS BIGINT) AS c
    FROM clean_unigrams GROUP BY ALL
  ),
  totals AS (
    SELECT corpus, decade, CAST(sum(c) AS BIGINT) AS n FROM word_only GROUP BY ALL
  ),
  word_counts AS (
    SELECT w.corpus, w.decade, w.word, w.c, t.n FROM word_only w JOIN totals t USING (corpus, decade)
  )"""

PAIR_COUNTS = """
  pair_counts AS (
    SELECT corpus, CAST((year - year % 10) // 10 AS INTEGER) AS decade, w1, w2, CAST(sum(occurrences) AS BIGINT) AS c12
    FROM kept_bigrams GROUP BY ALL
  )"""

SCORED = f"""
  joined AS (
    SELECT p.corpus, p.decade, p.w1, p.w2, a.c AS c1, p.c12, a.n
    FROM pair_counts p JOIN word_counts a ON a.corpus = p.corpus AND a.decade = p.decade AND a.word = p.w1
  ),
  scored AS (
    SELECT j.corpus, j.decade, j.w1, j.w2, j.c1, b.c AS c2, j.c12, j.n,
           {g2_sql('j.c1', 'b.c', 'j.c12', 'j.n')} AS llr
    FROM joined j JOIN word_counts b ON b.corpus = j.corpus AND b.decade = j.decade AND b.word = j.w2
  )"""


def _with(*steps: str) -> str:
    return "WITH" + ",".join(steps)


CORE_STEPS = (STOPWORDS, VALID_UNIGRAMS, VALID_BIGRAMS, CLEAN_UNIGRAMS, SPLIT_BIGRAMS, KEPT_BIGRAMS, WORD_COUNTS, PAIR_COUNTS, SCORED)


def top_k_sql(source: str = "scored", k: int = 100) -> str:
    return f"""
SELECT corpus, decade, CAST(rank AS INTEGER) AS rank, w1, w2, c1, c2, c12, n, llr FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus, decade ORDER BY round(llr, 6) DESC, w1, w2) AS rank
  FROM {source}
) WHERE rank <= {k}"""


# Top 100 pairs per corpus and decade.
COLLOCATION_REPORT = _with(*CORE_STEPS) + top_k_sql()

# Top 10 pairs per corpus and decade.
TOP_10_PAIRS_PER_DECADE = _with(*CORE_STEPS) + top_k_sql(k=10)

# Top 100 among pairs seen more often than chance.
POSITIVE_ASSOCIATION_TOP_PAIRS = _with(
    *CORE_STEPS,
    "\n  positive AS (SELECT * FROM scored WHERE c12::HUGEINT * n > c1::HUGEINT * c2)",
) + top_k_sql("positive")

# Every scored pair with its position in the decade.
ORDER_ALL_PAIRS = _with(*CORE_STEPS) + """
SELECT corpus, decade,
       row_number() OVER (PARTITION BY corpus, decade ORDER BY round(llr, 6) DESC, w1, w2) AS pos,
       w1, w2, llr
FROM scored"""

# Token totals per corpus and decade.
DECADE_TOTALS = _with(STOPWORDS, VALID_UNIGRAMS, CLEAN_UNIGRAMS, WORD_COUNTS) + "\nSELECT corpus, decade, n FROM totals"

# Word counts with the decade total.
WORD_COUNTS_STAGE = _with(STOPWORDS, VALID_UNIGRAMS, CLEAN_UNIGRAMS, WORD_COUNTS) + (
    "\nSELECT corpus, decade, word, c, n FROM word_counts"
)

# Pair counts per corpus and decade.
PAIR_COUNTS_STAGE = _with(STOPWORDS, VALID_BIGRAMS, SPLIT_BIGRAMS, KEPT_BIGRAMS, PAIR_COUNTS) + (
    "\nSELECT corpus, decade, w1, w2, c12 FROM pair_counts"
)

# Pairs with the first word's count and the decade total.
FIRST_WORD_JOIN_STAGE = _with(*CORE_STEPS) + "\nSELECT corpus, decade, w1, w2, c1, c12, n FROM joined"

# Every scored pair.
PAIR_SCORES_STAGE = _with(*CORE_STEPS) + "\nSELECT corpus, decade, w1, w2, c1, c2, c12, n, llr FROM scored"


# ---- record queries ---------------------------------------------------------

def _rejected(table: str, gram: int) -> str:
    token_check = (
        "WHEN len(string_split(regexp_replace(f[1], ' +\\z', ''), ' ')) <> 2 THEN 'token_count' " if gram == 2 else ""
    )
    return f"""
  rejected_{gram} AS (
    SELECT corpus, {gram} AS gram, rec_key, line,
           CASE WHEN len(f) <> 5 THEN 'field_count' WHEN year IS NULL THEN 'bad_year'
                WHEN occurrences IS NULL THEN 'bad_count' {token_check}END AS reason
    FROM {table}_typed
  )"""


REJECTED = _rejected("unigram_records", 1) + "," + _rejected("bigram_records", 2)

# Typed valid 1-gram and 2-gram records.
PARSE_UNIGRAM_RECORDS = _with(VALID_UNIGRAMS) + "\nSELECT corpus, rec_key, ngram, year, occurrences FROM valid_1"
PARSE_BIGRAM_RECORDS = _with(VALID_BIGRAMS) + "\nSELECT corpus, rec_key, ngram, year, occurrences FROM valid_2"

# Quarantined records with the first reason they fail.
REJECTED_NGRAM_RECORDS = _with(VALID_UNIGRAMS, VALID_BIGRAMS, REJECTED) + """
SELECT corpus, gram, rec_key, line, reason FROM rejected_1 WHERE reason IS NOT NULL
UNION ALL
SELECT corpus, gram, rec_key, line, reason FROM rejected_2 WHERE reason IS NOT NULL"""

# Every raw record line.
READ_NGRAM_LINES = """
SELECT 1 AS gram, corpus, rec_key, line FROM unigram_records
UNION ALL SELECT 2 AS gram, corpus, rec_key, line FROM bigram_records"""

# Distinct stop entries.
STOPWORD_LIST = _with(STOPWORDS) + "\nSELECT corpus, word FROM stopwords"

# Kept 1-grams and split, filtered 2-grams.
CLEAN_UNIGRAMS_ROWS = _with(STOPWORDS, VALID_UNIGRAMS, CLEAN_UNIGRAMS) + (
    "\nSELECT corpus, rec_key, word, year, occurrences FROM clean_unigrams"
)
SPLIT_BIGRAMS_ROWS = _with(VALID_BIGRAMS, SPLIT_BIGRAMS) + (
    "\nSELECT corpus, rec_key, w1, w2, year, occurrences FROM split_bigrams"
)
DROP_SHORT_WORDS_ROWS = _with(VALID_BIGRAMS, SPLIT_BIGRAMS) + (
    "\nSELECT corpus, rec_key, w1, w2, year, occurrences FROM split_bigrams WHERE length(w1) >= 2 AND length(w2) >= 2"
)
DROP_STOPWORD_PAIRS_ROWS = _with(STOPWORDS, VALID_BIGRAMS, SPLIT_BIGRAMS) + """
SELECT b.corpus, b.rec_key, b.w1, b.w2, b.year, b.occurrences FROM split_bigrams b
WHERE NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.corpus = b.corpus AND s.word = lower(b.w1))
  AND NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.corpus = b.corpus AND s.word = lower(b.w2))"""
KEPT_BIGRAMS_ROWS = _with(STOPWORDS, VALID_BIGRAMS, SPLIT_BIGRAMS, KEPT_BIGRAMS) + (
    "\nSELECT corpus, rec_key, w1, w2, year, occurrences FROM kept_bigrams"
)

_DECADE = "CAST((year - year % 10) // 10 AS INTEGER)"

# Valid records per gram, corpus and year with the year's decade.
DECADE_OF_YEAR = _with(VALID_UNIGRAMS, VALID_BIGRAMS) + f"""
SELECT gram, corpus, year, {_DECADE} AS decade, count(*) AS records, CAST(sum(occurrences) AS BIGINT) AS occurrences
FROM (SELECT 1 AS gram, * FROM valid_1 UNION ALL SELECT 2 AS gram, * FROM valid_2)
GROUP BY gram, corpus, year"""

# Rejected records per gram, corpus and reason with their share of all records.
REJECTION_SUMMARY = _with(VALID_UNIGRAMS, VALID_BIGRAMS, REJECTED) + """
, all_rows AS (
    SELECT 1 AS gram, corpus, count(*) AS total FROM unigram_records GROUP BY corpus
    UNION ALL SELECT 2 AS gram, corpus, count(*) AS total FROM bigram_records GROUP BY corpus
  ), bad AS (
    SELECT gram, corpus, reason, count(*) AS records FROM (SELECT * FROM rejected_1 UNION ALL SELECT * FROM rejected_2)
    WHERE reason IS NOT NULL GROUP BY ALL
  )
SELECT b.gram, b.corpus, b.reason, b.records, b.records / a.total AS share
FROM bad b JOIN all_rows a USING (gram, corpus)"""

# Record keys delivered on several rows.
DUPLICATE_RECORD_REPORT = """
SELECT 1 AS gram, rec_key, count(*) AS copies, min(corpus) AS corpus, min(source_file) AS source_file, min(line) AS line
FROM unigram_records GROUP BY rec_key HAVING count(*) >= 2
UNION ALL
SELECT 2 AS gram, rec_key, count(*) AS copies, min(corpus), min(source_file), min(line)
FROM bigram_records GROUP BY rec_key HAVING count(*) >= 2"""

# Valid counts that loaded more than 72 hours after the first load.
LATE_RECORD_IMPACT = _with(VALID_UNIGRAMS, VALID_BIGRAMS) + f"""
, valid AS (SELECT 1 AS gram, * FROM valid_1 UNION ALL SELECT 2 AS gram, * FROM valid_2),
  first_load AS (
    SELECT gram, corpus, min(loaded_at) AS first_at FROM (
      SELECT 1 AS gram, corpus, loaded_at FROM unigram_records UNION ALL SELECT 2, corpus, loaded_at FROM bigram_records
    ) WHERE loaded_at IS NOT NULL GROUP BY ALL
  )
SELECT v.gram, v.corpus, {_DECADE} AS decade,
       CAST(sum(CASE WHEN v.loaded_at > f.first_at + INTERVAL 72 HOUR THEN 1 ELSE 0 END) AS BIGINT) AS late_records,
       CAST(sum(CASE WHEN v.loaded_at > f.first_at + INTERVAL 72 HOUR THEN occurrences ELSE 0 END) AS BIGINT) AS late_occurrences,
       CAST(sum(occurrences) AS BIGINT) AS total_occurrences
FROM valid v LEFT JOIN first_load f USING (gram, corpus)
GROUP BY ALL"""


# ---- scores and analyses ------------------------------------------------------

def _product_sql() -> str:
    p = "(CASE WHEN n = 0 THEN 0.5 ELSE c2::DOUBLE / n END)"
    p1 = "(CASE WHEN c1 = 0 THEN 0.25 ELSE c12::DOUBLE / c1 END)"
    p2 = "(CASE WHEN n = c1 THEN (c2 - c12)::DOUBLE / 2 ELSE (c2 - c12)::DOUBLE / (n - c1) END)"

    def ln_l(k: str, m: str, x: str) -> str:
        product = f"(pow({x}, ({k})::DOUBLE) * pow(1 - {x}, (({m}) - ({k}))::DOUBLE))"
        return f"(CASE WHEN {product} > 0 THEN ln({product}) END)"

    raw = (
        f"(-2 * ({ln_l('c12', 'c1', p)} + {ln_l('c2 - c12', 'n - c1', p)} "
        f"- {ln_l('c12', 'c1', p1)} - {ln_l('c2 - c12', 'n - c1', p2)}))"
    )
    return raw


PRODUCT_RAW = _product_sql()
_CLEAN_PRODUCT = f"(CASE WHEN {PRODUCT_RAW} IS NULL OR NOT isfinite({PRODUCT_RAW}) THEN 0 ELSE {PRODUCT_RAW} END)"

# Binomial parameters of every scored pair.
PAIR_PROBABILITIES = _with(*CORE_STEPS) + """
SELECT corpus, decade, w1, w2,
       CASE WHEN n = 0 THEN 0.5 ELSE c2::DOUBLE / n END AS p,
       CASE WHEN c1 = 0 THEN 0.25 ELSE c12::DOUBLE / c1 END AS p1,
       CASE WHEN n = c1 THEN (c2 - c12)::DOUBLE / 2 ELSE (c2 - c12)::DOUBLE / (n - c1) END AS p2
FROM scored"""

# Product-form score beside the stable score.
PAIR_SCORES_PRODUCT = _with(*CORE_STEPS) + f"\nSELECT corpus, decade, w1, w2, {_CLEAN_PRODUCT} AS llr_product, llr FROM scored"

# Undefined product-form scores flagged and set to zero.
CLEAN_SCORES = _with(*CORE_STEPS) + f"""
SELECT corpus, decade, w1, w2, ({PRODUCT_RAW} IS NULL OR NOT isfinite({PRODUCT_RAW})) AS undefined,
       {_CLEAN_PRODUCT} AS llr_clean
FROM scored"""

# Pair counts whose words lack a word count.
ORPHAN_PAIRS = _with(STOPWORDS, VALID_UNIGRAMS, VALID_BIGRAMS, CLEAN_UNIGRAMS, SPLIT_BIGRAMS, KEPT_BIGRAMS, WORD_COUNTS, PAIR_COUNTS) + """
SELECT p.corpus, p.decade, p.w1, p.w2, p.c12,
       CASE WHEN a.word IS NULL AND b.word IS NULL THEN 'both' WHEN a.word IS NULL THEN 'w1' ELSE 'w2' END AS missing
FROM pair_counts p
LEFT JOIN word_only a ON a.corpus = p.corpus AND a.decade = p.decade AND a.word = p.w1
LEFT JOIN word_only b ON b.corpus = p.corpus AND b.decade = p.decade AND b.word = p.w2
WHERE a.word IS NULL OR b.word IS NULL"""

# Scored pairs with contradictory counts.
INCONSISTENT_PAIRS = _with(*CORE_STEPS) + """
SELECT * FROM (
  SELECT corpus, decade, w1, w2, c1, c2, c12, n,
         CASE WHEN c12 > c1 THEN 'c12_above_c1' WHEN c12 > c2 THEN 'c12_above_c2'
              WHEN c1 + c2 - c12 > n THEN 'cells_exceed_n' END AS reason
  FROM scored) WHERE reason IS NOT NULL"""

# Rows at every step per corpus and decade.
DECADE_CORPUS_PROFILE = _with(*CORE_STEPS) + f"""
, parts AS (
    SELECT corpus, {_DECADE} AS decade, 1 AS uni_valid, 0 AS uni_kept, 0 AS n, 0 AS words, 0 AS bi_valid, 0 AS bi_kept, 0 AS pairs, 0 AS scored FROM valid_1
    UNION ALL SELECT corpus, {_DECADE}, 0, 1, occurrences, 0, 0, 0, 0, 0 FROM clean_unigrams
    UNION ALL SELECT corpus, decade, 0, 0, 0, 1, 0, 0, 0, 0 FROM word_only
    UNION ALL SELECT corpus, {_DECADE}, 0, 0, 0, 0, 1, 0, 0, 0 FROM valid_2
    UNION ALL SELECT corpus, {_DECADE}, 0, 0, 0, 0, 0, 1, 0, 0 FROM kept_bigrams
    UNION ALL SELECT corpus, decade, 0, 0, 0, 0, 0, 0, 1, 0 FROM pair_counts
    UNION ALL SELECT corpus, decade, 0, 0, 0, 0, 0, 0, 0, 1 FROM scored
  )
SELECT corpus, decade, CAST(sum(uni_valid) AS BIGINT) AS uni_valid, CAST(sum(uni_kept) AS BIGINT) AS uni_kept,
       CAST(sum(n) AS BIGINT) AS n, CAST(sum(words) AS BIGINT) AS words, CAST(sum(bi_valid) AS BIGINT) AS bi_valid,
       CAST(sum(bi_kept) AS BIGINT) AS bi_kept, CAST(sum(pairs) AS BIGINT) AS pairs, CAST(sum(scored) AS BIGINT) AS scored
FROM parts GROUP BY corpus, decade HAVING sum(uni_valid) > 0 OR sum(bi_valid) > 0"""

_WORD_STEPS = (STOPWORDS, VALID_UNIGRAMS, CLEAN_UNIGRAMS, WORD_COUNTS)

# The 20 most frequent kept words per corpus and decade.
FREQUENT_WORDS_PER_DECADE = _with(*_WORD_STEPS) + """
SELECT corpus, decade, CAST(rank AS INTEGER) AS rank, word, c, share FROM (
  SELECT corpus, decade, word, c, c / n AS share,
         row_number() OVER (PARTITION BY corpus, decade ORDER BY c DESC, word) AS rank FROM word_counts
) WHERE rank <= 20"""

# Share of tested tokens removed by the stop list.
STOPWORD_TOKEN_SHARE = _with(STOPWORDS, VALID_UNIGRAMS) + f"""
, tested AS (
    SELECT v.corpus, {_DECADE} AS decade, v.occurrences,
           EXISTS (SELECT 1 FROM stopwords s WHERE s.corpus = v.corpus AND s.word = lower(replace(v.ngram, ' ', ''))) AS is_stop
    FROM valid_1 v WHERE length(replace(v.ngram, ' ', '')) >= 2
  )
SELECT corpus, decade, CAST(sum(occurrences) AS BIGINT) AS tokens,
       CAST(sum(CASE WHEN is_stop THEN occurrences ELSE 0 END) AS BIGINT) AS stop_tokens,
       CASE WHEN sum(occurrences) <> 0 THEN sum(CASE WHEN is_stop THEN occurrences ELSE 0 END) / sum(occurrences) END AS share
FROM tested GROUP BY ALL"""

# Yearly word counts with their share of the year.
WORD_FREQUENCY_BY_YEAR = _with(STOPWORDS, VALID_UNIGRAMS, CLEAN_UNIGRAMS) + """
SELECT corpus, year, word, CAST(sum(occurrences) AS BIGINT) AS c,
       sum(occurrences) / sum(sum(occurrences)) OVER (PARTITION BY corpus, year) AS share
FROM clean_unigrams GROUP BY corpus, year, word"""

# Kept records and tokens per corpus and year.
YEARLY_TOKEN_TOTALS = _with(STOPWORDS, VALID_UNIGRAMS, CLEAN_UNIGRAMS) + """
SELECT corpus, year, count(*) AS records, CAST(sum(occurrences) AS BIGINT) AS tokens FROM clean_unigrams GROUP BY ALL"""

# First and last decade of every kept word.
WORD_LIFESPAN = _with(*_WORD_STEPS) + """
SELECT corpus, word, min(decade) AS first_decade, max(decade) AS last_decade, count(*) AS decades,
       CAST(sum(c) AS BIGINT) AS total FROM word_counts GROUP BY corpus, word"""

# Words whose share grew most since the previous decade.
RISING_WORDS = _with(*_WORD_STEPS) + """
, shares AS (SELECT corpus, decade, word, c / n AS share FROM word_counts),
  changed AS (
    SELECT s.corpus, s.decade, s.word, s.share, coalesce(p.share, 0.0) AS prev_share, s.share - coalesce(p.share, 0.0) AS change
    FROM shares s LEFT JOIN shares p ON p.corpus = s.corpus AND p.decade = s.decade - 1 AND p.word = s.word
    WHERE EXISTS (SELECT 1 FROM totals t WHERE t.corpus = s.corpus AND t.decade = s.decade - 1)
  )
SELECT corpus, decade, CAST(rank AS INTEGER) AS rank, word, share, prev_share, change FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus, decade ORDER BY change DESC, word) AS rank FROM changed
) WHERE rank <= 20"""

# First words carrying most 2-gram records.
PAIR_ROWS_BY_FIRST_WORD = _with(VALID_BIGRAMS, SPLIT_BIGRAMS) + """
, per_word AS (SELECT corpus, w1, count(*) AS records, CAST(sum(occurrences) AS BIGINT) AS occurrences FROM split_bigrams GROUP BY ALL),
  per_corpus AS (SELECT corpus, count(*) AS total FROM split_bigrams GROUP BY corpus)
SELECT corpus, CAST(rank AS INTEGER) AS rank, w1, records, records / total AS share, occurrences FROM (
  SELECT w.*, c.total, row_number() OVER (PARTITION BY w.corpus ORDER BY records DESC, w1) AS rank
  FROM per_word w JOIN per_corpus c USING (corpus)
) WHERE rank <= 20"""

# Pairs counted apart only by letter case.
CASE_VARIANT_PAIRS = _with(STOPWORDS, VALID_BIGRAMS, SPLIT_BIGRAMS, KEPT_BIGRAMS, PAIR_COUNTS) + """
SELECT corpus, decade, lower(w1) AS lw1, lower(w2) AS lw2, count(*) AS variants, CAST(sum(c12) AS BIGINT) AS c12_total
FROM pair_counts GROUP BY corpus, decade, lower(w1), lower(w2) HAVING count(*) >= 2"""

# Stop entries: how often listed, whether they can match, what they remove.
STOPWORD_LIST_AUDIT = _with(STOPWORDS, VALID_UNIGRAMS) + """
, listed AS (SELECT corpus, replace(line, chr(13), '') AS word, count(*) AS listed FROM stopword_lines GROUP BY ALL),
  removed AS (
    SELECT corpus, lower(replace(ngram, ' ', '')) AS word, count(*) AS removed_records FROM valid_1
    WHERE length(replace(ngram, ' ', '')) >= 2 GROUP BY ALL
  )
SELECT l.corpus, l.word, l.listed,
       (l.word <> lower(l.word) OR contains(l.word, ' ') OR contains(l.word, chr(9)) OR length(l.word) < 2) AS dead,
       CAST(coalesce(r.removed_records, 0) AS BIGINT) AS removed_records
FROM listed l LEFT JOIN removed r USING (corpus, word)"""

# Scored pairs per doubling bin of the score.
PAIR_SCORE_HISTOGRAM = _with(*CORE_STEPS) + """
SELECT corpus, decade, CAST(floor(log2(1 + llr)) AS INTEGER) AS bin, count(*) AS pairs FROM scored GROUP BY ALL"""

# Best reduplicated pairs.
SELF_PAIRS = _with(*CORE_STEPS) + """
SELECT corpus, decade, CAST(rank AS INTEGER) AS rank, w1 AS word, c1, c12, n, llr FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus, decade ORDER BY round(llr, 6) DESC, w1, w2) AS rank
  FROM scored WHERE w1 = w2
) WHERE rank <= 20"""

# Pairs scored in both word orders.
SYMMETRIC_PAIR_SCORES = _with(*CORE_STEPS) + """
SELECT a.corpus, a.decade, a.w1, a.w2, a.llr AS llr_forward, b.llr AS llr_reverse, a.c12 AS c12_forward, b.c12 AS c12_reverse
FROM scored a JOIN scored b ON b.corpus = a.corpus AND b.decade = a.decade AND b.w1 = a.w2 AND b.w2 = a.w1
WHERE a.w1 < a.w2"""

# Best second words of the busiest first word.
TOP_PARTNERS_OF_WORD = _with(*CORE_STEPS) + """
, busiest AS (
    SELECT w1 FROM split_bigrams WHERE corpus = 'eng' GROUP BY w1 ORDER BY count(*) DESC, w1 LIMIT 1
  )
SELECT corpus, decade, CAST(rank AS INTEGER) AS rank, w1, w2, c12, llr FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus, decade ORDER BY round(llr, 6) DESC, w1, w2) AS rank
  FROM scored WHERE corpus = 'eng' AND w1 = (SELECT w1 FROM busiest)
) WHERE rank <= 10"""

_REPORT = ",\n  report AS (" + top_k_sql() + "\n  )"

# Pairs listed in at least two decades.
COLLOCATION_PERSISTENCE = _with(*CORE_STEPS) + _REPORT + """
SELECT corpus, w1, w2, count(*) AS decades, min(decade) AS first_decade, max(decade) AS last_decade, min(rank) AS best_rank
FROM report GROUP BY corpus, w1, w2 HAVING count(*) >= 2"""

# Rank movement between consecutive decades.
COLLOCATION_RANK_CHANGES = _with(*CORE_STEPS) + _REPORT + """
SELECT r.corpus, r.decade, r.w1, r.w2, p.rank AS prev_rank, r.rank, p.rank - r.rank AS change
FROM report r JOIN report p ON p.corpus = r.corpus AND p.decade = r.decade - 1 AND p.w1 = r.w1 AND p.w2 = r.w2"""

# Listed pairs new to their decade.
NEW_COLLOCATIONS_PER_DECADE = _with(*CORE_STEPS) + _REPORT + """
SELECT r.corpus, r.decade, r.w1, r.w2, r.rank, r.llr FROM report r
WHERE NOT EXISTS (SELECT 1 FROM report p WHERE p.corpus = r.corpus AND p.decade = r.decade - 1 AND p.w1 = r.w1 AND p.w2 = r.w2)"""

# Listed pairs the product-form score loses to zero.
SCORE_METHOD_COMPARISON = _with(*CORE_STEPS) + _REPORT + f"""
, compared AS (SELECT corpus, decade, llr, {_CLEAN_PRODUCT} AS llr_product FROM report)
SELECT corpus, decade, count(*) AS listed,
       CAST(sum(CASE WHEN llr_product = 0 AND llr > 0 THEN 1 ELSE 0 END) AS BIGINT) AS zeroed,
       coalesce(max(CASE WHEN NOT (llr_product = 0 AND llr > 0) THEN abs(llr_product - llr) END), 0.0) AS max_abs_diff
FROM compared GROUP BY ALL"""


# ---- saved counts of an earlier run --------------------------------------------

_INT = "'[+-]?[0-9]+'"

SAVED_LINES = f"""
  saved_word_fields AS (
    SELECT part_file, corpus, line, string_split(regexp_replace(line, '\\t+\\z', ''), chr(9)) AS f FROM saved_word_counts
  ),
  saved_word_typed AS (
    SELECT part_file, corpus, line, f, f[1] AS word,
           CASE WHEN len(f) = 6 AND regexp_full_match(f[3], {_INT}) THEN TRY_CAST(f[3] AS INTEGER) END AS decade,
           CASE WHEN len(f) = 6 AND regexp_full_match(f[4], {_INT}) THEN TRY_CAST(f[4] AS BIGINT) END AS n,
           CASE WHEN len(f) = 6 AND regexp_full_match(f[5], {_INT}) THEN TRY_CAST(f[5] AS BIGINT) END AS c,
           CASE WHEN length(line) = 0 THEN 'empty' WHEN len(f) <> 6 THEN 'field_count' WHEN f[2] <> '*' THEN 'bad_marker' END AS early
    FROM saved_word_fields
  ),
  saved_words AS (
    SELECT *, coalesce(early, CASE WHEN decade IS NULL OR n IS NULL OR c IS NULL THEN 'bad_number' END) AS reason
    FROM saved_word_typed
  ),
  saved_pair_fields AS (
    SELECT part_file, corpus, line, string_split(regexp_replace(line, '\\t+\\z', ''), chr(9)) AS f FROM saved_pair_counts
  ),
  saved_pairs AS (
    SELECT part_file, corpus, line, f[1] AS w1, f[2] AS w2, decade, c12,
           CASE WHEN length(line) = 0 THEN 'empty' WHEN len(f) <> 6 THEN 'field_count'
                WHEN decade IS NULL OR c12 IS NULL THEN 'bad_number' END AS reason
    FROM (
      SELECT *, CASE WHEN len(f) = 6 AND regexp_full_match(f[3], {_INT}) THEN TRY_CAST(f[3] AS INTEGER) END AS decade,
                CASE WHEN len(f) = 6 AND regexp_full_match(f[6], {_INT}) THEN TRY_CAST(f[6] AS BIGINT) END AS c12
      FROM saved_pair_fields
    )
  )"""

# Typed rows of valid saved lines.
SAVED_WORD_COUNT_ROWS = _with(SAVED_LINES) + (
    "\nSELECT part_file, corpus, word, decade, n, c FROM saved_words WHERE reason IS NULL"
)
SAVED_PAIR_COUNT_ROWS = _with(SAVED_LINES) + (
    "\nSELECT part_file, corpus, w1, w2, decade, c12 FROM saved_pairs WHERE reason IS NULL"
)

# Skipped saved lines with their reason.
TRUNCATED_STAGE_LINES = _with(SAVED_LINES) + """
SELECT 'word' AS kind, part_file, corpus, line, reason FROM saved_words WHERE reason IS NOT NULL
UNION ALL SELECT 'pair' AS kind, part_file, corpus, line, reason FROM saved_pairs WHERE reason IS NOT NULL"""

# Saved keys split over several valid lines.
SAVED_COUNT_FRAGMENTS = _with(SAVED_LINES) + """
, keyed AS (
    SELECT 'word' AS kind, corpus, decade, word AS w1, NULL::VARCHAR AS w2, part_file, c AS value FROM saved_words WHERE reason IS NULL
    UNION ALL SELECT 'pair', corpus, decade, w1, w2, part_file, c12 FROM saved_pairs WHERE reason IS NULL
  )
SELECT kind, corpus, decade, w1, w2, count(*) AS lines, count(DISTINCT part_file) AS part_files, CAST(sum(value) AS BIGINT) AS total
FROM keyed GROUP BY kind, corpus, decade, w1, w2 HAVING count(*) >= 2"""

# Do the saved word counts add up to the stated n?
SAVED_STAGE_CONSISTENCY = _with(SAVED_LINES) + """
SELECT corpus, decade, count(*) AS lines, count(DISTINCT word) AS words, CAST(sum(c) AS BIGINT) AS sum_c,
       count(DISTINCT n) AS n_values, max(n) AS n, CASE WHEN max(n) <> 0 THEN sum(c) / max(n) END AS coverage
FROM saved_words WHERE reason IS NULL GROUP BY corpus, decade"""

# One consolidated row per saved word key.
UPSERT_SAVED_COUNTS = _with(SAVED_LINES) + """
SELECT corpus, decade, word, CAST(sum(c) AS BIGINT) AS c, max(n) AS n, count(DISTINCT part_file) AS files
FROM saved_words WHERE reason IS NULL GROUP BY corpus, decade, word"""

# Top 100 pairs from the saved counts.
COLLOCATIONS_FROM_SAVED_COUNTS = _with(SAVED_LINES) + f"""
, words AS (
    SELECT corpus, decade, word, CAST(sum(c) AS BIGINT) AS c, max(n) AS n FROM saved_words WHERE reason IS NULL GROUP BY ALL
  ),
  pairs AS (
    SELECT corpus, decade, w1, w2, CAST(sum(c12) AS BIGINT) AS c12 FROM saved_pairs
    WHERE reason IS NULL AND decade <> 0
      AND regexp_full_match(string_split(regexp_replace(line, '\\t+\\z', ''), chr(9))[4], '[+-]?[0-9]+')
      AND regexp_full_match(string_split(regexp_replace(line, '\\t+\\z', ''), chr(9))[5], '[+-]?[0-9]+')
      AND TRY_CAST(string_split(regexp_replace(line, '\\t+\\z', ''), chr(9))[4] AS BIGINT) IS NOT NULL
      AND TRY_CAST(string_split(regexp_replace(line, '\\t+\\z', ''), chr(9))[5] AS BIGINT) IS NOT NULL
    GROUP BY ALL
  ),
  scored AS (
    SELECT p.corpus, p.decade, p.w1, p.w2, a.c AS c1, b.c AS c2, p.c12, a.n,
           {g2_sql('a.c', 'b.c', 'p.c12', 'a.n')} AS llr
    FROM pairs p
    JOIN words a ON a.corpus = p.corpus AND a.decade = p.decade AND a.word = p.w1
    JOIN words b ON b.corpus = p.corpus AND b.decade = p.decade AND b.word = p.w2
  )""" + top_k_sql()


# ---- reviews --------------------------------------------------------------------

REVIEWS = """
  reviews AS (
    SELECT review_id, corpus, decade, regexp_replace(w1, '^\\s+|\\s+$', '', 'g') AS w1,
           regexp_replace(w2, '^\\s+|\\s+$', '', 'g') AS w2,
           lower(regexp_replace(verdict, '^\\s+|\\s+$', '', 'g')) AS verdict, category, reviewer, reviewed_at
    FROM pair_reviews
  ),
  latest AS (
    SELECT corpus, decade, w1, w2, verdict, reviewer, category, reviewed_at, reviews FROM (
      SELECT *, row_number() OVER (PARTITION BY corpus, decade, w1, w2 ORDER BY reviewed_at DESC, review_id DESC) AS pick,
             count(*) OVER (PARTITION BY corpus, decade, w1, w2) AS reviews
      FROM reviews WHERE verdict IS NOT NULL
    ) WHERE pick = 1
  )"""

# Current verdict of every reviewed pair.
LATEST_REVIEW_PER_PAIR = _with(REVIEWS) + "\nSELECT * FROM latest"

# Good, bad and pending reviews per corpus and category.
REVIEW_SUMMARY = _with(REVIEWS) + """
SELECT corpus, category, count(*) AS reviews,
       CAST(sum(CASE WHEN verdict = 'good' THEN 1 ELSE 0 END) AS BIGINT) AS good,
       CAST(sum(CASE WHEN verdict = 'bad' THEN 1 ELSE 0 END) AS BIGINT) AS bad,
       CAST(sum(CASE WHEN verdict IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS pending
FROM reviews GROUP BY corpus, category"""

# Agreement of reviewers' latest verdicts.
REVIEW_AGREEMENT = _with(REVIEWS) + """
, per_reviewer AS (
    SELECT corpus, decade, w1, w2, reviewer, verdict FROM (
      SELECT *, row_number() OVER (PARTITION BY corpus, decade, w1, w2, reviewer ORDER BY reviewed_at DESC, review_id DESC) AS pick
      FROM reviews WHERE verdict IS NOT NULL
    ) WHERE pick = 1
  )
SELECT corpus, decade, w1, w2, count(*) AS reviewers,
       CAST(sum(CASE WHEN verdict = 'good' THEN 1 ELSE 0 END) AS BIGINT) AS good_votes,
       CAST(sum(CASE WHEN verdict = 'bad' THEN 1 ELSE 0 END) AS BIGINT) AS bad_votes,
       (sum(CASE WHEN verdict = 'good' THEN 1 ELSE 0 END) = 0 OR sum(CASE WHEN verdict = 'bad' THEN 1 ELSE 0 END) = 0) AS agreed
FROM per_reviewer GROUP BY corpus, decade, w1, w2 HAVING count(*) >= 2"""

# Reviewed pairs with their score and position.
REVIEWED_PAIR_SCORES = _with(*CORE_STEPS, REVIEWS) + """
, ordered AS (
    SELECT corpus, decade, w1, w2, llr,
           row_number() OVER (PARTITION BY corpus, decade ORDER BY round(llr, 6) DESC, w1, w2) AS pos
    FROM scored
  )
SELECT l.corpus, l.decade, l.w1, l.w2, l.verdict, o.pos, o.llr, coalesce(o.pos <= 100, false) AS in_report
FROM latest l LEFT JOIN ordered o USING (corpus, decade, w1, w2)"""

# Review coverage of the report.
REPORT_REVIEW_COVERAGE = _with(*CORE_STEPS, REVIEWS) + _REPORT + """
SELECT r.corpus, r.decade, count(*) AS listed, count(l.verdict) AS reviewed,
       CAST(sum(CASE WHEN l.verdict = 'good' THEN 1 ELSE 0 END) AS BIGINT) AS good,
       CASE WHEN count(l.verdict) > 0 THEN sum(CASE WHEN l.verdict = 'good' THEN 1 ELSE 0 END) / count(l.verdict) END AS precision
FROM report r LEFT JOIN latest l USING (corpus, decade, w1, w2) GROUP BY r.corpus, r.decade"""


def _deduplicated(sql: str) -> str:
    """The statement over record tables with one row per record key."""
    return sql.replace("FROM unigram_records\n", "FROM (SELECT DISTINCT ON (rec_key) * FROM unigram_records)\n").replace(
        "FROM bigram_records\n", "FROM (SELECT DISTINCT ON (rec_key) * FROM bigram_records)\n"
    )


# Top 100 pairs counting each record key once.
DEDUPLICATED_COLLOCATION_REPORT = _deduplicated(COLLOCATION_REPORT)

# Spread of scores and ranks of pairs listed in several decades.
PAIR_SCORE_STABILITY = _with(*CORE_STEPS) + _REPORT + """
SELECT corpus, w1, w2, count(*) AS decades, max(decade) - min(decade) + 1 AS span, avg(llr) AS mean_llr,
       min(llr) AS min_llr, max(llr) AS max_llr, stddev_samp(llr) AS stddev_llr, avg(rank) AS mean_rank
FROM report GROUP BY corpus, w1, w2 HAVING count(*) >= 2"""

# Strongest partners of the busiest first word on each side.
WORD_ASSOCIATION_PROFILE = _with(*CORE_STEPS) + """
, busiest AS (
    SELECT w1 FROM split_bigrams WHERE corpus = 'eng' GROUP BY w1 ORDER BY count(*) DESC, w1 LIMIT 1
  ),
  sides AS (
    SELECT corpus, decade, 'right' AS side, w2 AS partner, w1, w2, c12, llr FROM scored
    WHERE corpus = 'eng' AND w1 = (SELECT w1 FROM busiest)
    UNION ALL
    SELECT corpus, decade, 'left' AS side, w1 AS partner, w1, w2, c12, llr FROM scored
    WHERE corpus = 'eng' AND w2 = (SELECT w1 FROM busiest)
  )
SELECT corpus, decade, side, CAST(rank AS INTEGER) AS rank, partner, c12, llr FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus, decade, side ORDER BY round(llr, 6) DESC, w1, w2) AS rank
  FROM sides
) WHERE rank <= 10"""
