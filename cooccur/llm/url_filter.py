"""URL filter: host and path rules, and boosted trees for the URLs no rule covers.

The URLs that rules decide are the labelled examples.  Gradient-boosted trees
learn from their lexical features and from how often URLs of the same host suffix
were blocked, and judge the rest.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.llm.common import read_table, store, union_all

# (host, path, verdict); a rule holds for its host and all subdomains.
Rule = tuple[str, str, str]

# Labelled URLs of each verdict that the trees are fitted on, at most.
URLS_PER_VERDICT = 10_000
TREES = 12
DEPTH = 4
FEATURES = [
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio",
    "hyphens", "parameters", "entropy", "suffix_blocked", "suffix_share",
]


def host_of(url: Column) -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, rule).otherwise(chosen)
    return chosen


def _lexical(urls: DataFrame) -> DataFrame:
    """Lexical features of ``url``, ``host`` and ``path``."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    shares = F.transform(
        F.array_distinct(F.split(url, "")),
        lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length,
    )
    entropy = F.aggregate(shares, F.lit(0.0), lambda sum_, p: sum_ - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return urls.select(
        "*",
        F.length(url).cast("double").alias("url_length"),
        F.length(host).cast("double").alias("host_length"),
        F.length(path).cast("double").alias("path_length"),
        count(host, r"\.").alias("host_depth"),
        count(path, "/").alias("path_depth"),
        (count(url, "[0-9]") / length).alias("digit_ratio"),
        count(host, "-").alias("hyphens"),
        count(url, r"[?&][^=&#]+=").alias("parameters"),
        entropy.alias("entropy"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` (url) with host, path, rule and verdict, ``allow`` or ``block``.

    The longest fitting rule decides; where none fits, the trees do.  If the
    labelled URLs have a single verdict, or there are none, so do the others
    (``allow`` if none).  A null url has an empty host and path.  Existing columns of
    these names are replaced.

    A URL counts once for the trees, however many pages have it."""
    kept = [c for c in pages.columns if c not in {"host", "path", "rule", "verdict"}]
    urls = pages.select(*kept).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    urls = urls.withColumn("_ruled", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = (F.col("verdict") == "block").cast("double")
    labelled = store(urls.where("_ruled is not null").select("url", "host", "path", "_ruled.verdict").distinct(), "urls")
    # Counted over all labelled URLs, so that rare suffixes are known too; in practice one row per top-level domain.
    suffix = F.substring_index("host", ".", -1).alias("suffix")
    counted = store(labelled.groupBy(suffix).agg(F.count("*").alias("n"), F.sum(blocked).alias("blocked")), "url-suffixes")
    everything = counted.agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).first()
    rest = F.lit("block" if everything["n"] and everything["blocked"] == everything["n"] else "allow")
    if everything["n"] and 0 < everything["blocked"] < everything["n"]:
        base = everything["blocked"] / everything["n"]
        numbers = {"block": everything["blocked"], "allow": everything["n"] - everything["blocked"]}
        # Each verdict keeps its weight if its URLs are more than the trees are fitted on.
        sample = union_all(
            [
                labelled.where(F.col("verdict") == verdict)
                .orderBy(F.xxhash64("url"), "url")
                .limit(URLS_PER_VERDICT)
                .withColumn("weight", F.lit(max(1.0, number / URLS_PER_VERDICT)))
                for verdict, number in numbers.items()
            ]
        )
        sample = store(_lexical(sample).withColumn("label", blocked), "url-sample")
        suffixes = counted.select(
            "suffix",
            ((F.col("blocked") + 10 * base) / (F.col("n") + 10)).alias("suffix_blocked"),
            (F.col("n") / everything["n"]).alias("suffix_share"),
        )

        def vectors(rows: DataFrame) -> DataFrame:
            known = rows.join(suffixes, "suffix", "left").fillna({"suffix_blocked": base, "suffix_share": 0.0})
            return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(known)

        model = GBTClassifier(featuresCol="_features", maxIter=TREES, maxDepth=DEPTH, seed=1, weightCol="weight").fit(
            vectors(sample).select("_features", "label", "weight").coalesce(1)
        )
        model.setProbabilityCol("_probability").setRawPredictionCol("_raw").setPredictionCol("_predicted")
        # Distinct names keep columns of the pages apart from the features.
        urls = urls.select(F.struct("*").alias("_page"), "url", "host", "path")
        judged = model.transform(vectors(_lexical(urls)))
        urls = judged.select("_page.*", vector_to_array("_probability")[1].alias("_blocked"))
        rest = F.when(F.col("_blocked") >= 0.5, "block").otherwise("allow")
    return urls.select(
        *kept, "host", "path", F.col("_ruled.rule").alias("rule"), F.coalesce("_ruled.verdict", rest).alias("verdict")
    )


RULES: list[Rule] = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
