"""Decide which URLs to crawl: by rules where they reach, by gradient-boosted trees elsewhere.

The URLs that the rules decide are the labelled examples.  The trees learn from
the look of these URLs, and from how often URLs under the same host ending were
blocked, and so carry the rule makers' choices over to the remaining URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.text import read_table
from provenant.workspace import shared_root

RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
MOST_LABELLED = 20_000  # labelled URLs that the trees are trained on, at most
FOLDS = 5  # an example sees how its host ending was judged in the other folds only
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_blocked"]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty if the URL is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract("url", _PARTS, k), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), _UPPER, _UPPER.lower()), "path": part(2)})


def matching_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null.

    A rule ``host/path`` fits the host and all its subdomains if the URL's path
    starts with the rule's.
    """
    found = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        host, slash, path = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host)) & F.startswith("path", F.lit(slash + path))
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule: string, verdict: string>"))


def with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, and ``suffix``, the last two labels of the host."""
    url = F.coalesce("url", F.lit(""))
    length = F.char_length(url)
    some = F.greatest(length, F.lit(1))
    share = lambda c: (length - F.char_length(F.replace(url, c, F.lit("")))) / some
    characters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    entropy = F.aggregate(F.transform(characters, share), F.lit(0.0), lambda total, p: total - p * F.log2(p))
    return urls.withColumns({
        "length": length.cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / some,
        "entropy": entropy,
        "parameters": F.regexp_count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit("[^&]+")).cast("double"),
        "suffix": F.substring_index("host", ".", -2),
    })


def judge(urls: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``urls`` (with a column ``url``) plus host, path, rule, verdict and ``blocked`` (the trees' vote from 0 to 1).

    The trees are trained on different URLs that a rule decides, at most
    ``most_labelled`` of them, the same ones on each run.  Half of the places
    are for each verdict, and weights restore the verdicts' shares.  How often
    a host ending was blocked is counted over all URLs that a rule decides; for
    an example, its own part of them is left out, so that the count never
    holds the example's own verdict.  If the rules give examples of one verdict
    only, all other URLs get that verdict; without any example they are allowed.

    Null and empty URLs have an empty host and path and are judged like any
    other.  Each row is judged, repeated ones too.  Columns of ``urls`` named
    like a new one are replaced.
    """
    shared_root(urls.sparkSession)
    with_match = lambda rows: with_features(with_parts(rows)).withColumn("match", matching_rule(rules))
    added = ["host", "path", "rule", "verdict", "blocked"]
    kept = [F.col("given")[name].alias(name) for name in urls.columns if name not in added]
    ruled = with_match(urls.select(F.struct("*").alias("given"), "url"))
    known = with_match(urls.select("url").distinct()).where("match is not null").select(
        "url", "suffix", *FEATURES[:-1], (F.col("match.verdict") == "block").cast("double").alias("label"),
        F.pmod(F.xxhash64("url"), F.lit(FOLDS)).alias("fold"),
    )
    counted = [F.sum("blocks").alias("blocks"), F.sum("urls").alias("urls")]
    folds = known.groupBy("suffix", "fold").agg(F.sum("label").alias("blocks"), F.count("label").alias("urls")).checkpoint()
    total = folds.agg(*counted).first()
    sizes = {1.0: total.blocks or 0, 0.0: (total.urls or 0) - (total.blocks or 0)}
    if not all(sizes.values()):
        voted = ruled.withColumn("blocked", F.lit(1.0 if sizes[1.0] else 0.0))
    else:
        places = most_labelled // 2
        blocked, allowed = (
            known.where(F.col("label") == label).orderBy(F.xxhash64("url"), "url").limit(places)
            .withColumn("weight", F.lit(max(1.0, size / places)))
            for label, size in sizes.items()
        )
        endings = folds.groupBy("suffix").agg(*counted)
        share = lambda blocks, of: ((blocks + 1) / (of + 2)).alias("suffix_blocked")
        others = folds.withColumnsRenamed({"blocks": "own_blocks", "urls": "own_urls"}).join(endings, "suffix").select(
            "suffix", "fold", share(F.col("blocks") - F.col("own_blocks"), F.col("urls") - F.col("own_urls"))
        )
        examples = blocked.union(allowed).join(others, ["suffix", "fold"]).checkpoint()
        vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(maxIter=20, maxDepth=4, seed=1, maxMemoryInMB=64, weightCol="weight").fit(vector.transform(examples))
        asked = ruled.join(endings.select("suffix", share(F.col("blocks"), F.col("urls"))), "suffix", "left")
        voted = trees.transform(vector.transform(asked.fillna(0.5, ["suffix_blocked"])))
        voted = voted.withColumn("blocked", vector_to_array("probability")[1])
    verdict = F.coalesce("match.verdict", F.when(F.col("blocked") > 0.5, "block").otherwise("allow"))
    return voted.select(*kept, "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"), "blocked")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge(read_table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")
