"""URL filter: ordered host and path rules, and a logistic regression for all other URLs.

The classifier sees hashed character n-grams of host and path.  Everything runs as
DataFrame expressions and Spark ML stages inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules as (verdict, host and path start).
DEFAULT_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Invented brand names, which say nothing by themselves; with them, both verdicts have as many sites.
BRANDS = ["balox", "verindo", "kumart", "sonelly", "fidarex", "trumbo", "quivano"]
#: Invented sites of the default training table by verdict, and sections for each; every site
#: also has the neutral sections, so that the site's name alone can tell.
TRAINING_SITES = {
    "allow": (
        ["city-library", "open-encyclopedia", "garden-notes", "school-history", "science-weekly", "river-news", "theatre-notes", "mountain-weather", "history-of-art", *BRANDS],
        ["articles/2041", "docs/guide", "blog/2024/05/bread"],
    ),
    "block": (
        [
            "casino-bonus", "best-casino", "royal-casino", "casino", "slots-online", "free-slots", "sports-bets", "lucky-bets",
            "discount-pills", "pills-online", "adult-cams", "adult-chat", "popup-ads", "ads-exchange", "spam-links", "spam-mailer",
        ],
        ["slots/spin-and-win", "buy-cheap-pills-now", "click?aff=99"],
    ),
}
NEUTRAL_SECTIONS = ["en/35332/", "de/12440", "fr/177.html", "es/58", "en/7198#top"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a text without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    return F.translate(host, CAPITALS, SMALL), F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none fits.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        text = F.when(fits, F.lit(rule)).otherwise(text)
        verdict = F.when(fits, F.lit(rule_verdict)).otherwise(verdict)
    return text, verdict


def _grams(host: Column, path: Column, sizes: Sequence[int]) -> Column:
    """Distinct character n-grams of host and path; digits count as one character, as ids say nothing."""
    text = F.regexp_replace(F.concat(F.lit("^"), host, F.translate(path, CAPITALS, SMALL), F.lit("$")), r"\d+", "0")
    each = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda i, n=n: F.substring(text, i, F.lit(n)))
        for n in sizes
    ]
    return F.array_distinct(F.concat(*each))


def training_urls(spark: SparkSession) -> DataFrame:
    """The default labelled table (``url``, ``verdict``), built from the invented sites above."""
    rows = [
        (f"https://{site}.example/{path}", verdict)
        for verdict, (sites, sections) in TRAINING_SITES.items()
        for site in sites
        for path in sections + NEUTRAL_SECTIONS
    ]
    return spark.createDataFrame(rows, "url string, verdict string")


def train_url_classifier(labelled: DataFrame, sizes: Sequence[int] = (3, 4, 5), buckets: int = 1 << 16) -> PipelineModel:
    """Fit on a small table of URLs (``url``) with a ``verdict`` of allow or block."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.select(_grams(host, path, sizes).alias("grams"), (F.col("verdict") == "block").cast("double").alias("label"))
    hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features")
    model: LogisticRegressionModel = LogisticRegression(maxIter=30, regParam=0.001).fit(hashing.transform(rows.where("label is not null")))
    return PipelineModel([hashing, model])


def filter_urls(
    pages: DataFrame,
    classifier: PipelineModel,
    rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
    sizes: Sequence[int] = (3, 4, 5),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Host, path, fitting rule and verdict of every URL.

    The rule's verdict holds where one fits, the classifier's elsewhere.  A null URL or
    one without ``://`` has an empty host and path and is judged by the classifier
    too.  Repeated rows give repeated results; other columns of ``pages`` are not read.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumns({"rule": rule, "rule_verdict": verdict, "grams": _grams(F.col("host"), F.col("path"), sizes)})
    learned = F.when(F.col("prediction") == 1.0, F.lit("block")).otherwise(F.lit("allow"))
    return classifier.transform(judged).select(
        id_col, "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict")
    )
