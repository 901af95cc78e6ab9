"""URL filter: rules for known hosts, gradient-boosted trees for all others.

The trees see only the form of a URL: lengths, depth, digits, entropy,
parameters, and how often hosts of its suffix were bad among the labelled
URLs. Rules are exact and always win over the trees.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendsmith.llm.common import sized, stored

# (host and path prefix, verdict); a rule covers the host and its subdomains, and the longest one wins.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

# Host words that mark a URL as bad when no labels are given: advertising, gambling, adult and pharmacy spam.
BAD_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "pharmacy", "pills", "poker", "porn", "spam", "viagra", "xxx")

# About as many labelled URLs of each class are used at most to fit the trees.
SAMPLE = 20_000

FEATURES = ("length", "host_length", "host_labels", "hyphens", "depth", "digit_ratio", "entropy", "parameters", "suffix_rate")


def host(url: str = "url") -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: str = "url") -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits the columns host and path, as a struct (rule, verdict), else null."""
    found = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, prefix = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith("." + name)) & F.col("path").startswith(slash + prefix)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*reversed(found))


def word_labels(urls: DataFrame) -> DataFrame:
    """Label URLs (url) by the words of their host: 1 with a bad word, else 0."""
    words = F.split(host(), r"[^a-z]+")
    return urls.select("url", F.arrays_overlap(words, F.array(*map(F.lit, BAD_WORDS))).cast("int").alias("label"))


def _suffix() -> Column:
    return F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)


def lexical(urls: DataFrame) -> DataFrame:
    """Add the lexical features to ``urls``, which has url, host and path."""
    text = F.coalesce("url", F.lit(""))
    n = F.length(text)
    def count(of: Column | str, pattern: str) -> Column:
        return F.regexp_count(of, F.lit(pattern)).cast("double")
    letters = F.array_distinct(F.split(text, ""))
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    entropy = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    return urls.withColumns({
        "length": n.cast("double"), "host_length": F.length("host").cast("double"),
        "host_labels": count("host", r"[^.]+"), "hyphens": count("host", "-"), "depth": count("path", "/[^/]"),
        "digit_ratio": count(text, "[0-9]") / F.greatest(n, F.lit(1)), "entropy": entropy,
        "parameters": count(text, "[?&][^=&#]+=")})


def _vectors(urls: DataFrame, suffixes: DataFrame, rate: float, on: Sequence[str] = ("suffix",)) -> DataFrame:
    known = urls.withColumn("suffix", _suffix()).join(suffixes, list(on), "left").fillna(rate, ["suffix_rate"])
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)


class UrlModel:
    """Boosted trees with the suffix statistics they were fitted with."""

    def __init__(self, trees: GBTClassificationModel, suffixes: DataFrame, rate: float):
        self.trees, self.suffixes, self.rate = trees, suffixes, rate

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``prediction``, 1.0 for bad, to ``urls`` (url, host, path and any columns not named like a feature)."""
        scored = self.trees.transform(_vectors(lexical(urls), self.suffixes, self.rate))
        return scored.select(*urls.columns, "prediction")


def fit(labelled: DataFrame, sample: int = SAMPLE, trees: int = 20, depth: int = 4) -> UrlModel | None:
    """Fit trees on ``labelled`` (url, label 0 or 1), on about ``sample`` URLs of each class at most.

    Suffix statistics count all labelled URLs. While the trees are fitted, a URL
    sees only those of the other half of the URLs, so its own label does not
    show in them. Returns None if one of the classes is missing, since there is
    then nothing to tell apart.
    """
    rows = stored(labelled.filter("label is not null").select("url", "label", host().alias("host"), path().alias("path")))
    n, bad = rows.agg(F.count("*"), F.sum("label")).first()
    if not bad or bad == n:
        return None
    rate = bad / n
    half = F.pmod(F.xxhash64("url"), F.lit(2))

    def rates(*keys: Column) -> DataFrame:
        # Rates of rare suffixes are drawn towards the overall rate, as if ten more URLs had been seen.
        return sized(rows.groupBy(_suffix().alias("suffix"), *keys).agg(
            ((F.sum("label") + 10 * rate) / (F.count("*") + 10)).alias("suffix_rate")))
    chosen = [rows.filter(F.col("label") == label).sample(min(1.0, sample / of), seed=1) for label, of in ((0, n - bad), (1, bad))]
    weight = F.when(F.col("label") == 1, min(n - bad, sample) / min(bad, sample)).otherwise(1.0)
    halved = lexical(chosen[0].unionByName(chosen[1])).withColumn("half", half)
    training = _vectors(halved, rates((1 - half).alias("half")), rate, ["suffix", "half"]).withColumn("weight", weight)
    model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=trees, maxDepth=depth, seed=1)
    return UrlModel(model.fit(stored(training.select("features", "label", "weight"))), rates(), rate)


def filter_urls(pages: DataFrame, model: UrlModel | None, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Judge the URL of each row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule and verdict ("allow" or "block"): the
    verdict of the longest fitting rule, else that of the model; without a
    model all others are allowed. Host and path are empty for a null url or one
    without "://". Each row is judged alone.
    """
    urls = pages.select("page_id", "url", host().alias("host"), path().alias("path"))
    judged = model.judge(urls) if model else urls.withColumn("prediction", F.lit(0.0))
    matched = judged.withColumn("match", matching_rule(rules))
    verdict = F.coalesce("match.verdict", F.when(F.col("prediction") == 1.0, "block").otherwise("allow"))
    return matched.select("page_id", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"))
