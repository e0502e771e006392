"""URL filter: allow and block rules first, a trained model for the URLs that no rule fits.

The model is a logistic regression on hashed character trigrams of host and
path.  It is fitted on a small labelled table; every URL is then scored by
native expressions over the learned weights, inside the scan, without a
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warpscore.sources.tables import read_table

_AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host, then a path prefix; it covers the host and its subdomains."""

    pattern: str
    verdict: str


CITY_RULES = [
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
]


@dataclass(frozen=True)
class UrlModel:
    """Weights by trigram bucket, and the intercept."""

    weights: list[float]
    intercept: float


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _AUTHORITY, 1), _ASCII, _ASCII.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _AUTHORITY, 2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    Of rules equally long, the one with the longer host counts.  The rules
    become part of the expression, so keep the list to a few hundred.
    """
    tests = []
    for rule in sorted(rules, key=lambda r: (-len(r.pattern), -r.pattern.index("/"))):
        domain, _, start = rule.pattern.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        found = F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        tests.append(F.when(inside & path.startswith("/" + start), found))
    return F.coalesce(*tests) if tests else F.lit(None).cast("struct<rule:string,verdict:string>")


def trigram_buckets(host: Column, path: Column, dimensions: int) -> Column:
    """Distinct buckets of the character trigrams; those of host and path are kept apart."""

    def grams(part: str, text: Column) -> Column:
        found = F.regexp_extract_all(F.concat(F.lit("^"), text, F.lit("$")), F.lit(r"(?s)(?=(.{3}))"), F.lit(1))
        return F.transform(found, lambda g: F.pmod(F.xxhash64(F.lit(part), g), F.lit(dimensions)).cast("int"))

    return F.array_distinct(F.concat(grams("host", host), grams("path", path)))


def train_url_model(labelled: DataFrame, dimensions: int = 2048, iterations: int = 40) -> UrlModel:
    """Fit on a small table of ``url`` and ``label`` (1 to block, 0 to allow).

    A table with one label only gives that label to every URL; an empty one
    allows every URL.  Rows without a label are ignored.
    """
    known = labelled.where(F.col("label").isin(0, 1))
    seen = {int(r["label"]) for r in known.select("label").distinct().collect()}
    if len(seen) < 2:
        return UrlModel([0.0] * dimensions, 20.0 if seen == {1} else -20.0)
    vectors = CountVectorizerModel.from_vocabulary(
        [str(b) for b in range(dimensions)], inputCol="terms", outputCol="features"
    )
    terms = trigram_buckets(host_of(F.col("url")), path_of(F.col("url")), dimensions).cast("array<string>")
    rows = vectors.transform(known.select(F.col("label").cast("double").alias("label"), terms.alias("terms")))
    fitted = LogisticRegression(maxIter=iterations, regParam=0.001, standardization=False).fit(rows)
    return UrlModel([float(w) for w in fitted.coefficients], float(fitted.intercept))


def block_probability(host: Column, path: Column, model: UrlModel) -> Column:
    """The model's probability, from 0 to 1, that the URL belongs on the block list."""
    weights = F.lit(np.array(model.weights))
    buckets = trigram_buckets(host, path, len(model.weights))
    logit = F.aggregate(buckets, F.lit(model.intercept), lambda total, b: total + weights[b])
    return 1.0 / (1.0 + F.exp(-logit))


def judge_urls(df: DataFrame, rules: list[Rule], model: UrlModel, url: str = "url", threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to every row.

    Columns of those names are replaced.  A null URL, or one without
    ``://``, has an empty host and path and is left to the model.
    """
    parts = df.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    host, path = F.col("host"), F.col("path")
    judged = parts.withColumns(
        {"rule": fitting_rule(host, path, rules), "block_score": block_probability(host, path, model)}
    )
    learned = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return judged.withColumns({"verdict": F.coalesce(F.col("rule.verdict"), learned), "rule": F.col("rule.rule")})


def labelled_by_rules(urls: DataFrame, rules: list[Rule], rows: int) -> DataFrame:
    """A labelled table of at most ``rows`` different URLs that the rules decide, picked by hash."""
    found = fitting_rule(host_of(F.col("url")), path_of(F.col("url")), rules)
    decided = urls.select("url", found["verdict"].alias("verdict")).where("verdict is not null").distinct()
    picked = decided.orderBy(F.xxhash64("url")).limit(rows)
    return picked.select("url", (F.col("verdict") == "block").cast("int").alias("label"))


def page_url_verdicts(
    spark: SparkSession, data_dir: str, rules: list[Rule] = CITY_RULES, training_rows: int = 4000
) -> DataFrame:
    """A verdict for every page's URL.

    The model learns from at most ``training_rows`` URLs that the rules decide
    and carries their pattern over to hosts that no rule names.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(labelled_by_rules(pages, rules, training_rows))
    return judge_urls(pages, rules, model).select("page_id", "host", "path", "rule", "verdict", "block_score")
