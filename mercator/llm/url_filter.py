"""Judging page addresses: rules for known sites, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path. It learns from a small table of labelled URLs (``labelled_urls.csv``, made
up for this purpose, or the caller's own).
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, below a path that starts with ``/``."""

    verdict: str
    host: str
    path: str = "/"


#: Allowed and blocked sections; a longer rule overrides a shorter one.
SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits as a struct (rule, verdict); null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def _grams(text: Column, mark: str, sizes: Sequence[int]) -> Column:
    """All substrings of the given sizes of ``^text$``, marked with where they come from."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    return F.flatten(
        F.array(
            *(
                F.transform(
                    F.when(F.length(framed) >= n, F.sequence(F.lit(1), F.length(framed) - (n - 1))).otherwise(
                        F.array().cast("array<int>")
                    ),
                    lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))),
                )
                for n in sizes
            )
        )
    )


def url_grams(host: Column, path: Column, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    return F.concat(_grams(host, "h", sizes), _grams(path, "p", sizes))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the package: url, unwanted (0 or 1)."""
    with resources.files(__package__).joinpath("labelled_urls.csv").open(encoding="utf-8") as lines:
        rows = [(row["url"], float(row["unwanted"])) for row in csv.DictReader(lines)]
    return spark.createDataFrame(rows, "url string, unwanted double")


def train_url_model(labelled: DataFrame, buckets: int = 1 << 14, penalty: float = 0.01) -> PipelineModel:
    """Fit the classifier on rows of (url, unwanted); the table should have at most some ten thousand rows."""
    rows = labelled.select(
        F.col("unwanted").cast("double").alias("label"),
        url_grams(url_host(F.col("url")), url_path(F.col("url"))).alias("grams"),
    ).where(F.col("label").isNotNull())
    steps = [
        HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=penalty, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(rows)


def judge_urls(
    pages: DataFrame, model: PipelineModel, rules: Sequence[Rule] = SITE_RULES, block_from: float = 0.7
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, score.

    ``verdict`` is that of the longest fitting rule, else ``block`` where the
    model's ``score`` reaches ``block_from``. A null URL, or one without ``://``,
    has an empty host and path, which fit no rule, and is allowed with score 0.
    Repeated rows are judged alike; other columns of ``pages`` are ignored.
    """
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    scored = model.transform(rows.withColumn("grams", url_grams(F.col("host"), F.col("path"))))
    empty = F.concat("host", "path") == ""
    scored = scored.select(
        "page_id",
        "host",
        "path",
        matching_rule(F.col("host"), F.col("path"), rules).alias("fit"),
        F.when(empty, 0.0).otherwise(vector_to_array("probability")[1]).alias("score"),
    )
    learned = F.when(F.col("score") >= block_from, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", learned).alias("verdict"), "score",
    )
