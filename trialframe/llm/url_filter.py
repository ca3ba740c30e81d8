"""URL verdicts: rules first, then a logistic regression on character n-grams.

Everything runs in Spark's own functions. The regression learns from a small
table of labelled URLs; each step of its fit is one aggregate over that table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.session import materialize
from trialframe.sources.tables import read_table

#: (verdict, host and beginning of the path)
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
GRAM = 4
WEIGHTS = 4096
MAX_LABELLED = 2000
STEPS = 15

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path; both empty for null and for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER), F.regexp_extract(url, _PARTS, 2)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest rule that fits the host or a parent domain and begins the path; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def hashed_grams(host: Column, path: Column) -> Column:
    """Distinct hashed character n-grams of host and path; number 0 is the constant."""
    text = F.concat(F.lit("^"), host, path, F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - GRAM + 1)), lambda i: text.substr(i, F.lit(GRAM)))
    slots = F.transform(grams, lambda g: (F.pmod(F.xxhash64(g), F.lit(WEIGHTS - 1)) + 1).cast("int"))
    return F.array_distinct(F.concat(F.array(F.lit(0)), slots))


def _probability(grams: Column, weights: list[float]) -> Column:
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")  # folded into one constant
    return 1 / (1 + F.exp(-F.aggregate(grams, F.lit(0.0), lambda s, g: s + F.get(table, g))))


def fit(labelled: DataFrame, steps: int = STEPS) -> list[float]:
    """Weights of a logistic regression on ``grams`` for ``label`` (0 or 1).

    ``labelled`` is small. Gradient steps are scaled by each weight's past
    gradients. Without rows all weights are 0.
    """
    labelled = materialize(labelled.select("grams", F.col("label").cast("double").alias("label")))
    weights, past = [0.0] * WEIGHTS, [1e-6] * WEIGHTS
    for _ in range(steps):
        error = F.col("label") - _probability(F.col("grams"), weights)
        for slot, slope in labelled.select(F.explode("grams").alias("slot"), error.alias("error")).groupBy("slot").agg(F.sum("error")).collect():
            slope -= 0.01 * weights[slot]
            past[slot] += slope * slope
            weights[slot] += 0.3 * slope / math.sqrt(past[slot])
    return weights


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules=RULES, url_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """Host, path, rule and verdict of every row of ``pages``.

    ``labelled`` has ``url`` and ``label`` (1: block), at most a few thousand rows.
    By default it is made of at most ``MAX_LABELLED`` URLs that the rules settle,
    so the regression carries the rules' habits over to other hosts. Null and
    unusual URLs are judged like others by what host and path they have.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        settled = parts.where("found is not null").select("host", "path", (F.col("found.verdict") == "block").alias("label"))
        labelled = settled.distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(MAX_LABELLED)
    else:
        host, path = host_and_path(F.col("url"))
        labelled = labelled.where("label is not null").select(host.alias("host"), path.alias("path"), "label")
    weights = fit(labelled.select(hashed_grams(F.col("host"), F.col("path")).alias("grams"), "label"))
    blocked = _probability(hashed_grams(F.col("host"), F.col("path")), weights)
    return parts.withColumn("block_score", blocked).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "block_score",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
