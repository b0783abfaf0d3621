"""Allowing and blocking urls by rules, and by a model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path,
fitted on a small table of labelled urls.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Number of hashed features.
FEATURES = 1 << 16
SIZES = (3, 4)


def host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits host and path, null if none does.

    A rule is (verdict, pattern); a pattern such as ``example.org/es/`` is a host, which stands for its
    subdomains too, and the start of a path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, pattern in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = pattern.partition("/")
        fits = ((F.col("host") == site) | F.col("host").endswith("." + site)) & F.col("path").startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(pattern).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return urls.withColumn("_found", found).withColumns({"rule": F.col("_found.rule"), "rule_verdict": F.col("_found.verdict")}).drop("_found")


def features(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of host and path, each kept apart and marked where it begins and ends."""
    grams = set()
    for kind, text in ((b"h", host), (b"p", path)):
        data = b"^" + text.encode() + b"$"
        grams |= {zlib.crc32(kind + data[i : i + n]) % FEATURES for n in SIZES for i in range(max(1, len(data) - n + 1))}
    return np.fromiter(grams, np.int64)


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    offset: float

    def block(self, host: str, path: str) -> float:
        """Probability that a url should be blocked."""
        found = features(host, path)
        return float(1 / (1 + np.exp(-np.clip(self.weights[found].sum() / np.sqrt(len(found)) + self.offset, -30, 30))))


def fit_urls(labelled: pd.DataFrame, rounds: int = 200, rate: float = 1.0, decay: float = 1e-4) -> UrlModel:
    """Logistic regression on a small table of host, path and verdict; without examples every url is as likely blocked as not."""
    weights, offset = np.zeros(FEATURES), 0.0
    if len(labelled):
        found = [features(h, p) for h, p in zip(labelled.host, labelled.path)]
        row, column = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
        value = np.repeat([1 / np.sqrt(len(f)) for f in found], [len(f) for f in found])
        wanted = (labelled.verdict == "block").to_numpy(float)
        squares, of_offset = np.full(FEATURES, 1e-8), 1e-8
        for _ in range(rounds):
            seen = np.bincount(row, weights[column] * value, len(found)) + offset
            error = (1 / (1 + np.exp(-np.clip(seen, -30, 30))) - wanted) / len(found)
            gradient = np.bincount(column, error[row] * value, FEATURES) + decay * weights
            squares += gradient**2
            of_offset += error.sum() ** 2
            weights -= rate * gradient / np.sqrt(squares)
            offset -= rate * error.sum() / np.sqrt(of_offset)
    return UrlModel(weights, float(offset))


def labelled_by_rules(matched: DataFrame, examples: int = 5_000) -> pd.DataFrame:
    """At most ``examples`` different urls that a rule decides, the same in every run, as labelled table for ``fit_urls``."""
    known = matched.where("rule is not null").select("host", "path", F.col("rule_verdict").alias("verdict")).distinct()
    return known.orderBy(F.xxhash64("host", "path"), "host", "path").limit(examples).toPandas()


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: pd.DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) for every page.

    Where no rule fits, the model's score from 0.5 on blocks; it learns from ``labelled`` (host, path, verdict)
    or, without it, from the urls that the rules decide.  A null url has an empty host and path.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    matched = match_rules(parts, rules)
    model = fit_urls(labelled_by_rules(matched) if labelled is None else labelled)
    score = F.pandas_udf(lambda h, p: pd.Series([model.block(*x) for x in zip(h, p)], dtype="float64"), "double")
    scored = matched.withColumn("block_score", score("host", "path"))
    own = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", own).alias("verdict"), "block_score")
