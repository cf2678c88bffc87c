"""URL filter: host and path rules first, and boosted trees over lexical features for the rest."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.scratch import stored
from rankforge.llm.trees import BoostedTrees, fit_trees

#: (verdict, host and path): a rule holds for the host and its subdomains where the path starts alike.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Words that mark a host as advertising, adult, gambling or spam, for labelling URLs to learn from.
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
SAMPLE_ROWS = 50_000


def host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a null or a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct (verdict, rule); null where none does."""
    choice = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith(slash + start)
        choice = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(choice)
    return choice


def lexical_features(url: str, suffix_share: dict[str, float], usual: float) -> list[float]:
    """Lengths, depth, digit ratio, entropy, parameter count and the blocked share of the host's suffix."""
    rest = url.partition("://")[2]
    name = rest.split("/")[0].split("?")[0].split("#")[0].lower()
    query = rest.partition("?")[2].partition("#")[0]
    place = rest[len(name) :].split("?")[0].split("#")[0]
    counts = Counter(name)
    entropy = -sum(c / len(name) * log2(c / len(name)) for c in counts.values()) if name else 0.0
    return [
        len(rest),
        len(name),
        len(place),
        name.count("."),
        name.count("-"),
        sum(1 for part in place.split("/") if part),
        sum(c.isdigit() for c in rest) / max(1, len(rest)),
        sum(c.isdigit() for c in name) / max(1, len(name)),
        entropy,
        sum(1 for part in query.split("&") if part),
        max((len(part) for part in name.split(".")), default=0),
        suffix_share.get(name.rpartition(".")[2], usual),
    ]


@dataclass
class UrlModel:
    """Trees, the smoothed blocked share by host suffix, and the share for suffixes not seen."""

    trees: BoostedTrees
    suffix_share: dict[str, float]
    usual: float

    def features(self, urls: list[str | None]) -> np.ndarray:
        return np.array([lexical_features(u or "", self.suffix_share, self.usual) for u in urls], np.float64).reshape(len(urls), 12)


def train_url_model(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> UrlModel:
    """Fit on at most ``rows`` rows of ``labelled`` (url, blocked 0 or 1), chosen by a hash of the URL.

    Null URLs or labels are left out. Without rows, nothing is blocked.
    """
    known = labelled.where("url is not null and blocked is not null").select("url", "blocked")
    # collecting the limit itself would send the first rows of every partition to the driver
    sample = stored(known.orderBy(F.xxhash64("url"), "url").limit(rows), "url-sample").collect()
    y = np.array([r.blocked for r in sample], np.float64)
    usual = (float(y.sum()) + 0.5) / (len(y) + 2)
    groups: dict[str, list[float]] = {}
    for r in sample:
        name = r.url.partition("://")[2].split("/")[0].split("?")[0].split("#")[0].lower()
        groups.setdefault(name.rpartition(".")[2], []).append(r.blocked)
    shares = {k: (sum(v) + 20 * usual) / (len(v) + 20) for k, v in groups.items()}
    model = UrlModel(fit_trees(np.zeros((0, 12)), np.zeros(0)), shares, usual)
    model.trees = fit_trees(model.features([r.url for r in sample]), y)
    return model


def label_by_host_words(urls: DataFrame, words: tuple[str, ...] = UNWANTED_HOST_WORDS) -> DataFrame:
    """(url, blocked): 1 where a part of the host, between dots and hyphens, is one of ``words``."""
    part = F.split(host("url"), "[.-]")
    hit = reduce(Column.__or__, [F.array_contains(part, w) for w in words])
    return urls.select("url", hit.cast("int").alias("blocked"))


def judge_urls(pages: DataFrame, model: UrlModel, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Allow or block every row of ``pages`` by its ``url``; columns but page_id and url are ignored.

    Returns page_id, host, path, rule (null where none fits), verdict and score (the model's
    probability of block). The longest fitting rule decides, else a score of 0.5 or more blocks. A null
    URL, or one without ``://``, has an empty host and path. Repeated rows are judged alike, and an
    empty table gives an empty result.
    """

    @F.arrow_udf("double")
    def score(urls: pa.Array) -> pa.Array:
        return pa.array(model.trees.predict(model.features(urls.to_pylist())), pa.float64())

    judged = pages.select("page_id", host("url").alias("host"), path("url").alias("path"), score("url").alias("score"))
    judged = judged.withColumn("match", matching_rule("host", "path", rules))
    by_model = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", by_model).alias("verdict"), "score")
