"""URL filter: host and path rules first, then boosted trees over lexical features.

A rule names a host and a path prefix and fits the host's subdomains too; the
longest fitting rule decides.  Other URLs are judged from their looks alone:
lengths, depths, digits, hyphens, entropy, parameters, and how often training
URLs with the same ending were unwanted.

Defined results: a NULL URL, or one without ``://``, has an empty host and
path, fits no rule, and is judged by the trees like any other text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.llm.boosting import Trees, fit_trees

#: Words in host names of casinos, pill shops, trackers and the like, to label URLs where no labels are at hand.
UNWANTED_WORDS = (
    "ads", "adserver", "adservers", "adult", "adults", "bet", "bets", "betting", "bonus", "bonuses", "casino", "casinos",
    "cheap", "click", "clicks", "escort", "escorts", "farm", "farms", "gamble", "gambling", "jackpot", "jackpots", "loan",
    "loans", "lotteries", "lottery", "payday", "pharmacies", "pharmacy", "pill", "pills", "poker", "porn", "replica",
    "replicas", "sex", "slot", "slots", "spam", "track", "tracker", "trackers", "tracking", "viagra", "warez", "win", "wins",
    "xxx",
)


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, and the share of unwanted training URLs by last host label."""

    trees: Trees
    endings: dict[str, float]
    overall: float


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; empty without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1), upper, lower)
    path = F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits (of equally long ones the last given), NULL where none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def lexical_features(url: str | None, endings: dict[str, float], overall: float) -> list[float]:
    """Numbers that describe how a URL is written."""
    url = url or ""
    _, mark, rest = url.partition("://")
    rest = (rest if mark else url).split("#")[0]
    address, _, query = rest.partition("?")
    host, _, path = address.partition("/")
    host = host.lower()
    counts = Counter(host)
    entropy = -sum(c / len(host) * math.log2(c / len(host)) for c in counts.values()) if host else 0.0
    labels = host.split(".")
    digits = lambda s: sum(c.isdigit() for c in s) / len(s) if s else 0.0
    return [
        len(url), len(host), len(labels), max(map(len, labels)), host.count("-"), digits(host), entropy,
        sum(counts[v] for v in "aeiou") / len(host) if host else 0.0,
        len(path), path.count("/"), digits(path), query.count("=") , len(query), url.count("%"),
        endings.get(labels[-1], overall),
    ]


def label_by_words(url: Column, words: Sequence[str] = UNWANTED_WORDS) -> Column:
    """1 where a part of the host name, split at dots and hyphens, is one of ``words``; else 0."""
    host, _ = url_parts(url)
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words))).cast("int")


def fit_url_model(examples: DataFrame, url: str = "url", label: str = "unwanted", max_rows: int = 20_000) -> UrlModel:
    """Fit on at most ``max_rows`` labelled URLs (1: unwanted), the first by a hash of the URL."""
    rows = (
        examples.where(F.col(url).isNotNull() & F.col(label).isin(0, 1))
        .select(F.col(url).alias("url"), F.col(label).cast("int").alias("label"))
        .distinct().orderBy(F.xxhash64("url"), "url", "label").limit(max_rows).collect()
    )
    y = np.array([r.label for r in rows], dtype=float)
    overall = float(y.mean()) if len(y) else 0.5
    seen: dict[str, list[int]] = {}
    for row in rows:
        host = row.url.partition("://")[2].split("/")[0].split("?")[0].split("#")[0].lower()
        seen.setdefault(host.rsplit(".", 1)[-1], []).append(row.label)
    endings = {k: (sum(v) + 20 * overall) / (len(v) + 20) for k, v in seen.items()}
    x = np.array([lexical_features(r.url, endings, overall) for r in rows], dtype=float).reshape(len(rows), 15)
    return UrlModel(fit_trees(x, y), endings, overall)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel, url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, ``unwanted`` (the trees' score) and verdict (allow or block)."""

    @F.pandas_udf("double")
    def scores(urls: pd.Series) -> pd.Series:
        if urls.empty:
            return pd.Series([], dtype=float)
        rows = [lexical_features(u, model.endings, model.overall) for u in urls]
        return pd.Series(model.trees.scores(np.array(rows, dtype=float)))

    host, path = url_parts(F.col(url))
    scored = pages.withColumns({"__host": host, "__path": path, "unwanted": scores(F.col(url))})
    rule, verdict = fitting_rule(F.col("__host"), F.col("__path"), rules)
    judged = F.coalesce(verdict, F.when(F.col("unwanted") > threshold, "block").otherwise("allow"))
    return scored.withColumns({"rule": rule, "verdict": judged, "host": F.col("__host"), "path": F.col("__path")}).drop(
        "__host", "__path"
    )
