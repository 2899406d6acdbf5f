"""URL filter: host and path rules, and a character language model for what no rule covers.

The rules give each URL that they fit a verdict.  URLs with an ``allow`` verdict train one
variable-order Markov model of characters, those with ``block`` another.  A character's
probability mixes those of all context lengths up to ``ORDER``: each context adds to its own counts the next
shorter one's distribution, weighted by the number of its distinct followers (Witten-Bell smoothing).
The score of a URL is the difference of both log-likelihoods per character; the
threshold is the one that errs least on ruled URLs kept out of training.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.columns import ascii_lower, free_name

ORDER = 4
ALPHABET = 256
START, END = "\u0002", "\u0003"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, and a path's beginning."""

    verdict: str
    text: str  # host and path, such as "example.org/news/"

    @property
    def host(self) -> str:
        return self.text.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.text.partition("/")[2]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty for other URLs."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """``text, verdict`` of the longest rule that fits, or null; of equally long ones, the first."""
    found = F.lit(None).cast("struct<text: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: -len(r.text))[::-1]:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


class MarkovModel:
    """Counts of what follows each context of 0 to ``ORDER`` characters."""

    def __init__(self, texts: Iterable[str]):
        self.counts: dict[str, Counter] = defaultdict(Counter)
        for text in texts:
            text = START * ORDER + text + END
            for i in range(ORDER, len(text)):
                for k in range(ORDER + 1):
                    self.counts[text[i - k : i]][text[i]] += 1
        self.totals = {c: sum(f.values()) for c, f in self.counts.items()}

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the text's probability, its end included."""
        text, result = START * ORDER + text + END, 0.0
        for i in range(ORDER, len(text)):
            p = 1 / ALPHABET
            for k in range(ORDER + 1):
                context = text[i - k : i]
                if context not in self.totals:
                    break
                followers = self.counts[context]
                p = (followers.get(text[i], 0) + len(followers) * p) / (self.totals[context] + len(followers))
            result += math.log(p)
        return result


@dataclass(frozen=True)
class UrlModel:
    """Two character models and the score from which a URL is allowed."""

    allowed: MarkovModel
    blocked: MarkovModel
    threshold: float

    def score(self, url: str | None) -> float:
        """Log-likelihood ratio per character; 0 for an empty URL."""
        return (self.allowed.log_likelihood(url) - self.blocked.log_likelihood(url)) / (len(url) + 1) if url else 0.0


def train(allowed: list[str], blocked: list[str]) -> UrlModel:
    """Fit both models on four of five URLs and the threshold on the fifth; ties go to the threshold nearest 0."""
    parts = [[urls[i::5] for i in range(5)] for urls in (allowed, blocked)]
    good, bad = (MarkovModel(u for part in p[1:] for u in part) for p in parts)
    model = UrlModel(good, bad, 0.0)
    scores = [np.sort([model.score(u) for u in p[0]]) for p in parts]
    if not len(scores[0]) or not len(scores[1]):
        return model
    known = np.unique(np.concatenate(scores))
    cuts = np.concatenate([[0.0], (known[1:] + known[:-1]) / 2])
    errors = np.searchsorted(scores[0], cuts) / len(scores[0]) + 1 - np.searchsorted(scores[1], cuts) / len(scores[1])
    best = cuts[errors == errors.min()]
    return UrlModel(good, bad, float(best[np.abs(best).argmin()]))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url", max_urls: int = 20_000) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL, and the ``score`` of those without a rule.

    The models learn from at most ``max_urls`` distinct URLs of each verdict, the first in the order of their hashes.  A null or
    empty URL scores 0, the threshold decides.  Every row stays, repeated ones too.  Columns of ``pages`` named like an
    output are replaced.
    """
    url, found = F.col(url_col), free_name("found", pages)
    host, path = url_host(url), url_path(url)
    ruled = pages.select(url.alias("url"), longest_rule(host, path, rules)["verdict"].alias("verdict")).filter("verdict IS NOT NULL").distinct()
    sample = {
        verdict: [r["url"] for r in ruled.filter(F.col("verdict") == verdict).orderBy(F.xxhash64("url"), "url").limit(max_urls).collect()]
        for verdict in ("allow", "block")
    }
    model = pages.sparkSession.sparkContext.broadcast(train(sample["allow"], sample["block"]))  # bounded by max_urls

    @F.arrow_udf("double")
    def score(urls: pa.Array) -> pa.Array:
        return pa.array([model.value.score(u) for u in urls.to_pylist()], pa.float64())

    outputs = ("host", "path", "rule", "verdict", "score")
    scored = free_name("scored", pages)
    judged = pages.withColumns({found: longest_rule(host, path, rules), scored: score(url)})
    verdict = F.coalesce(F.col(found)["verdict"], F.when(F.col(scored) >= model.value.threshold, "allow").otherwise("block"))
    return judged.select(
        *[F.col(f"`{c}`") for c in pages.columns if c.lower() not in outputs],
        host.alias("host"),
        path.alias("path"),
        F.col(found)["text"].alias("rule"),
        verdict.alias("verdict"),
        F.col(scored).alias("score"),
    )
