"""URL filter: explicit rules first, then the reputation of the host.

A host's share of bad pages is estimated with beta-binomial priors that shrink
from host to registered domain to suffix to all pages, so that a host with few
judged pages is judged mostly by its surroundings. A host is blocked when even
the lower bound of its posterior share of bad pages is too high, by itself or
against the share among all pages.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalline.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host with its subdomains, under a path prefix."""

    pattern: str  # host and path, such as "example.com/de/"
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_levels(hosts: DataFrame, long_suffixes: Iterable[str] = ()) -> DataFrame:
    """Add registered domain and suffix to ``host``.

    The suffix is the last label, or one of ``long_suffixes`` such as ``co.uk``;
    the registered domain has one label more. Ports count as part of the host.
    """
    labels = F.split("host", r"\.")
    size = F.lit(1)
    for suffix in long_suffixes:
        size = F.when(F.col("host").endswith(f".{suffix}"), suffix.count(".") + 1).otherwise(size)

    def last(n: Column) -> Column:
        return F.array_join(F.slice(labels, -F.least(n, F.size(labels)), F.least(n, F.size(labels))), ".")

    return hosts.withColumns({"suffix": last(size), "domain": last(size + 1)})


def _concentration(groups: DataFrame) -> float:
    """Strength of the prior that explains how far groups (n, bad, prior) stray from it.

    Method of moments for the beta-binomial: the excess of the squared residuals
    over binomial noise gives the correlation within groups.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    got = groups.where("n > 0 AND prior > 0 AND prior < 1").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), F.lit(2)) / spread - F.col("n")).alias("excess"),
        F.sum(F.col("n").cast("double") * (F.col("n") - 1)).alias("pairs")).first()
    if not got["pairs"]:
        return 10.0
    within = min(max(got["excess"] / got["pairs"], 0.001), 0.5)
    return 1 / within - 1


def host_reputation(outcomes: DataFrame, max_bad_share: float = 0.5, z: float = 1.645,
                    long_suffixes: Iterable[str] = (), max_times_usual: float = 2.0) -> DataFrame:
    """Posterior of each host's share of bad pages from judged pages (url, bad).

    Returns host, n_judged, bad_share, bad_share_low and blocked. Rows with a null
    outcome are ignored. ``z`` sets how sure the lower bound is (one-sided 95 %).
    A host is blocked when that bound exceeds ``max_bad_share``, or the share of bad
    pages in the whole table ``max_times_usual`` times: where few pages are bad, a
    host can be far worse than the others with most of its pages still good.
    """
    judged = outcomes.where("bad IS NOT NULL").select(url_host(F.col("url")).alias("host"), F.col("bad").cast("long"))
    level = with_levels(judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad")),
                        long_suffixes)
    hosts = stored(level, "host-outcomes")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    usual = (total["bad"] + 1) / (total["n"] + 2) if total["n"] else 0.5
    prior = F.lit(usual)
    means = None
    for k, name in enumerate(LEVELS):
        keys = [*LEVELS[:k][-1:], name]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if means is not None:
            groups, prior = groups.join(means, keys[0]), F.col("mean")
        groups = stored(groups.withColumn("prior", prior).select(*keys, "n", "bad", "prior"), f"{name}-outcomes")
        strength = _concentration(groups)
        share = (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)
        posterior = groups.select(name, "n", share.alias("mean"), (F.col("n") + strength).alias("weight"))
        means = posterior.select(name, "mean")
    low = F.col("mean") - z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return posterior.select("host", F.col("n").alias("n_judged"), F.col("mean").alias("bad_share"),
                            F.greatest(low, F.lit(0.0)).alias("bad_share_low"),
                            (low > min(max_bad_share, max_times_usual * usual)).alias("blocked"))


def page_outcomes(pages: DataFrame, max_symbol_share: float = 0.02) -> DataFrame:
    """Judge each page by its visible text: bad (1) when symbols make up too much of it.

    A page without visible text gets no outcome.
    """
    text = F.regexp_replace("html", r"(?is)<(script|style|nav)\b.*?</\1>|<!--.*?-->|<[^>]*>|&[a-z#0-9]+;|\s+", "")
    counted = pages.select("url", F.length(text).alias("n"),
                           F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("symbols"))
    return counted.select("url", F.when(F.col("n") > 0, (F.col("symbols") > max_symbol_share * F.col("n")).cast("int"))
                          .alias("bad"))


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: Iterable[UrlRule] = ()) -> DataFrame:
    """Add host, path, rule and verdict to ``pages``; the longest fitting rule wins over reputation.

    Urls of unknown hosts, and null or malformed ones, are allowed unless a rule
    fits. ``rules`` is a short list that becomes one conditional expression.
    """
    rule = verdict = None
    for r in sorted(rules, key=lambda r: (-len(r.pattern), r.pattern)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule = F.when(fits, r.pattern) if rule is None else rule.when(fits, r.pattern)
        verdict = F.when(fits, r.verdict) if verdict is None else verdict.when(fits, r.verdict)
    nothing = F.lit(None).cast("string")
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")
    placed = pages.select(row, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = reputation.select("host", "blocked", "bad_share", "bad_share_low")
    return placed.join(known, "host", "left").select(
        "row", "host", "path", (nothing if rule is None else rule).alias("rule"),
        F.coalesce(nothing if verdict is None else verdict,
                   F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
        "bad_share", "bad_share_low")
