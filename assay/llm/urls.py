"""Judge page addresses by pattern rules without trying every rule on every address.

Each rule is a regular expression that only fits addresses holding certain literal tokens.  Rules are
indexed by the one of their tokens that the crawl's addresses hold least often; an address's tokens
fetch its candidate rules, and only those are run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.sources import read_table


class UrlRule(NamedTuple):
    """``pattern`` is matched from the start of host and path; a site rule has a ``site``."""

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: str | None = None


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with all its subdomains and the paths that start with the site's path."""
    host, _, path = site.partition("/")
    # The path may end inside a token, which then isn't a token of every fitting address.
    whole = re.findall(r"[a-z0-9]+(?![a-z0-9]|$)", site.lower())
    return UrlRule(verdict, rf"(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(whole), site)


def host_word_rule(word: str) -> UrlRule:
    """Block hosts in which ``word`` stands between dots, hyphens or the ends."""
    return UrlRule("block", rf"(?:[^/]*[.-])?{re.escape(word)}(?:[.-]|/|$)", (word,))


#: Sites with a fixed verdict; the longest that fits an address wins.
SITES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)
#: Words that mark hosts of gambling, adult, pill, tracking and spam pages.
UNWANTED = tuple(
    host_word_rule(w)
    for w in ("adult", "ads", "bet", "bets", "casino", "escort", "pharmacy", "pills", "poker", "porn", "sex",
              "spam", "track", "tracker", "viagra", "xxx")
)


def rule_index(rules: tuple[UrlRule, ...], frequency: dict[str, int]) -> dict[str, list[int]]:
    """Rule numbers by their rarest token; rules without a token stand under ''."""
    index = defaultdict(list)
    for i, rule in enumerate(rules):
        index[min(rule.tokens, key=lambda t: (frequency.get(t, 0), t), default="")].append(i)
    return dict(index)


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return host.encode().lower().decode(), re.split("[?#]", rest[len(host) :], maxsplit=1)[0]


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = SITES + UNWANTED) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    ``rule`` is the longest site rule that fits and gives the verdict.  Elsewhere the first fitting
    pattern rule does, named in ``pattern``; addresses that no rule fits are allowed.  A null address,
    or one without ``://``, has an empty host and path and is allowed.
    """
    known = {token for rule in rules for token in rule.tokens}
    tokens = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit("[a-z0-9]+"), F.lit(0))))
    counted = pages.select(tokens.alias("token")).where(F.col("token").isin(*known)).groupBy("token").count()
    index = rule_index(rules, dict(map(tuple, counted.collect())))  # at most one row for each rule token

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(rule.pattern) for rule in rules]
        for batch in batches:
            rows = []
            for url in batch["url"].to_pylist():
                host, path = split_url(url)
                words = {"", *re.findall("[a-z0-9]+", f"{host}{path}".lower())}
                fits = [rules[i] for w in words for i in index.get(w, ()) if compiled[i].match(host + path)]
                site = max((r for r in fits if r.site), key=lambda r: (len(r.site), r.site), default=None)
                other = min((r for r in fits if not r.site), default=None)
                verdict = (site or other).verdict if site or other else "allow"
                rows.append((host, path, site and site.site, verdict, None if site or not other else other.pattern))
            columns = [pa.array(c, pa.string()) for c in zip(*rows, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch["page_id"], *columns], names)

    names = ["page_id", "host", "path", "rule", "verdict", "pattern"]
    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(
        judged, "page_id long, host string, path string, rule string, verdict string, pattern string"
    )


def pages_judged_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every address of ``pages``."""
    return judge_urls(read_table(spark, data_dir, "pages"))
