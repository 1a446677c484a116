"""Allow and block lists for URLs, with one index for all rules.

Rules are regular expressions over ``host/path``.  Testing every rule on every
URL would cost their product, so each rule is filed under one literal token
that any URL it fits must contain: the one that is rarest in the URLs at hand.
A URL's own tokens fetch the few candidate rules, and only those run.  Rules
without such a token are always candidates.

Rules are few against URLs: the index travels with the task, and URLs are
judged where they are read.  Counting tokens combines before its shuffle.

Defined cases: a null URL, or one without ``://``, has an empty host and path,
which no listed site fits, and is allowed; repeated rows are judged one by one;
an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``literals`` are tokens that every fitting URL contains.  Of the rules
    that fit, the one with the highest ``weight`` decides."""

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]
    weight: int
    listed: bool = False


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for ``host/path``: the host, its subdomains, and all paths that
    start so.  Longer rules decide before shorter ones and before patterns."""
    host, _, path = site.partition("/")
    # The last token counts only if the rule says where it ends.
    tokens = [m.group() for m in TOKEN.finditer(site.lower()) if m.end() < len(site)]
    return UrlRule(site, verdict, rf"(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(tokens), 1_000 + len(site), True)


def word_rule(verdict: str, *words: str) -> UrlRule:
    """A rule for URLs whose host holds ``words`` next to each other, joined by
    dots or hyphens."""
    joined = r"[.\-]".join(map(re.escape, words))
    return UrlRule("-".join(words), verdict, rf"(?:[^/]*[.\-])?{joined}(?:[.\-:][^/]*)?(?:/|$)", words, len(words))


def read_rules(table: DataFrame) -> list[UrlRule]:
    """Rules from a table with ``verdict`` and either ``site`` (like
    ``example.com/en/``) or ``words`` (like ``spam farm``).  Rules travel with
    every task, so the table must fit in memory; rows without either are left out."""
    rows = table.select("verdict", "site", "words").where("site IS NOT NULL OR words IS NOT NULL").collect()
    return [site_rule(r.verdict, r.site) if r.site else word_rule(r.verdict, *r.words.split()) for r in rows if r.site or r.words.split()]


# Host words of sites that carry spam, gambling, drug trade or trackers.
UNWANTED_HOSTS = [word_rule("block", *words.split()) for words in (
    "spam", "spam farm", "casino", "casinos", "bets", "betting", "poker", "jackpot", "pills", "pharmacy", "viagra",
    "ads", "adserver", "doubleclick", "tracker", "ads track", "porn", "xxx", "escorts", "warez", "replica", "payday loans")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path without query or fragment."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def token_counts(sites: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """In how many URLs each literal of ``rules`` occurs."""
    literals = sorted({t for r in rules for t in r.literals})
    if not literals:
        return {}
    found = F.array_intersect(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"), F.array(*map(F.lit, literals)))
    counts = sites.select(F.explode(found).alias("token")).groupBy("token").count()
    return {r["token"]: r["count"] for r in counts.collect()}


class RuleIndex:
    """Rules filed under their rarest literal."""

    def __init__(self, rules: Sequence[UrlRule], counts: dict[str, int]):
        self.filed: dict[str, list[tuple[int, str, str, bool, str]]] = defaultdict(list)
        self.always: list[tuple[int, str, str, bool, str]] = []
        for r in rules:
            entry = (r.weight, r.name, r.verdict, r.listed, r.pattern)
            place = self.filed[min(r.literals, key=lambda t: (counts.get(t, 0), t))] if r.literals else self.always
            place.append(entry)

    def candidates(self, site: str) -> list[tuple[int, str, str, bool, str]]:
        return self.always + [e for token in set(TOKEN.findall(site.lower())) for e in self.filed.get(token, ())]

    def judge(self, site: str) -> tuple[str | None, str]:
        """The listed rule that decides (else None) and the verdict."""
        for _, name, verdict, listed, pattern in sorted(self.candidates(site), reverse=True):
            if re.match(pattern, site):
                return (name if listed else None), verdict
        return None, "allow"


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """The columns in ``keep`` with ``host``, ``path``, ``rule`` (the listed
    site that decided) and ``verdict``."""
    host, path = host_and_path(pages[url_col])
    kept = [pages[c] for c in keep if c.lower() not in ("host", "path", "rule", "verdict")]
    sites = pages.select(*kept, host.alias("host"), path.alias("path"))
    index = RuleIndex(rules, token_counts(sites, rules))

    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([index.judge(site) for site in batch], columns=["rule", "verdict"])

    judged.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    verdict = F.pandas_udf(judged, "rule string, verdict string")(F.concat("host", "path"))
    return sites.withColumn("judged", verdict).select(*sites.columns, "judged.rule", "judged.verdict")
