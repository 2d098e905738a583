"""Allow and block rules for URLs, indexed by their rarest literal token.

A rule is a regular expression with the tokens that every URL it fits must hold.
Token counts over all URLs say which token of each rule is the rarest; a URL's own
tokens then fetch the few rules that can fit, and only those run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

TOKEN = re.compile(r"[^/.:?#&=@_+%~,;-]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Words in a host name that mark sites a text corpus does without.
BLOCKED_HOST_WORDS = ("casino", "gambling", "malware", "phishing", "porn", "spam", "torrent", "viagra", "warez", "xxx")


@dataclass(frozen=True)
class UrlRule:
    """`pattern` is matched from the start of host + path.  Without tokens a rule is tried on every URL."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    listed: bool = False


def listed_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for a host, its subdomains, and the paths that begin with `path`."""
    # the last piece of a path can go on in the URL, so it is no whole token
    tokens = TOKEN.findall(host) + TOKEN.findall(path[: max((path.rfind(c) for c in "/.-_"), default=-1) + 1])
    return UrlRule(host + path, rf"(?:[^/]*\.)?{re.escape(host)}{'' if path.startswith('/') else '(?=/|$)'}{re.escape(path)}", tuple(t.translate(LOWER) for t in tokens), verdict, listed=True)


def host_word_rule(word: str) -> UrlRule:
    """Blocks hosts that hold a word between dots or hyphens."""
    return UrlRule(word, rf"(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", (word,), "block")


def split_url(url: str | None) -> tuple[str, str]:
    """(host in lower case, path).  Both are empty without a `://`; user names and ports stay in the host."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


def url_tokens(host: str, path: str) -> set[str]:
    return {t.translate(LOWER) for t in TOKEN.findall(host + path)}


MAX_RULES = 5_000_000


def read_rules(rules: DataFrame) -> list[UrlRule]:
    """Listed rules from a table (verdict, host, path), such as a published block list; a null path is all of the host.

    The list goes to every executor, so it may hold MAX_RULES at most.
    """
    rows = rules.select("verdict", "host", F.coalesce("path", F.lit("/")).alias("path")).where("host <> ''").distinct().limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules")
    return [listed_rule(r.verdict, r.host.translate(LOWER), r.path) for r in rows]


class RuleIndex:
    """Rules by their rarest token; a rule's expression is compiled when a URL first fetches it."""

    def __init__(self, rules: Sequence[UrlRule], counts: dict[str, int]):
        self.rules: dict[str, list[UrlRule]] = {}
        self.compiled: dict[str, re.Pattern] = {}
        for rule in rules:
            key = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
            self.rules.setdefault(key, []).append(rule)

    def fits(self, rule: UrlRule, url: str) -> bool:
        pattern = self.compiled.get(rule.pattern)
        if pattern is None:
            pattern = self.compiled[rule.pattern] = re.compile(rule.pattern)
        return pattern.match(url) is not None

    def judge(self, url: str | None, default: str) -> dict:
        """A listed rule decides before any other, and the longest one decides among them."""
        host, path = split_url(url)
        fits = [rule for token in {"", *url_tokens(host, path)} for rule in self.rules.get(token, ()) if host and self.fits(rule, host + path)]
        listed = max((r for r in fits if r.listed), key=lambda r: (len(r.name), r.name), default=None)
        other = min((r for r in fits if not r.listed), key=lambda r: r.name, default=None)
        decides = listed or other
        return {"host": host, "path": path, "rule": listed and listed.name, "pattern": other and other.name, "verdict": decides.verdict if decides else default}


def token_counts(urls: DataFrame, column: str, tokens: set[str]) -> dict[str, int]:
    """In how many URLs each of a few tokens stands."""
    wanted = urls.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    parts = F.array_distinct(F.split(F.lower(F.regexp_replace(column, r"^.*?://|[?#].*$", "")), r"[/.:?#&=@_+%~,;-]+"))
    found = urls.select(F.explode(parts).alias("token")).join(F.broadcast(wanted), "token")  # as many rows as the rules have tokens
    return {r.token: r["count"] for r in found.groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """pages with struct column `url_verdict`: host, path, rule, pattern, verdict.

    `rule` names the longest listed rule that fits, `pattern` the first other rule.
    A null URL, or one without `://`, has an empty host and path and the default verdict.
    A column named `url_verdict` is replaced.
    """
    ship_package(pages.sparkSession)
    counts = token_counts(pages, url, {t for rule in rules for t in rule.tokens}) if rules else {}
    index = pages.sparkSession.sparkContext.broadcast(RuleIndex(rules, counts))
    kind = pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "pattern", "verdict")])

    @F.arrow_udf("struct<host: string, path: string, rule: string, pattern: string, verdict: string>")
    def judge(urls: pa.Array) -> pa.Array:
        return pa.array([index.value.judge(u, default) for u in urls.to_pylist()], type=kind)

    return pages.withColumn("url_verdict", judge(F.col(url)))
