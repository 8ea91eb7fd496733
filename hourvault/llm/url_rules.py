"""Allow and block rules for URLs, matched by the longest rule in a trie.

The trie goes down the labels of the host from the right and then the segments of the path from the left.
It is sent to the tasks once, so URLs are judged where they are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Rules a trie may hold: about 1 GB in every Python worker.
MOST_RULES = 2_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and all its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    """``hosts`` leads to longer hosts, ``segments`` to longer paths; ``ends`` has rules by the start of the next segment.

    No start in ``ends`` has more than ``longest`` characters.
    """

    hosts: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    ends: dict[str, UrlRule] = field(default_factory=dict)
    longest: int = -1

    def ending(self, segment: str) -> UrlRule | None:
        """The rule with the longest start of this segment."""
        for size in range(min(len(segment), self.longest), -1, -1):
            if rule := self.ends.get(segment[:size]):
                return rule
        return None


class RuleTrie:
    def __init__(self, rules: Iterable[UrlRule]):
        self.root = _Node()
        for count, rule in enumerate(rules, 1):
            if count > MOST_RULES:
                raise ValueError(f"more than {MOST_RULES} rules: the trie would not fit beside each task")
            if rule.verdict not in (ALLOW, BLOCK):
                raise ValueError(f"unknown verdict {rule.verdict!r}")
            node = self.root
            for label in reversed(rule.host.split(".")) if rule.host else ():
                node = node.hosts.setdefault(label, _Node())
            *whole, start = rule.path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            held = node.ends.get(start)
            if held is None or held.verdict == ALLOW:  # of equal rules, a block wins
                node.ends[start] = rule
                node.longest = max(node.longest, len(start))

    def match(self, host: str, path: str) -> UrlRule | None:
        """The fitting rule with the longest host, and among those the longest path."""
        nodes = [self.root]
        for label in reversed(host.split(".")) if host else ():
            if label not in nodes[-1].hosts:
                break
            nodes.append(nodes[-1].hosts[label])
        segments = path.split("/")
        for node in reversed(nodes):
            found = None
            for segment in segments:
                found = node.ending(segment) or found  # deeper rules are longer
                if segment not in node.segments:
                    break
                node = node.segments[segment]
            if found:
                return found
        return None


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty where it is NULL or has no ``://``."""
    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))

    return F.translate(part(1), _UPPER, _LOWER), part(2)


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url", default: str = ALLOW) -> DataFrame:
    """Add host, path, rule (the longest fitting one as text, else NULL) and verdict (the rule's, else ``default``).

    Columns of these names are replaced.  A port belongs to the host, so a host with one fits no rule without it.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [trie.value.match(h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame({"rule": [str(r) if r else None for r in found],
                                "verdict": [r.verdict if r else default for r in found]}, dtype=object)

    host, path = url_parts(F.col(url))
    judged = pages.withColumns({"_host": host, "_path": path}).withColumn("_judged", judge("_host", "_path"))
    return (judged.withColumns({"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_judged.rule"),
                                "verdict": F.col("_judged.verdict")}).drop("_host", "_path", "_judged"))
