"""Allow and block lists over hosts and paths of URLs."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.sources.tables import read_table

# Rules of this corpus: no .net pages but one site's English ones, no German pages of
# example.com, and French pages of every .org host.
PAGE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

_URL = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Rule(NamedTuple):
    text: str
    verdict: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class UrlTrie:
    """Rules by reversed host labels, then by path segments.

    A rule ``host/path`` fits its host and all subdomains if the URL's path
    starts with the rule's (an empty path fits no rule).  The deepest host with a fitting rule wins, and
    under it the longest path.
    """

    def __init__(self, rules=()):
        self.root: dict = {}
        for verdict, text in rules:
            host, _, path = text.partition("/")
            node = self.root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.setdefault(label, {})
            # Whole segments are steps; the path's last piece may end inside a segment.
            node = node.setdefault("/", {})
            *segments, last = path.split("/")
            for segment in segments:
                node = node.setdefault(("segment", segment), {})
            node.setdefault("ends", {})[last] = Rule(text, verdict)

    def match(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits, or None."""
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                best = self._match_path(node["/"], path) or best
        return best

    @staticmethod
    def _match_path(node: dict, path: str) -> Rule | None:
        if not path:
            return None
        best, segments = None, path[1:].split("/")
        for n, segment in enumerate(segments):
            fits = [end for end in node.get("ends", ()) if segment.startswith(end)]
            if fits:
                best = node["ends"][max(fits, key=len)]
            node = node.get(("segment", segment))
            if node is None or n == len(segments) - 1:
                break
        return best


def judge_urls(pages: DataFrame, rules=PAGE_RULES, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) of every row.

    ``rules`` are (verdict, host/path) pairs; where none fits, ``rule`` is null
    and the verdict is ``default``.  The rules go to every worker as one trie.
    """
    shared = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    def judge(url: str | None):
        host, path = split_url(url)
        rule = shared.value.match(host, path)
        return (host, path, rule.text, rule.verdict) if rule else (host, path, None, default)

    judged = F.udf(judge, "host string, path string, rule string, verdict string", useArrow=True)
    return pages.select(id_col, judged(url_col).alias("_judged")).select(id_col, "_judged.*")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every stored page."""
    return judge_urls(read_table(spark, root, "pages"))
