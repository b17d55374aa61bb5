"""Allow and block rules for URLs in a broadcast trie.

A rule names a host (with all its subdomains) and the beginning of a path. Rules are stored under
their host labels from last to first, then under whole path segments; what follows the last slash of
a rule stays open, so ``/en/1`` also fits ``/en/12``. The longest rule that fits decides: more host
labels first, then more of the path. URLs that no rule fits get the default verdict.

Odd rows: a null URL, or one without ``://``, has an empty host and path and gets the default.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Nested dictionaries: host labels, then ``/`` to the path's segments, whose open ends are listed."""
    root: dict = {}
    for rule in rules:
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.setdefault(label, {})
        *segments, rest = rule.path.removeprefix("/").split("/")
        node = node.setdefault("/", {})
        for segment in segments:
            node = node.setdefault(("segment", segment), {})
        node.setdefault("ends", []).append((rest, rule))
        node["ends"].sort(key=lambda end: -len(end[0]))
    return root


def _fit_path(node: dict, path: str) -> UrlRule | None:
    found, rest = None, path.removeprefix("/")
    while node is not None:
        found = next((rule for end, rule in node.get("ends", ()) if rest.startswith(end)), found)
        segment, slash, rest = rest.partition("/")
        node = node.get(("segment", segment)) if slash else None
    return found


def find_rule(trie: dict, host: str, path: str) -> UrlRule | None:
    """The longest rule that fits a lower-case host and a path."""
    found, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if "/" in node and path.startswith("/"):
            found = _fit_path(node["/"], path) or found
    return found


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of each page (columns ``page_id`` and ``url`` are read).

    The trie is as large as the rule list that the caller holds, not as the pages.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [find_rule(trie.value, h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(
                {
                    "rule": [r and r.host + r.path for r in found],
                    "verdict": [r.verdict if r else default for r in found],
                }
            )

    after = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    path = F.regexp_extract(F.expr("substring(_after, length(_host) + 1)"), "^[^?#]*", 0)
    lower = F.translate("_host", string.ascii_uppercase, string.ascii_lowercase)
    parts = (
        pages.select("page_id", "url")
        .withColumn("_after", after)
        .withColumn("_host", F.regexp_extract("_after", "^[^/?#]*", 0))
        .select("page_id", lower.alias("host"), path.alias("path"))
    )
    judged = parts.withColumn("_found", judge("host", "path"))
    return judged.select("page_id", "host", "path", "_found.rule", "_found.verdict")
