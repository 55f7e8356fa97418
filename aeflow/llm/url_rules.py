"""Allow and block rules for page addresses, looked up in a trie of host labels and path segments."""

from __future__ import annotations

import string
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow.llm.common import stored, table

# The most rules in one trie, some 50 MB in each Python worker. Longer lists take several tries.
TRIE_RULES = 200_000
# A fitting rule, ordered by precedence: the longest text, then the longest host, then block.
FIT = "size int, host_size int, verdict string, rule string"


class Rule(NamedTuple):
    """A verdict for ``host`` and all its subdomains, where the path starts with ``path``.

    ``path`` is empty, to fit every address of the host, or starts with a slash.
    """

    host: str
    path: str
    verdict: str


# The rules that crawled pages are judged by.
PAGE_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def rule_trie(rules: list[Rule]) -> dict:
    """Rules by the labels of their host, last label first, then the segments of their path.

    Keys are (node, step), with numbers for nodes, so a rule of a thousand segments needs no
    recursion. A step to a child node is a whole label or segment; a path's text after its
    last slash only has to start a segment, so it leads to the rule itself.
    """
    trie: dict = {}
    for host, path, verdict in rules:
        steps = ["." + label for label in reversed(host.split("."))]
        *segments, start = path.split("/")[1:] or [None]
        node = 0
        for step in steps + ["/" + s for s in segments]:
            node = trie.setdefault((node, step), len(trie) + 1)
        fit = (len(host) + len(path), len(host), verdict, host + path)
        trie[node, "rule", start] = max(fit, trie.get((node, "rule", start), fit))
        if start is not None:
            trie[node, "longest start"] = max(len(start), trie.get((node, "longest start"), 0))
    return trie


def longest_rule(trie: dict, host: str, path: str) -> tuple | None:
    """The first rule by precedence of those that fit an address."""
    fits = []
    host_node, segments = 0, path.split("/")[1:]
    for label in reversed(host.split(".")):
        host_node = trie.get((host_node, "." + label))
        if host_node is None:
            break
        fits.append(trie.get((host_node, "rule", None)))
        node = host_node
        for place, segment in enumerate(segments):
            longest = min(len(segment), trie.get((node, "longest start"), -1))
            fits += [trie.get((node, "rule", segment[:n])) for n in range(longest + 1)]
            # The last segment has no slash after it, so it is never a whole segment of a rule.
            node = trie.get((node, "/" + segment)) if place + 1 < len(segments) else None
            if node is None:
                break
    return max((f for f in fits if f), default=None)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; '' without it."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """The verdict on each page's address: (key, host, path, rule, verdict), one row a page.

    Of the rules that fit, the one with the longest text decides; of equally long ones that
    with the longer host, and of equal ones block. Without any, ``rule`` is null and the
    verdict is ``default``. A null address, or one without ``://``, has an empty host and
    path and fits no rule. Repeated rows each get a verdict; other columns are not read; an
    empty table gives an empty result.
    """
    judged = pages.select(key, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.lit(None).cast(f"struct<{FIT}>").alias("fit"))
    for start in range(0, len(rules), TRIE_RULES):
        if start:
            judged = stored(judged, "url-verdicts")  # so that no task holds two tries
        judged = judged.withColumn("fit", F.greatest("fit", _fit(pages.sparkSession, rules[start : start + TRIE_RULES])("host", "path")))
    return judged.select(key, "host", "path", "fit.rule", F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))


def _fit(spark, rules: list[Rule]):
    """A column function from host and path to the deciding rule, with the trie sent to each executor once."""
    trie = spark.sparkContext.broadcast(rule_trie(rules))

    @F.pandas_udf(FIT)
    def fit(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_rule(trie.value, h, p) or (None,) * 4 for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["size", "host_size", "verdict", "rule"]).astype({"size": "Int32", "host_size": "Int32"})

    return fit


def judge_all_pages(spark, folder: str) -> DataFrame:
    """Every crawled page judged by ``PAGE_RULES``."""
    return judge_urls(table(spark, folder, "pages"), PAGE_RULES)
