"""URL allow and block rules by a sort-merge range join.

A host with its labels reversed ("net.example.blog.") makes a rule's host and
all its subdomains one interval of keys. URLs and rules are walked in key
order; a stack holds the rules whose intervals are open. Intervals nest, so
the stack is exactly the list of rules whose host fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rules that are sent to every task at once; longer lists take several sweeps.
RULES_AT_ONCE = 1_000_000
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict on a host with its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def host_key(host: str) -> str:
    """The host's labels in reverse, each with a dot after it; empty for no host."""
    return ".".join(reversed(host.split("."))) + "." if host else ""


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without `://`."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(parts[0], _CAPITALS, _SMALL), parts[1]


def sweep(hosts: pd.Series, paths: pd.Series, rules: Sequence[tuple[str, list[tuple]]]) -> list[tuple | None]:
    """The longest rule that fits each URL. rules: key and rules (verdict, host, path) of each host, in key order."""
    keys = hosts.map(host_key).tolist()
    paths = paths.tolist()
    found: list[tuple | None] = [None] * len(keys)
    open_rules: list[tuple[str, list[tuple]]] = []
    at = 0
    for row in sorted(range(len(keys)), key=keys.__getitem__):
        key = keys[row]
        while at < len(rules) and rules[at][0] <= key:
            while open_rules and not rules[at][0].startswith(open_rules[-1][0]):
                open_rules.pop()
            open_rules.append(rules[at])
            at += 1
        while open_rules and not key.startswith(open_rules[-1][0]):
            open_rules.pop()
        fits = [rule for _, own in open_rules for rule in own if paths[row].startswith(rule[2])]
        found[row] = max(fits, key=lambda r: (len(r[1]) + len(r[2]), r), default=None)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", key: str = "page_id",
               url: str = "url") -> DataFrame:
    """Key, host, path, rule (host and path; null if none fits) and verdict of every URL.

    The longest fitting rule decides, else `default`. Equal rules with
    different verdicts: the last by name. Nothing is shuffled: every task
    sweeps its own URLs against the sorted rules.
    """
    host, path = url_parts(url)
    blocks = [rules[at:at + RULES_AT_ONCE] for at in range(0, len(rules), RULES_AT_ONCE)] or [[]]
    found = [_judged(pages.sparkSession, block)("host", "path") for block in blocks]
    # Compared by length first, as within a block.
    best = found[0] if len(found) == 1 else F.greatest(*found)
    return (pages.select(key, host.alias("host"), path.alias("path")).withColumn("found", best)
            .select(key, "host", "path", F.concat("found.rule_host", "found.rule_path").alias("rule"),
                    F.coalesce("found.verdict", F.lit(default)).alias("verdict")))


def _judged(spark: SparkSession, rules: Sequence[Rule]):
    """A function of host and path columns: the longest fitting rule of a list, all fields null if there is none."""
    by_key: dict[str, list[tuple]] = {}
    for rule in rules:
        by_key.setdefault(host_key(rule.host.lower()), []).append(tuple(rule))
    shared = spark.sparkContext.broadcast(sorted(by_key.items()))

    @F.pandas_udf("length int, verdict string, rule_host string, rule_path string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [(len(r[1]) + len(r[2]), *r) if r else (None,) * 4 for r in sweep(hosts, paths, shared.value)]
        return pd.DataFrame(found, columns=["length", "verdict", "rule_host", "rule_path"], dtype="object")

    return judged
