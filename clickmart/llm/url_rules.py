"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule is ``host/path-prefix``, or a host alone for every path.  It fits its host and all subdomains when the
URL's path starts with the rule's path; the longest fitting rule wins.  The
rules' 64-bit xxhash values lie sorted in a file that each executor maps into
memory.  A URL's possible rules (its host and parent domains, each with the
beginnings of its path that some rule of that host has) are hashed and searched
for together; a hit counts only if the stored rule text is the same.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules in one file set, at most; more rules go out as several sets, split by host.
MAX_SHIPPED_RULES = 50_000_000

# Tells the entry of a host from a rule that is this host alone.
HOST_END = "\n"

_PARTS = ("digests", "ends", "texts")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(rest, capitals, capitals.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ship_rules(rules: DataFrame) -> list[str]:
    """Sort ``rules(rule, verdict)`` by digest and send them to the executors.

    Returns the names of the file sets.  Each rule's host is entered too, with
    the lengths of its rules' paths, so that a URL is tried only with those; and
    the length of the longest host.  Rows stream through the driver into files;
    they are never held together.  Executors need room on disk for all rules.
    """
    rule = F.col("rule")
    host = F.substring_index(rule, "/", 1)
    clean = (rules.where(rule != "").groupBy("rule")
             .agg(F.max(F.col("verdict") == "block").alias("block")))  # block wins over a repeated allow
    lengths = clean.groupBy(F.concat(host, F.lit(HOST_END)).alias("text")).agg(F.concat_ws(" ", F.sort_array(F.collect_set(
        F.length(rule) - F.length(host)))).alias("value"))
    entries = clean.select(rule.alias("text"), F.when(F.col("block"), "block").otherwise("allow").alias("value"))
    longest = clean.agg(F.max(F.length(host)).cast("string").alias("value")).select(F.lit(HOST_END).alias("text"), F.coalesce("value", F.lit("0")).alias("value"))
    entries = entries.union(lengths).withColumn("digest", F.xxhash64("text"))
    sets = max(1, -(-entries.count() // (2 * MAX_SHIPPED_RULES)))
    # A host and its rules stay together.
    own_set = F.pmod(F.xxhash64(F.regexp_extract("text", r"^[^/\n]*", 0), F.lit(1)), F.lit(sets))
    return [_ship(entries.where(own_set == i).union(longest.withColumn("digest", F.xxhash64("text")))) for i in range(sets)]


def _ship(entries: DataFrame) -> str:
    # Unsigned order, as numpy reads the digests.
    ordered = entries.orderBy(F.col("digest") < 0, "digest", "text")
    folder = tempfile.mkdtemp(prefix="rules-")
    name = os.path.basename(folder)
    files = {part: open(os.path.join(folder, f"{name}-{part}"), "wb") for part in _PARTS}
    end = 0
    for row in ordered.toLocalIterator():
        text, value = row["text"].encode(), row["value"].encode()
        end += len(text) + 1 + len(value)
        files["digests"].write((row["digest"] % (1 << 64)).to_bytes(8, "little"))
        files["ends"].write(end.to_bytes(8, "little"))
        files["texts"].write(text + b"\n" + value)
    for part, file in files.items():
        file.write(b"\0" * 8)  # an empty file cannot be mapped
        file.close()
        entries.sparkSession.sparkContext.addFile(file.name)
    return name


class RuleArray:
    """The shipped rules, mapped into memory."""

    def __init__(self, name: str):
        mapped = {part: np.memmap(SparkFiles.get(f"{name}-{part}"), mode="r", dtype=kind)
                  for part, kind in (("digests", "<u8"), ("ends", "<u8"), ("texts", np.uint8))}
        self.digests, self.ends = mapped["digests"][:-1], mapped["ends"][:-1]
        self.texts = mapped["texts"]
        self.longest_host = int(self.find([HOST_END])[0])

    def find(self, keys: list[str]) -> list[str | None]:
        """The stored value of each key."""
        encoded = [k.encode() for k in keys]
        digests = np.fromiter((xxhash.xxh64_intdigest(k, 42) for k in encoded), np.uint64, len(keys))
        first = np.searchsorted(self.digests, digests)
        found: list[str | None] = [None] * len(keys)
        inside = first < len(self.digests)
        inside[inside] = self.digests[first[inside]] == digests[inside]
        for i in np.flatnonzero(inside).tolist():
            at = int(first[i])
            while at < len(self.digests) and self.digests[at] == digests[i]:  # equal digests lie together
                start = int(self.ends[at - 1]) if at else 0
                text, _, value = self.texts[start:int(self.ends[at])].tobytes().rpartition(b"\n")
                if text == encoded[i]:
                    found[i] = value.decode()
                    break
                at += 1
        return found

    def match(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str | None]]:
        """The longest fitting rule of each URL and its verdict."""
        owner, domains = [], []
        for i, host in enumerate(hosts):
            # No rule fits a domain that is longer than every rule's host.
            at = 0 if len(host) <= self.longest_host else host.find(".", len(host) - self.longest_host - 1) + 1
            if not at and len(host) > self.longest_host:
                continue
            while True:
                owner.append(i)
                domains.append(host[at:])
                at = host.find(".", at) + 1
                if not at:
                    break
        tried_by, tried = [], []
        for i, domain, lengths in zip(owner, domains, self.find([d + HOST_END for d in domains])):
            for length in map(int, (lengths or "").split()):
                if length <= len(paths[i]):
                    tried_by.append(i)
                    tried.append(domain + paths[i][:length])
        rules: list[str | None] = [None] * len(hosts)
        verdicts: list[str | None] = [None] * len(hosts)
        for i, rule, verdict in zip(tried_by, tried, self.find(tried)):
            if verdict and (rules[i] is None or len(rule) > len(rules[i])):
                rules[i], verdicts[i] = rule, verdict
        return rules, verdicts


@lru_cache(maxsize=64)
def _mapped(name: str) -> RuleArray:
    return RuleArray(name)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per input row: the id column, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the longest rule that fits, or null; a URL without one is
    allowed.  A null URL, or one without ``://``, has an empty host and path and
    fits no rule.  Empty rules are ignored; of equal rules, block wins.
    Repeated rows stay repeated; an empty table gives an empty result.
    """
    names = ship_rules(rules)
    schema = (f"`{id_col}` {pages.schema[id_col].dataType.simpleString()}, host string, path string, "
              "rule string, verdict string")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            matches = [zip(*_mapped(name).match(*urls)) for name in names]
            longest = [max(found, key=lambda match: len(match[0] or "")) for found in zip(*matches)]
            found, verdicts = [m[0] for m in longest], [m[1] for m in longest]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array([v or "allow" for v in verdicts], pa.string())],
                names=[id_col, "host", "path", "rule", "verdict"])

    url = F.col(url_col)
    return pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path")).mapInArrow(judge, schema)
