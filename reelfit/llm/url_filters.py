"""Allow and block lists for web addresses, looked up in a trie.

The trie goes down the labels of a host from the right (net, example, www) and
from there down the segments of the path, so one walk meets every entry that
fits an address, from the widest to the narrowest. The narrowest wins: the one
with the longer host, and of those with the same host the longer path.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.sources.tables import read_table

#: Verdict and entry, host then path; an entry fits its host with all subdomains, and every path that starts like its own.
ENTRIES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
#: The trie is held by every worker, so longer lists are refused; an entry takes about 500 bytes.
MAX_ENTRIES = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class _Node:
    """What follows a host label or a path segment, and the entries that end here."""

    __slots__ = ("below", "paths", "ends")

    def __init__(self) -> None:
        self.below: dict[str, _Node] = {}
        self.paths: _Node | None = None
        self.ends: list[tuple[str, tuple[str, str]]] = []

    def down(self, parts: Iterable[str]) -> _Node:
        node = self
        for part in parts:
            node = node.below.setdefault(part, _Node())
        return node


class UrlTrie:
    """Entries by reversed host labels, then path segments."""

    def __init__(self, entries: Iterable[tuple[str, str]]):
        self.root = _Node()
        for verdict, entry in dict.fromkeys(entries):
            host, slash, path = entry.partition("/")
            at_host = self.root.down(reversed(host.translate(str.maketrans(_UPPER, _LOWER)).split(".")))
            at_host.paths = at_host.paths or _Node()
            # What follows the last slash may be the beginning of a segment only.
            *segments, rest = (slash + path).split("/")
            ends = at_host.paths.down(segments).ends
            ends.append((rest, (entry, verdict)))
            ends.sort(key=lambda x: (-len(x[0]), x[1][1] != "block"))

    def hosts(self, host: str) -> list[_Node]:
        """Where the paths begin of every listed host that this one is or belongs to, the narrowest first."""
        node, found = self.root, []
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            if node.paths is not None:
                found.append(node.paths)
        return found[::-1]

    @staticmethod
    def narrowest(hosts: list[_Node], path: str) -> tuple[str, str] | None:
        """Entry and verdict for a path on such a host."""
        segments = path.split("/") if hosts else []
        for node in hosts:
            best = None
            for segment in segments:
                best = next((found for rest, found in node.ends if segment.startswith(rest)), best)
                node = node.below.get(segment)
                if node is None:
                    break
            if best is not None:
                return best
        return None


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path of an address; both empty when it has no ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(part("://([^/?#]*)"), _UPPER, _LOWER), part("://[^/?#]*([^?#]*)")


def judge_urls(pages: DataFrame, entries: Iterable[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule (the entry that decided) and verdict.

    ``entries`` are (verdict, host/path) pairs; of two equal entries a block
    wins. Addresses that no entry fits, null and broken ones among them, have no
    rule and get ``default``. A port counts as part of the host. Repeated rows
    are judged alike, and other columns are ignored; nothing is shuffled.
    """
    entries = list(entries)
    if len(entries) > MAX_ENTRIES:
        raise ValueError(f"{len(entries)} entries are more than a worker should hold ({MAX_ENTRIES}); judge the pages by parts of the list")
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(entries))

    @F.arrow_udf("rule string, verdict string")
    def look_up(host: pa.Array, path: pa.Array) -> pa.Array:
        known = {h: trie.value.hosts(h) for h in host.unique().to_pylist()}
        found = [UrlTrie.narrowest(known[h], p) or (None, default) for h, p in zip(host.to_pylist(), path.to_pylist(), strict=True)]
        rules, verdicts = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], names=["rule", "verdict"])

    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    return rows.withColumn("found", look_up("host", "path")).select("page_id", "host", "path", "found.rule", "found.verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict by the standing list."""
    return judge_urls(read_table(spark, folder, "pages"), ENTRIES)
