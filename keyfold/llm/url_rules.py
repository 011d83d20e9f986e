"""Allow and block rules for URLs, applied by a sort-merge range join.

A host is read from its end (`a.example.org` is `org.example.a.`), so that a rule's host and all its
subdomains are one interval of keys. URLs and rules are sorted together by key; one sweep keeps a stack
of the rules whose interval holds the current key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.components import saved

AUTHORITY = r"^[\s\S]*?://([^/?#]*)([^?#]*)"


def reversed_host(host: str) -> F.Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Decide URLs that come sorted by key, each rule ahead of the URLs it may fit."""
    active: list[tuple[str, dict[str, str]]] = []  # nested hosts, each with the verdicts of its paths
    for batch in batches:
        rows, rules, verdicts = [], [], []
        columns = (batch.column(c).to_pylist() for c in ("key", "path", "verdict"))
        for row, (key, path, verdict) in enumerate(zip(*columns)):
            while active and not key.startswith(active[-1][0]):
                active.pop()
            if verdict is not None:
                if not active or active[-1][0] != key:
                    active.append((key, {}))
                active[-1][1][path] = max(verdict, active[-1][1].get(path, verdict))
                continue
            best = (0, 0, None, default)
            for host, paths in active:
                end = next((n for n in range(len(path), -1, -1) if path[:n] in paths), None)
                if end is not None:
                    name = ".".join(reversed(host[:-1].split("."))) + path[:end]
                    best = max(best, (len(name), len(host), name, paths[path[:end]]), key=lambda b: b[:2])
            rows.append(row)
            rules.append(best[2])
            verdicts.append(best[3])
        kept = batch.select(["page_id", "host", "path"]).take(pa.array(rows, pa.int64()))
        columns = [*kept.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Per page: `page_id, host, path`, the `rule` that decides its `url`, and the `verdict`.

    `rules(host, path, verdict)` fit their host and all its subdomains if the URL's path starts with
    theirs. Of several the longest wins (host and path together, then the longer host, then `block`).
    A page that no rule fits has a null `rule` and the `default` verdict. The host runs from the first
    `://` to `/`, `?`, `#` or the end, the path from there to `?`, `#` or the end; both are empty for a
    null url or one without `://`. Rules with a null in them are left out.

    Keys are range-partitioned together with a hash of the page, so that a very frequent host spreads
    over many tasks. Every range then needs the rules that began before it: those whose host is a
    parent of the range's first key, found by an equality join with the few parents of each range.
    """
    part = lambda i: F.coalesce(F.regexp_extract("url", AUTHORITY, i), F.lit(""))
    lower = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    urls = pages.select("page_id", lower.alias("host"), part(2).alias("path"), F.lit(None).cast("string").alias("verdict"))
    urls = urls.withColumns({"key": reversed_host("host"), "salt": F.xxhash64("page_id", "path")})
    rules = rules.dropna(subset=["host", "path", "verdict"]).select("host", "path", "verdict").distinct()
    rules = rules.withColumns({"key": reversed_host("host"), "salt": F.lit(-(1 << 63))})
    both = urls.unionByName(rules, allowMissingColumns=True).repartitionByRange("key", "salt")
    both = saved(both.withColumn("range", F.spark_partition_id()))

    labels = F.split("first", r"\.")
    ends = F.sequence(F.lit(1), F.size(labels) - 1)
    parents = F.transform(ends, lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    first = both.groupBy("range").agg(F.min("key").alias("first"))
    began = first.select("range", F.explode(parents).alias("key")).join(rules, "key")
    both = both.unionByName(began, allowMissingColumns=True)
    both = both.repartition("range").sortWithinPartitions("range", "key", F.col("verdict").isNull())
    page_id = pages.schema["page_id"].dataType.simpleString()
    kinds = f"page_id {page_id}, host string, path string, rule string, verdict string"
    return both.drop("salt").mapInArrow(lambda rows: _sweep(rows, default), kinds)
