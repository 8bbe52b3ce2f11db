"""Allow and block rules for URLs: a sort-merge range join on reversed hosts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm.shared import sampled
from classpulse.sources.tables import read_table

#: Sampled URLs for each range of keys; they only place the borders between tasks.
BORDER_ROWS = 50

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty without ``://`` or for null."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def reversed_host(host: Column) -> Column:
    """Host labels from the last to the first, each with a dot: subdomains of a host begin with its own key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(parts):
    """Verdicts of sorted rows: rules open at their key and stay on a stack while keys begin with it."""
    stack: list[tuple[str, dict[str, tuple[str, str]], set[int]]] = []
    task = None
    for rows in parts:
        rule, verdict = [None] * len(rows), [None] * len(rows)
        columns = (rows[c].tolist() for c in ("task", "key", "is_url", "path", "rule", "verdict"))
        for n, (own, key, is_url, path, name, says) in enumerate(zip(*columns)):
            if own != task:
                stack, task = [], own
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, set()))
                _, paths, lengths = stack[-1]
                # Of equal rules a block wins.
                if path not in paths or says == "block":
                    paths[path] = (name, says)
                lengths.add(len(path))
                continue
            found = [(len(hit[0]), level, *hit) for level, (_, paths, lengths) in enumerate(stack)
                     for size in lengths if size <= len(path) and (hit := paths.get(path[:size]))]
            if found:
                _, _, rule[n], verdict[n] = max(found)
        yield rows[["row"]].assign(rule=rule, verdict=verdict).assign(host=rows["host"], path=rows["path"])[rows["is_url"]]


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages``.

    ``rules`` has ``rule`` (host, then a path that begins with a slash) and
    ``verdict`` (allow or block). A rule fits its host and all subdomains if
    the path begins with the rule's; the longest one decides, and ``default``
    where none fits, as for null or malformed URLs.

    Rules and URLs are dealt out by ranges of reversed hosts, each rule to all
    ranges that it covers. Borders come from a sample of the URLs, so a host
    with many URLs is spread over several ranges.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    own = pages.select(F.col(key).alias("row"), host.alias("host"), path.alias("path")) \
        .withColumn("key", reversed_host(F.col("host")))
    tasks = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sample = sorted(r[0] for r in sampled(own, "row", tasks * BORDER_ROWS).select("key").collect())
    borders = [sample[k * len(sample) // tasks] for k in range(1, tasks)] if sample else []

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, salt: pd.Series) -> pd.Series:
        low = np.fromiter((bisect_left(borders, k) for k in keys), np.int64, len(keys))
        high = np.fromiter((bisect_right(borders, k) for k in keys), np.int64, len(keys))
        return pd.Series(low + salt.to_numpy() % (high - low + 1))

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(borders, k), bisect_right(borders, k + "\U0010ffff") + 1)) for k in keys])

    slash = F.instr("rule", "/")
    opened = rules.select(
        F.explode(ranges_of(reversed_host(F.lower(F.substr("rule", F.lit(1), slash - 1))))).alias("task"),
        reversed_host(F.lower(F.substr("rule", F.lit(1), slash - 1))).alias("key"), F.lit(False).alias("is_url"),
        F.lit(None).cast(pages.select(key).schema[0].dataType).alias("row"), F.lit("").alias("host"),
        F.substr("rule", slash).alias("path"), "rule", "verdict")
    asked = own.select(range_of("key", F.pmod(F.xxhash64("row", "path"), F.lit(1 << 20))).alias("task"), "key",
                       F.lit(True).alias("is_url"), "row", "host", "path", F.lit(None).cast("string").alias("rule"),
                       F.lit(None).cast("string").alias("verdict"))
    kind = pages.select(key).schema[0].dataType.simpleString()
    swept = opened.unionByName(asked).repartition(tasks, "task").sortWithinPartitions("task", "key", "is_url") \
        .mapInPandas(_sweep, f"row {kind}, rule string, verdict string, host string, path string")
    return swept.select(F.col("row").alias(key), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark, root: str) -> DataFrame:
    """Verdict of every page's URL under the standing rules."""
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)
