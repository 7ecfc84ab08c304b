"""Judge page addresses by rules and by an exact block list without joins.

The block list is a cascade of Bloom filters. The first level holds the listed keys; the
second holds the keys of the corpus that pass the first by mistake; the third holds the listed
keys that pass the second by mistake, and so on until no mistake is left. All keys of the
corpus take part, so the answer is exact for each of them, and tasks need only the filters.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.session import materialize
from editflow.sources.tables import read_table

# Verdict, host, path. A rule fits its host and all subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

BITS_PER_KEY, PROBES = 10, 7

# All levels together may take so many bytes; they are sent to every task.
MOST_BYTES = 256 * 2**20


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _positions(one: np.ndarray, two: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Bit positions of each key, from two 64-bit hashes of it."""
    with np.errstate(over="ignore"):
        steps = np.arange(PROBES, dtype=np.uint64) + np.uint64(level * PROBES + 1)
        mixed = one.astype(np.uint64)[:, None] + two.astype(np.uint64)[:, None] * steps
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(bits)


class FilterCascade:
    """Exact membership for the keys it was built over."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def passes(self, one: np.ndarray, two: np.ndarray, level: int) -> np.ndarray:
        bitmap = self.levels[level]
        at = _positions(one, two, level, 64 * len(bitmap))
        return ((bitmap[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)

    def contains(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Listed keys first fail at an even level (counted from 1), or pass an odd last one."""
        listed, open_ = np.zeros(len(one), bool), np.ones(len(one), bool)
        for level in range(len(self.levels)):
            passed = self.passes(one, two, level)
            listed[open_ & ~passed] = level % 2 == 1
            open_ &= passed
        listed[open_] = len(self.levels) % 2 == 1
        return listed


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(F.lit(0), key).alias("one"), F.xxhash64(F.lit(1), key).alias("two")]


def build_cascade(keys: DataFrame) -> FilterCascade:
    """Build the levels from ``keys``: distinct ``key`` and whether it is ``listed``.

    Tasks set bits and test keys; only finished filters reach Spark's driver. Raises ValueError if
    they would exceed MOST_BYTES, which is about 200 million listed keys.
    """
    cascade = FilterCascade()
    # Every level goes through all keys again, so they are stored once.
    hashed = materialize(keys.sparkSession, keys.select(*_hashes(F.col("key")), "listed"), "filter-keys")
    while True:
        level, listed = len(cascade.levels), len(cascade.levels) % 2 == 0

        def still_open(batches: Iterator[pd.DataFrame], want: bool = listed) -> Iterator[pd.DataFrame]:
            """Keys of the level's side that passed all levels so far."""
            for batch in batches:
                keep = batch["listed"].to_numpy(bool) == want
                for done in range(len(cascade.levels)):
                    keep &= cascade.passes(batch["one"].to_numpy(), batch["two"].to_numpy(), done)
                yield batch[keep]

        members = hashed.mapInPandas(still_open, hashed.schema)
        count = members.count()
        if not count:
            return cascade
        words = BITS_PER_KEY * count // 64 + 1
        if 8 * (words + sum(map(len, cascade.levels))) > MOST_BYTES:
            raise ValueError(f"the block list needs more than {MOST_BYTES} bytes of filters")

        def set_bits(batches: Iterator[pd.DataFrame], level: int = level, words: int = words) -> Iterator[pd.DataFrame]:
            bitmap = np.zeros(words, np.uint64)
            for batch in batches:
                at = _positions(batch["one"].to_numpy(), batch["two"].to_numpy(), level, 64 * words).ravel()
                np.bitwise_or.at(bitmap, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
            used = np.flatnonzero(bitmap)
            yield pd.DataFrame({"word": used, "bits": bitmap[used].view(np.int64)})

        rows = members.mapInPandas(set_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
        bitmap = np.zeros(words, np.int64)
        bitmap[rows["word"]] = rows["bits"]
        cascade.levels.append(bitmap.view(np.uint64))


def judge_pages(pages: DataFrame, listed_hosts: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    The longest fitting rule decides. Without one, a page is blocked if its host is in
    ``listed_hosts`` (``host``). A null url, or one without ``://``, has an empty host and path and
    is allowed unless the empty host is listed. Extra columns are ignored, repeated rows are
    judged each, an empty table gives no rows.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    keys = (
        placed.select(F.col("host").alias("key"), F.lit(False).alias("listed"))
        .unionAll(listed_hosts.select(F.coalesce("host", F.lit("")).alias("key"), F.lit(True).alias("listed")))
        .groupBy("key").agg(F.bool_or("listed").alias("listed"))
    )
    cascade = build_cascade(keys)

    def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for one, two in batches:
            yield pd.Series(cascade.contains(one.to_numpy(), two.to_numpy()))

    is_listed = F.pandas_udf(look_up, "boolean")
    longest_first = sorted(RULES, key=lambda rule: -len(rule[1] + rule[2]))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, host, path in reversed(longest_first):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, decision).otherwise(verdict)
    by_list = F.when(F.col("is_listed"), "block").otherwise("allow")
    return placed.withColumn("is_listed", is_listed(*_hashes(F.col("host")))).select(
        "page_id", "host", "path", name.alias("rule"), F.coalesce(verdict, by_list).alias("verdict")
    )


def repetitive_hosts(pages: DataFrame, least_pages: int = 5, least_share: float = 0.3) -> DataFrame:
    """Hosts that mostly repeat themselves: many of their pages share a title with an earlier one."""
    title = F.regexp_extract(F.coalesce("html", F.lit("")), "(?is)<title[^>]*>(.*?)</title", 1)
    titles = pages.groupBy(host_of(F.col("url")).alias("host"), F.xxhash64(title).alias("title")).count()
    hosts = titles.groupBy("host").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("titles"))
    return hosts.where((F.col("n") >= least_pages) & (1 - F.col("titles") / F.col("n") >= least_share)).select("host")


def judge_all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every ``pages`` url; hosts that repeat their own pages form the block list."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_pages(pages, repetitive_hosts(pages))
