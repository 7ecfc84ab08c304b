"""Exact duplicates through an extendible-hash index on shared files.

Texts are filed under a 64-bit hash of their bytes. A directory maps the leading bits of the
hash to buckets: it starts with one bucket and doubles while a bucket holds more hashes than it
should, so only overfull buckets are split. Every text is routed to its bucket. There the texts
with one hash form a chain: a text joins it only if its bytes differ from all texts in it.

Tasks fold copies into chains before they send them on, so a text that makes up a third of the
table is one row per task when it reaches its bucket's owner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.session import materialize
from editflow.sources.tables import read_table

# Leading bits the directory can grow to; it has at most 2**MAX_DEPTH cells.
MAX_DEPTH = 16


def split_directory(entries_per_cell: dict[int, int], capacity: int) -> list[int]:
    """Bucket number of every directory cell (a value of the hash's leading bits).

    A bucket over ``capacity`` is split by its next bit until it fits or is a single cell,
    which may stay overfull.
    """
    loads = [[entries_per_cell.get(cell, 0) for cell in range(2**MAX_DEPTH)]]
    while len(loads[-1]) > 1:
        below = loads[-1]
        loads.append([below[i] + below[i + 1] for i in range(0, len(below), 2)])
    buckets: list[int] = []
    waiting, number = [(0, MAX_DEPTH)], 0
    while waiting:
        prefix, free_bits = waiting.pop()
        if free_bits and loads[free_bits][prefix] > capacity:
            waiting += [(2 * prefix + 1, free_bits - 1), (2 * prefix, free_bits - 1)]
        else:
            buckets += [number] * 2**free_bits
            number += 1
    return buckets


def _cell(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def build_index(
    spark: SparkSession, docs: DataFrame, capacity: int = 20_000, hash_of: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """One entry per distinct text, read back from the index files.

    Columns: ``bucket``; ``hash``; ``chain``, the entry's place among texts with the same hash
    (0 for nearly all); ``text_sha256``; ``keep_id``, the largest ``doc_id``; ``group_size``.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), hash_of(text).alias("hash"))
    loads = texts.groupBy(_cell(F.col("hash")).alias("cell")).agg(F.count_distinct("hash").alias("hashes")).collect()
    directory = split_directory({row["cell"]: row["hashes"] for row in loads}, capacity)
    buckets = F.split(F.lit(",".join(map(str, directory))), ",").cast("array<int>")
    chains = materialize(
        spark,
        texts.groupBy(F.get(buckets, _cell(F.col("hash"))).alias("bucket"), "hash")
        .agg(
            F.collect_set("text").alias("texts"),  # compares the bytes
            F.max("doc_id").alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
        )
        .select(
            "bucket", "hash", F.sha2(F.get("texts", F.lit(0)), 256).alias("text_sha256"), "keep_id", "group_size",
            F.when(F.size("texts") > 1, F.array_sort("texts")).alias("collided"),
        ),
        "text-chains",
    )
    single = chains.where("collided is null").select(
        "bucket", "hash", F.lit(0).alias("chain"), "text_sha256", "keep_id", "group_size"
    )
    collided = chains.where("collided is not null").select("bucket", "hash", F.posexplode("collided").alias("chain", "text"))
    if collided.isEmpty():
        return single
    # Counts of a chain of several texts are taken again, one for each text.
    counted = (
        texts.join(collided, ["hash", "text"]).groupBy("bucket", "hash", "chain", F.sha2("text", 256).alias("text_sha256"))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return single.unionByName(materialize(spark, counted, "collided-texts"))


def mark_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For every row: which row with the same text stays, and how many there are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are equal when
    identical byte for byte; a null text counts as empty. The row with the largest ``doc_id``
    stays; if that very ``doc_id`` is repeated, its rows with the same text are all marked
    kept. An empty table gives no rows.
    """
    # Texts that occur once need no look-up: they are their own group.
    shared = build_index(spark, docs).where("group_size > 1")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    return keyed.join(shared, ["hash", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that another row with the same text replaces."""
    copies = mark_copies(spark, docs).where("not kept").select(
        F.col("doc_id").alias("copy_id"), F.col("text_sha256").alias("copy_text")
    )
    same_text = F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == copies["copy_text"]
    return docs.join(copies, (docs["doc_id"] == copies["copy_id"]) & same_text, "left_anti")


def mark_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates over all ``documents``."""
    return mark_copies(spark, read_table(spark, tables_dir, "documents"))
