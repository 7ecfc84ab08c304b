"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in three bits at most.

A fingerprint bit is the majority vote of the hashes of a text's three-word shingles, so texts
that share most shingles get fingerprints a few bits apart.

Pairs are judged by a pivot distance table: every fingerprint's Hamming distances to a set of
reference fingerprints are worked out once. By the triangle inequality, two fingerprints that are close
are about as far from every reference, so a pair is discarded as soon as one distance differs by
more than three. What survives is compared bit by bit. No link is lost.

Fingerprints meet where half of their bits agree: cut into six blocks, two fingerprints with three
differing bits agree in three blocks at least. All that meet in one place are linked to its first
member where they are close enough; only the others are paired, so that a crowd of copies costs a
link each and not one for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.llm.components import connected_components
from editflow.llm.spans import Words, in_batches
from editflow.session import materialize
from editflow.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 3

# A-Z in lower case; words end at white space, U+0009 to U+000D and the space.
LOWER_CASE = bytes(32 if 9 <= byte <= 13 else byte for byte in range(256)).lower()

# Where the six blocks of a fingerprint begin and end.
BLOCK_BOUNDS = (0, 11, 22, 33, 44, 54, 64)

# Any two references differ in 32 bits (rows of a Hadamard matrix), so each distance says something new.
REFERENCES = [sum(((row & bit).bit_count() & 1) << bit for bit in range(64)) for row in range(1, 17)]

# Shingles hashed at once, and how many bit counts fit one byte.
MANY, BYTE = 2**16, 255


def fingerprints(words: Words) -> np.ndarray:
    """The fingerprint of each text in ``words``; 0 for a text without words."""
    counts = words.counts
    shingles = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    before = np.cumsum(shingles) - shingles
    first = np.arange(shingles.sum()) + np.repeat(np.cumsum(counts) - counts - before, shingles)
    last = first + np.repeat(np.minimum(counts, SHINGLE_WORDS) - 1, shingles)
    hashes = np.empty(len(first), np.uint64)
    for at in range(0, len(first), MANY):
        part = slice(at, at + MANY)
        hashes[part] = words.buffer.hashes(words.starts[first[part]], words.ends[last[part]], HASH_SEED)
    found = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(shingles)
    if not len(filled):
        return found
    # Bits are counted eight at a time, one in each byte, over groups short enough for a byte.
    groups = -(-shingles // BYTE)
    first_group = np.cumsum(groups) - groups
    starts = np.repeat(before, groups) + BYTE * (np.arange(groups.sum()) - np.repeat(first_group, groups))
    for bit in range(8):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
        ones = ones.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        majority = 2 * np.add.reduceat(ones, first_group[filled], axis=0) > shingles[filled, None]
        for byte in range(8):
            found[filled] |= majority[:, byte].astype(np.uint64) << np.uint64(8 * byte + bit)
    return found


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a 64-bit integer) of every row; a null text is empty."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signs = [fingerprints(words) for words in in_batches(batch["text"], LOWER_CASE)]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "fingerprint": np.concatenate([np.empty(0, np.uint64), *signs]).view(np.int64),
            })

    return docs.select("doc_id", "text").mapInPandas(sign, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _differing_bits(one: Column, other: Column) -> Column:
    return F.bit_count(one.bitwiseXOR(other))


def meeting_places(fingerprint: Column) -> Column:
    """An array of keys; fingerprints that are close share one at least."""
    blocks = [((1 << end) - 1) ^ ((1 << start) - 1) for start, end in zip(BLOCK_BOUNDS, BLOCK_BOUNDS[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, len(blocks) - MOST_BITS)]
    return F.array(*[
        F.struct(F.lit(number).cast("byte").alias("mask"), fingerprint.bitwiseAND(F.lit(_signed(mask))).alias("bits"))
        for number, mask in enumerate(masks)
    ])


def close_pairs(spark: SparkSession, distinct: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between distinct ``fingerprint`` values that connect all that are close."""
    placed = distinct.select("fingerprint", F.explode(meeting_places(F.col("fingerprint"))).alias("place"))
    shared = placed.groupBy("place").agg(F.min("fingerprint").alias("centre"), F.count(F.lit(1)).alias("n"))
    to_references = [
        _differing_bits(F.col("fingerprint"), F.lit(_signed(value))).cast("byte").alias(f"to_{number}")
        for number, value in enumerate(REFERENCES)
    ]
    members = materialize(
        spark,
        placed.join(shared.where("n > 1"), "place").select(
            "place", "fingerprint", "centre", *to_references,
            (_differing_bits(F.col("fingerprint"), F.col("centre")) <= MOST_BITS).alias("central"),
        ),
        "pivot-distances",
    )
    to_centre = members.where("central and fingerprint <> centre").select(
        F.col("fingerprint").alias("a"), F.col("centre").alias("b")
    )
    side = lambda end: members.select("place", *[F.col(name).alias(f"{end}_{name}") for name in members.columns[1:]])
    as_far = [F.abs(F.col(f"x_to_{i}") - F.col(f"y_to_{i}")) <= MOST_BITS for i in range(len(REFERENCES))]
    others = (
        side("x").where("not x_central").join(side("y"), "place")
        .where(F.col("y_central") | (F.col("x_fingerprint") < F.col("y_fingerprint")))
        .where(reduce(and_, as_far) & (_differing_bits(F.col("x_fingerprint"), F.col("y_fingerprint")) <= MOST_BITS))
        .select(F.col("x_fingerprint").alias("a"), F.col("y_fingerprint").alias("b"))
    )
    return to_centre.unionAll(others)


def group_by_fingerprint(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints that differ in
    three bits at most, the row's own included. Texts of fewer than three words are one shingle.
    Texts without words, null ones among them, have fingerprint zero and are linked like others. Rows
    without ``doc_id`` connect others but give no component its name. Repeated rows stay, other
    columns are ignored, an empty table gives no rows.
    """
    signed = materialize(spark, fingerprint_texts(docs), "fingerprints")
    distinct = materialize(spark, signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = connected_components(spark, close_pairs(spark, distinct)).withColumnRenamed("node", "fingerprint")
    names = found.join(distinct, "fingerprint").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = distinct.join(found.join(names, "component"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    # Joined as a table of its own, so that Spark can split a fingerprint that many rows have.
    named = materialize(spark, named, "named-fingerprints")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def group_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of similar fingerprints over all ``documents``."""
    return group_by_fingerprint(spark, read_table(spark, tables_dir, "documents"))
