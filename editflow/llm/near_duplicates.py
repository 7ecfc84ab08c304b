"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Signatures come from DartMinHash. Every element owns a region as wide as its weight; darts
are thrown at it by hashing and carry a rank. Darts below a rank that depends on the total
weight are enough to fill all coordinates of the signature; each coordinate keeps its
earliest dart. Long texts therefore cost about one hash per element, whatever the signature's
length.

Signatures are cut into bands. Texts that share a band are candidates and are compared
exactly. Groups are found without forming all pairs in a band: each text is compared with
two centres of its band and linked texts are joined into components. Where a band still holds
several components, its texts are sorted by their following bands, which puts the most
similar ones side by side, and each is compared with the next few. Texts of a band that are
still apart are then compared by their rarest shingles: two sets cannot be similar enough
without sharing one of them, so no candidate is left out, and texts that have only common
shingles in common are never paired.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editflow.llm.components import connected_components
from editflow.session import materialize
from editflow.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# 24 bands of 4 coordinates: a pair at similarity 0.8 shares no band once in 300,000 times.
BANDS, BAND_WIDTH = 24, 4

# With how many texts that follow it in its band a text is compared.
NEIGHBOURS = 3
# About how many texts of a band are sorted together for that.
BLOCK_TEXTS = 2000

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Shingler:
    """Hashes of the distinct five-word shingles of a text; words end at ASCII white space."""

    def __init__(self):
        self.powers = self.inverse = np.ones(1, np.uint64)
        self.is_space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

    def _grow(self, size: int) -> None:
        base = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
        size = max(size, 2 * len(self.powers))
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)], dtype=np.uint64)
            self.inverse = np.cumprod(
                np.r_[np.uint64(1), np.full(size, pow(base, -1, 2**64), np.uint64)], dtype=np.uint64
            )

    def __call__(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        edges = np.flatnonzero(np.diff(self.is_space[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, np.uint64)
        if len(data) >= len(self.powers):
            self._grow(len(data))
        sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)])]
        words = mix((sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))
        width = min(SHINGLE_WORDS, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            hashes = hashes * MULTIPLIER + words[i : i + len(hashes)]
        return np.unique(mix(hashes))


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """DartMinHash of a weighted set: two sets agree in a coordinate with the probability of
    their weighted Jaccard similarity.

    ``elements`` are distinct 64-bit hashes with positive ``weights``. An element's region is cut
    into strips of width one; darts hit a strip at rate one per unit of rank, each at its own
    spot, and count if the spot lies within the weight.
    """
    strips = np.ceil(weights).astype(np.int64)
    seeds, width = elements, weights
    if strips.max() > 1:
        number = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
        seeds = mix(np.repeat(elements, strips) + number.astype(np.uint64) * MULTIPLIER)
        width = np.repeat(weights, strips) - number
    limit = (size * math.log(size) + 2 * size) / weights.sum()
    while True:
        signature, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
        block = int(limit) + 2
        step = np.arange(1, block + 1, dtype=np.uint64) * MULTIPLIER
        at, rank, left, thrown = seeds, np.zeros(len(seeds)), width, []
        while len(at):
            darts = mix(at[:, None] + step)
            ranks = rank[:, None] - np.cumsum(np.log(((darts >> np.uint64(11)) + np.uint64(1)) * 2.0**-53), axis=1)
            hit = ranks < limit
            spots = mix(darts + MULTIPLIER)
            counted = hit & ((spots >> np.uint64(11)) * 2.0**-53 < left[:, None])
            thrown.append((ranks[counted], darts[counted]))
            more = hit[:, -1]
            at, rank, left = mix(darts[more, -1]), ranks[more, -1], left[more]
        ranks, darts = (np.concatenate(parts) for parts in zip(*thrown))
        order = np.argsort(-ranks)  # the earliest dart is written last and stays
        coordinate = (mix(darts ^ MULTIPLIER) % np.uint64(size)).astype(np.int64)[order]
        signature[coordinate], filled[coordinate] = darts[order], True
        if filled.all():
            return signature
        limit *= 2


def sign_texts(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``digest`` of the text, ``bands``, and the shingle set as sorted 32-bit hashes."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler()
        for batch in batches:
            bands, sets = [], []
            for text in batch["text"]:
                elements = shingle(text)
                sets.append(np.unique((elements >> np.uint64(32)).astype("<u4")).tobytes())
                if not len(elements):
                    bands.append([])
                    continue
                signature = dart_signature(elements, np.ones(len(elements)), BANDS * BAND_WIDTH)
                band = np.zeros(BANDS, np.uint64)
                for column in signature.reshape(BANDS, BAND_WIDTH).T:
                    band = mix(band * MULTIPLIER + column)
                bands.append(band.view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": batch["digest"], "bands": bands, "shingles": sets})

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    return keyed.mapInPandas(sign, "doc_id long, digest binary, bands array<long>, shingles binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (``a``, ``b``) whose shingle sets are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for one, other in zip(batch["a_set"], batch["b_set"]):
                x, y = np.frombuffer(one, "<u4"), np.frombuffer(other, "<u4")
                both = len(x) + len(y) - len(np.union1d(x, y))
                similar.append(both >= LEAST_SIMILARITY * (len(x) + len(y) - both))
            yield batch.loc[similar, ["a", "b"]]

    side = lambda end: sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"{end}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(compare, "a long, b long")


def pairs_by_rare_shingles(sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of different components among which are all that are similar enough.

    ``sets`` has ``doc_id``, ``component`` and ``shingles``. With the shingles of every text in
    one order, rarest first, the first one that two sets share is followed in both by all others
    they share. Too few followers in either set rule the pair out.
    """

    def list_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["shingles"].str.len() // 4
            yield pd.DataFrame({
                "doc_id": np.repeat(batch["doc_id"], sizes),
                "shingle": np.frombuffer(b"".join(batch["shingles"]), "<u4").view("<i4"),
            })

    listed = sets.select("doc_id", "shingles").mapInPandas(list_shingles, "doc_id long, shingle int")
    common = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # ``rest`` counts the shingle and all that follow it; those of one text only come first.
    commonest_first = Window.partitionBy("doc_id").orderBy(F.desc("n"), "shingle")
    ranked = listed.join(common, "shingle").select("doc_id", "shingle", F.row_number().over(commonest_first).alias("rest"))
    sizes = sets.select("doc_id", "component", (F.octet_length("shingles") / 4).cast("int").alias("size"))
    # Sets of sizes x and y that are similar enough share at least ``share * (x + y)``, and no less than
    # ``LEAST_SIMILARITY`` of the larger.
    share, slack = LEAST_SIMILARITY / (1 + LEAST_SIMILARITY), 1e-6
    first = ranked.join(sizes, "doc_id").where(F.col("rest") >= LEAST_SIMILARITY * F.col("size") - slack)
    # Only texts of different components should meet. The components that hold a shingle are numbered; two
    # numbers differ first in one binary digit, and there, below equal leading digits, their texts meet once.
    held = first.select("shingle", "component").distinct()
    numbered = held.select(
        "shingle", "component",
        (F.row_number().over(Window.partitionBy("shingle").orderBy("component")) - 1).alias("number"),
        F.count(F.lit(1)).over(Window.partitionBy("shingle")).alias("components"),
    ).where("components > 1")
    digits = F.length(F.bin(F.col("components") - 1))
    meeting = materialize(
        sets.sparkSession,
        first.join(numbered, ["shingle", "component"])
        .select("shingle", "doc_id", "size", "rest", "number", F.explode(F.sequence(F.lit(0), digits - 1)).alias("digit"))
        .select(
            "shingle", "digit", F.expr("shiftright(number, digit + 1)").alias("leading"),
            F.expr("shiftright(number, digit) & 1").alias("side"), "doc_id", "size", "rest",
        ),
        "rare-shingles",
    )
    end = lambda name, side: meeting.select(
        "shingle", "digit", "leading", side.alias("side"), *[F.col(c).alias(f"{name}_{c}") for c in ("doc_id", "size", "rest")]
    )
    least = share * (F.col("x_size") + F.col("y_size")) - slack
    return (
        end("x", F.col("side")).where(F.col("x_rest") >= 2 * share * F.col("x_size") - slack)
        .join(end("y", 1 - F.col("side")), ["shingle", "digit", "leading", "side"])
        .where((F.col("x_size") < F.col("y_size")) | ((F.col("x_size") == F.col("y_size")) & (F.col("x_doc_id") < F.col("y_doc_id"))))
        .where(F.least("x_rest", "y_rest") >= least)
        .select(F.col("x_doc_id").alias("a"), F.col("y_doc_id").alias("b")).distinct()
    )


def near_duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``group_id`` (the smallest ``doc_id`` of its group) and ``kept`` for every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Groups are connected by
    pairs at or above the similarity; equal texts always share a group, also empty ones (null
    counts as empty). Texts under five words are one shingle. A row alone is its own group. A row
    without a ``doc_id`` is in the group of equal texts with one, else its ``group_id`` is null. An
    empty table gives no rows.
    """
    signed = materialize(spark, sign_texts(docs), "signatures")
    # Equal texts stand as one from here on.
    members = signed.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    members = materialize(spark, signed.select("doc_id", "digest").join(members, "digest").select("doc_id", "text_id"), "members")
    texts = members.where("doc_id = text_id").select("doc_id").distinct()
    following = lambda step: F.get("bands", (F.col("band") + step) % BANDS).alias(f"next_{step}")
    banded = (
        signed.join(texts, "doc_id", "left_semi").select("doc_id", "bands", F.posexplode("bands").alias("band", "value"))
        .select("doc_id", "band", "value", following(1), following(2))
    )
    order = lambda seed: F.xxhash64(F.lit(seed), "doc_id")
    shared = banded.groupBy("band", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("doc_id", order(0)).alias("first"),
        F.min_by("doc_id", order(1)).alias("second"),
    ).where("n > 1")
    candidates = materialize(spark, banded.join(shared, ["band", "value"]), "candidates")
    pair = lambda a, b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    to_centres = (
        candidates.select(F.explode(F.array(pair("doc_id", "first"), pair("doc_id", "second"))).alias("p"))
        .select("p.a", "p.b").where("a <> b").distinct()
    )
    sets = materialize(
        spark,
        signed.select("doc_id", "shingles").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi"),
        "shingle-sets",
    )
    links = materialize(spark, similar_pairs(to_centres, sets), "centre-links")
    found = connected_components(spark, links)

    def in_unsettled_bands(least: int) -> DataFrame:
        """Candidates, with their components, of bands of ``least`` texts on that hold several components."""
        placed = (
            candidates.where(F.col("n") >= least)
            .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id"))
        )
        apart = placed.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return placed.join(apart.where("low < high").select("band", "value"), ["band", "value"], "left_semi")

    # Texts of one component with the same following bands stand as one, and large bands are cut into blocks;
    # both only in bands whose texts are compared again below.
    large = F.col("n") > NEIGHBOURS + 1
    unsettled = (
        in_unsettled_bands(3)
        .withColumn("block", F.pmod(F.xxhash64("next_1"), F.ceil(F.col("n") / BLOCK_TEXTS)))
        .groupBy("band", "value", "block", "next_1", "next_2", "component", F.when(~large, F.col("doc_id")).alias("each"))
        .agg(F.min("doc_id").alias("doc_id"))
    )
    in_band = Window.partitionBy("band", "value", "block").orderBy("next_1", "next_2", "doc_id")
    neighbours = [F.lead(F.struct("doc_id", "component"), step).over(in_band) for step in range(1, NEIGHBOURS + 1)]
    close = (
        unsettled
        .select("doc_id", "component", F.array(*neighbours).alias("others"))
        .select("doc_id", F.explode(F.filter("others", lambda o: o["component"] != F.col("component"))).alias("other"))
        .select(pair("doc_id", "other.doc_id").alias("p")).select("p.a", "p.b").distinct()
    )
    more = materialize(spark, similar_pairs(close, sets), "neighbour-links")
    if not more.isEmpty():
        links = links.unionAll(more)
        found = connected_components(spark, links)
    # In smaller bands every text has met every other.
    unsettled = in_unsettled_bands(NEIGHBOURS + 2).select("doc_id", "component").distinct()
    unsettled = materialize(spark, sets.join(unsettled, "doc_id"), "unsettled")
    last = materialize(spark, similar_pairs(pairs_by_rare_shingles(unsettled), sets), "rare-shingle-links")
    if not last.isEmpty():
        found = connected_components(spark, links.unionAll(last))
    placed = (
        members.join(found.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select("doc_id", F.coalesce("component", "text_id").alias("component"))
    )
    names = placed.groupBy("component").agg(F.min("doc_id").alias("group_id"))
    kept = F.col("doc_id").eqNullSafe(F.col("group_id"))
    return placed.join(names, "component", "left").select("doc_id", "group_id", kept.alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    dropped = near_duplicate_groups(spark, docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def group_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all ``documents``."""
    return near_duplicate_groups(spark, read_table(spark, tables_dir, "documents"))
