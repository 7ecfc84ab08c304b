"""Draw documents that resemble a target: importance resampling over hashed word runs.

Every run of one to three words counts in a bucket. A bucket's gain is the log ratio of its share in
the target texts to its share in the corpus; a document weighs the sum of its runs' gains. Adding
Gumbel noise to the weights and taking the highest draws documents in proportion to their weight,
without replacement.

Runs repeat within a batch of text, so each is worked out once: an open-addressed table in NumPy
arrays holds the different runs by their XXH64 and compares bytes, so a hash collision can't merge two
runs. Occurrences keep the number of their slot and look up counts and gains through it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.llm.spans import Buffer, Words, in_batches
from editflow.operators.numbering import NUMBER, number_rows
from editflow.session import materialize
from editflow.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

# Words are made of digits, letters (A-Z in lower case) and everything beyond ASCII.
WORD_BYTES = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower()
)

# Words whose runs share one table.
TABLE_WORDS = 2**16


class RunTable:
    """The different stretches among many, each in a slot of its own.

    ``slots`` has the slot of every stretch. ``buckets`` and ``counts`` have the bucket of each slot and how
    many stretches it stands for.
    """

    def __init__(self, buffer: Buffer, starts: np.ndarray, ends: np.ndarray):
        capacity = 1 << (2 * len(starts)).bit_length()
        keys, sizes = buffer.hashes(starts, ends), ends - starts
        holder = np.full(capacity, -1)
        self.slots = np.empty(len(starts), np.int64)
        waiting, at = np.arange(len(starts)), (keys & np.uint64(capacity - 1)).astype(np.int64)
        while len(waiting):
            free = holder[at] < 0
            holder[at[free]] = waiting[free]  # of several, the last one written holds the slot
            held = holder[at]
            same = (keys[held] == keys[waiting]) & (sizes[held] == sizes[waiting])
            doubtful = np.flatnonzero(same & (held != waiting))
            same[doubtful] = buffer.equal(
                starts[held[doubtful]], starts[waiting[doubtful]], sizes[waiting[doubtful]]
            )
            self.slots[waiting[same]] = at[same]
            waiting, at = waiting[~same], (at[~same] + 1) & (capacity - 1)
        used = np.flatnonzero(holder >= 0)
        first = holder[used]
        self.buckets = np.zeros(capacity, np.int64)
        self.buckets[used] = buffer.checksums(starts[first], ends[first]) % BUCKETS
        self.counts = np.bincount(self.slots, minlength=capacity)


def run_tables(words: Words) -> Iterator[tuple[RunTable, np.ndarray]]:
    """Tables of all runs in ``words``, each with the number of the text that every run lies in."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    for at in range(0, len(text), TABLE_WORDS):
        starts, ends, texts = [], [], []
        for size in range(1, LONGEST_RUN + 1):
            first = np.arange(at, min(at + TABLE_WORDS, len(text) - size + 1))
            first = first[text[first] == text[first + size - 1]]
            starts.append(words.starts[first])
            ends.append(words.ends[first + size - 1])
            texts.append(text[first])
        yield RunTable(words.buffer, np.concatenate(starts), np.concatenate(ends)), np.concatenate(texts)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words in in_batches(batch["text"], WORD_BYTES):
                for table, _ in run_tables(words):
                    np.add.at(totals, table.buckets, table.counts)
        filled = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": filled, "n": totals[filled]})

    counted = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # at most BUCKETS rows
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, both sides smoothed by one run a bucket."""
    all_corpus, all_target = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((float(t) + 1) * all_corpus / ((float(s) + 1) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ])


def gumbel_noise(doc_id: object) -> int:
    """Noise of a document in thousandths, the same in every run."""
    digest = hashlib.sha256(f"{SEED}:{'' if pd.isna(doc_id) else int(doc_id)}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def weigh_texts(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs), ``weight`` and ``score`` of every row."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_words, n_features, weights = [], [], []
            for words in in_batches(batch["text"], WORD_BYTES):
                size = len(words.counts)
                found, weight = np.zeros(size, np.int64), np.zeros(size, np.int64)
                for table, texts in run_tables(words):
                    found += np.bincount(texts, minlength=size)
                    gained = gains[table.buckets][table.slots]
                    weight += np.bincount(texts, gained, size).astype(np.int64)  # whole numbers, exact
                n_words.append(words.counts)
                n_features.append(found)
                weights.append(weight)
            result = pd.DataFrame({
                "doc_id": batch["doc_id"],
                **{
                    name: np.concatenate([np.empty(0, np.int64), *parts])
                    for name, parts in (("n_words", n_words), ("n_features", n_features), ("weight", weights))
                },
            })
            result["score"] = result["weight"] + np.array([gumbel_noise(i) for i in batch["doc_id"]], np.int64)
            yield result

    columns = "doc_id long, n_words long, n_features long, weight long, score long"
    return docs.select("doc_id", "text").mapInPandas(weigh, columns)


def with_rank(spark: SparkSession, rows: DataFrame, most: int, order: list) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3 and so on up to ``most`` in ``order``, null for the rest."""
    numbered, _ = number_rows(spark, rows, order)
    rank = F.col(NUMBER) + 1
    return numbered.withColumn("rank", F.when(rank <= most, rank)).drop(NUMBER)


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    ``target`` holds a column ``text``. Of the documents with at least LEAST_WORDS words, the
    DRAWN_PERCENT percent (rounded down) with the highest scores are drawn and ranked; equal scores go to
    the smaller ``doc_id``, a missing one first. Others have no rank. A null text is empty: no runs, weight 0.
    Repeated rows are documents of their own, other columns are ignored, an empty table gives no
    rows. With an empty target, every bucket is as likely there as any other.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = materialize(spark, weigh_texts(docs, gains), "weights")
    enough = F.col("n_words") >= LEAST_WORDS
    most = DRAWN_PERCENT * weighed.where(enough).count() // 100
    ranked = with_rank(spark, weighed.where(enough), most, [F.desc("score"), F.col("doc_id")])
    rest = weighed.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def resample_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw from all ``documents`` those that resemble the ``benchmark`` texts."""
    return resample(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
