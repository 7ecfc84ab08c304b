"""Quality rules: length, repetition and likeness to trusted documents.

Likeness is a log-likelihood ratio between two multinomials over hashed n-grams, one
counted in trusted documents and one in the whole corpus, divided by the number of n-grams. An
n-gram is the last two characters of a word and of the next: such pairs tell prose from
tables, shouting, symbol noise and word lists in any language, and are frequent enough to
count. Every document gets a score and meets the same fixed threshold.

Everything is built-in column expressions. The corpus is counted in one pass and scored in a
second; only the counts per hash bucket are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.llm.columns import let, number_table
from editflow.sources.tables import read_table

# White space between words: space and U+0009 to U+000D.
OTHER_SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
BUCKETS = 2**14
WINDOW = 8

# Mean log-likelihood ratio below which a document is unlike the trusted ones.
LEAST_RATIO = -0.25

# At most so many trusted documents are used; their ids are sent to every task.
MOST_TRUSTED = 100_000


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, OTHER_SPACES, " " * 5), " "), "")


def ending_pairs(words: Column) -> Column:
    """Hash bucket of every word's ending with that of the next word (none after the last)."""
    return let(
        F.transform(words, lambda word: F.substring(word, -2, 2)),
        lambda ends: F.transform(
            ends,
            lambda end, i: F.pmod(F.xxhash64(end, F.get(ends, i + 1)), F.lit(BUCKETS)).cast("int"),
        ),
    )


def repeated_words(words: Column) -> Column:
    """How many words lie in an 8-word window that the text holds at least twice.

    Windows are compared by a 64-bit hash.
    """
    windows = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda h: F.transform(
            F.slice(h, 1, F.size(h) - (WINDOW - 1)),
            lambda _, i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]),
        ),
    )

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        starts = let(
            ordered,
            lambda s: F.sort_array(F.transform(
                F.filter(s, lambda x, i: (x.h == F.get(s, i + 1).h).eqNullSafe(True)
                         | ((i > 0) & (x.h == F.get(s, F.greatest(i - 1, F.lit(0))).h))),
                lambda x: x["at"],
            )),
        )
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            starts, start,
            lambda a, at: F.struct(
                (at + WINDOW).alias("end"), (a.n + at + WINDOW - F.greatest(at, a.end)).alias("n")
            ),
            lambda a: a.n,
        )

    counted = let(
        windows,
        lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0),
    )
    return F.when(F.size(words) > WINDOW, counted).otherwise(0).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" " + OTHER_SPACES)) != "")
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good, at most MOST_TRUSTED of them."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRUSTED)


def likeness_table(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of every hash bucket, trusted documents against all.

    Corpus counts are scaled to the trusted ones and both are smoothed by one, so a bucket
    seen in neither says nothing.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    flagged = texts.join(F.broadcast(trusted.withColumn("trusted", F.lit(1))), "doc_id", "left")
    counts = (
        flagged.select("trusted", F.explode(let(words_of(F.col("text")), ending_pairs)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("n_trusted"))
        .collect()  # at most BUCKETS rows
    )
    scale = sum(row.n_trusted for row in counts) / max(1, sum(row.n for row in counts))
    table = [0.0] * BUCKETS
    if scale:
        for row in counts:
            table[row.bucket] = math.log((row.n_trusted + 1) / (row.n * scale + 1))
    return table


def with_verdict(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with ``text_quality``: counts, ``likeness``, ``base_failed`` and ``kept``.

    ``trusted`` holds the ``doc_id`` of good documents (a bounded number). ``base_failed``: under
    20 words, or over 30 % of them in repeated 8-word windows. ``kept``: not failed, and the
    likeness is LEAST_RATIO at least. A null text, or one without words, has no words and
    fails. Without trusted documents the likeness is 0 for all. Repeated rows are judged
    each, an empty table gives no rows.
    """
    table = number_table(likeness_table(docs, trusted))
    text = F.coalesce(F.col("text"), F.lit(""))

    def measured(words: Column) -> Column:
        likeness = let(
            ending_pairs(words),
            lambda grams: F.aggregate(grams, F.lit(0.0), lambda a, g: a + F.get(table, g))
            / F.greatest(F.size(grams), F.lit(1)),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.translate(text, " " + OTHER_SPACES, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            likeness.alias("likeness"),
        )

    def judged(found: Column) -> Column:
        failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
        kept = ~failed & (found["likeness"] >= LEAST_RATIO)
        columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "likeness")
        return F.struct(*[found[c].alias(c) for c in columns], failed.alias("base_failed"), kept.alias("kept"))

    # A generator keeps this step from being copied into whatever is built on it.
    return docs.select("*", F.explode(F.array(let(let(words_of(text), measured), judged))).alias("text_quality"))


def drop_poor_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject."""
    return with_verdict(docs, trusted).where("text_quality.kept").select(*docs.columns)


def judge_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict for every row of ``documents``, trusting those labelled good."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = with_verdict(docs, trusted_ids(read_table(spark, tables_dir, "labels")))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")
    return judged.select("doc_id", *[f"text_quality.{column}" for column in columns])
