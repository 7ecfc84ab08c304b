"""How a corpus' filters interact: what each removes, in every order, and its fair share of the removals.

A document's failures are one of 32 combinations of the five filters. One count per combination is
enough to tabulate what every coalition of filters removes together. Two coalitions that differ
in one filter give that filter's step count in every order that runs the others first.

A filter's fair share is its Shapley value. It comes from constrained least squares: of all ways to
explain the 32 removals by one number per filter, with the numbers adding up to what all remove
together, the Shapley values fit best under the Shapley kernel's weights. The normal equations are solved
once in rational numbers, for removals in general, so shares are exact.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.llm.columns import let
from editflow.llm.quality import words_of
from editflow.session import materialize
from editflow.sources.tables import read_table

FILTERS = "ABCDE"
COALITIONS = range(2 ** len(FILTERS))
ORDERS = factorial(len(FILTERS))
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def solve(matrix: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve linear equations by elimination; each row holds its coefficients, then its right-hand sides."""
    size = len(matrix)
    for i in range(size):
        pivot = next(row for row in range(i, size) if matrix[row][i])
        matrix[i], matrix[pivot] = matrix[pivot], matrix[i]
        matrix[i] = [value / matrix[i][i] for value in matrix[i]]
        for row in range(size):
            if row != i:
                factor = matrix[row][i]
                matrix[row] = [value - factor * own for value, own in zip(matrix[row], matrix[i])]
    return [row[size:] for row in matrix]


def shapley_weights() -> list[list[int]]:
    """For each filter, by what to multiply the removals of every coalition to get ORDERS times its share.

    Minimises the kernel-weighted squares over all coalitions but the empty and the full one, under
    the condition that the shares add up to the full coalition's removals (a Lagrange multiplier).
    """
    n, full = len(FILTERS), COALITIONS[-1]
    members = [[coalition >> i & 1 for i in range(n)] for coalition in COALITIONS]
    kernel = {
        coalition: Fraction(n - 1, comb(n, size) * size * (n - size))
        for coalition in COALITIONS if 0 < (size := coalition.bit_count()) < n
    }
    equations = []
    for i in range(n):
        left = [sum(w * members[s][i] * members[s][j] for s, w in kernel.items()) for j in range(n)]
        right = [kernel.get(s, Fraction(0)) * members[s][i] for s in COALITIONS]
        equations.append([*left, Fraction(1), *right])
    equations.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(int(s == full)) for s in COALITIONS])
    return [[int(ORDERS * value) for value in row] for row in solve(equations)[:n]]


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself (all but the one for copies)."""

    def judged(words: Column) -> Column:
        n_words, length = F.size(words), F.char_length(text)
        capitals = length - F.char_length(F.translate(text, CAPITALS, ""))
        failures = {
            "A": n_words < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * n_words,
            "C": 100 * capitals > 5 * length,
            "D": text.rlike("[#$%&*|]"),
        }
        return sum((F.when(failed, bit(letter)).otherwise(0) for letter, failed in failures.items()), F.lit(0))

    return let(words_of(text), judged)


def document_failures(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` (bits of the filters failed) of every row."""
    text = F.coalesce("text", F.lit(""))
    judged = materialize(
        spark,
        docs.select(
            "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
            text_failures(text).alias("failed"),
        ),
        "text-failures",
    )
    # A copy is any row whose id isn't the smallest of its text. Joining by text and id keeps copies apart.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copied, bit("E")).otherwise(0)).alias("failed")
    )


def coalition_removals(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part``: rows ``n``, ``fails`` by filter, and what each coalition removes (arrays ``removed``, ``good``, ``toxic``)."""
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    counts = failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("good", "toxic")]
    )

    def removed(name: str) -> Column:
        return F.array(*[
            F.sum(F.when(F.col("failed").bitwiseAND(coalition) != 0, F.col(name)).otherwise(0)) for coalition in COALITIONS
        ])

    return counts.groupBy("part").agg(
        F.sum("n").alias("n"), removed("n").alias("removed"), removed("good").alias("good"), removed("toxic").alias("toxic")
    )


def every_step() -> Column:
    """All steps of all orders, each with the bits of its filter and of those before it."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        for i, letter in enumerate(order):
            steps.append(f"{order} {i + 1} {sum(map(bit, order[:i]))} {bit(letter)}")
    return F.split(F.lit(",".join(steps)), ",")


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` (source), ``filter_order`` and ``step``: what its filter does there.

    Failure conditions: A, under 50 words; B, under 65 % different words; C, over 5 % of the characters A-Z;
    D, any of ``#$%&*|``; E, the text of a row with a smaller ``doc_id``, whether that one was removed or not.

    ``kept`` rows are left after the step, ``removed`` go here, ``redundant`` ones fail the filter but went
    earlier, ``unique_fails`` fail this filter only, ``good_lost`` and ``toxic_lost`` are removed here and labelled
    so. ``shapley`` is what the filter removes summed over all orders.

    A null text is empty, a null source the empty part. Rows without ``doc_id`` are no copies; rows with the same
    ``doc_id`` and text aren't copies of each other. A document with several labels counts as
    good or toxic if one says so. Other columns are ignored, an empty table gives no rows.
    """
    parts = coalition_removals(document_failures(spark, docs), labels)
    field = lambda i: F.get(F.split("each_step", " "), F.lit(i))
    steps = parts.withColumn("each_step", F.explode(every_step())).select(
        "*", field(0).alias("filter_order"), field(1).cast("int").alias("step"),
        field(2).cast("int").alias("before"), field(3).cast("int").alias("own"),
    )
    at = lambda name, coalition: F.get(F.col(name), coalition)
    after, others = F.col("before") + F.col("own"), COALITIONS[-1] - F.col("own")
    gained = lambda name: at(name, after) - at(name, F.col("before"))
    share = F.coalesce(*[
        F.when(F.col("own") == bit(letter), sum(
            (F.get("removed", F.lit(coalition)) * weight for coalition, weight in enumerate(weights) if weight), F.lit(0)
        ))
        for letter, weights in zip(FILTERS, shapley_weights())
    ])
    counts = {
        "kept": F.col("n") - at("removed", after),
        "removed": gained("removed"),
        "redundant": at("removed", F.col("own")) - gained("removed"),
        "unique_fails": at("removed", F.lit(COALITIONS[-1])) - at("removed", others),
        "good_lost": gained("good"),
        "toxic_lost": gained("toxic"),
        "shapley": share,
    }
    return steps.select("part", "filter_order", "step", *[count.cast("long").alias(name) for name, count in counts.items()])


def audit_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filters' interaction over all ``documents``."""
    return audit_filters(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
