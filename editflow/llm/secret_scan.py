"""Find secrets in texts: fixed patterns, and random strings that no pattern names.

Two first-order Markov models of characters are trained on labelled tokens, one on random
strings and one on ordinary words and identifiers. A long token counts as a secret when its
characters are much likelier to follow each other in a random string: the mean
log-likelihood ratio per character pair reaches a fixed threshold.

Everything is built-in column expressions: one pass over the texts, nothing shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.llm.columns import let, number_table
from editflow.sources.tables import read_table

ASSIGNED = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Kind, pattern, group whose length counts, least length; kinds are in the order they are listed.
PATTERNS = (
    ("assign", ASSIGNED, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),  # runs of 16 on; shorter runs never count
)
LEAST_TOKEN = 20
TOKEN = f"[A-Za-z0-9+/_=-]{{{LEAST_TOKEN},}}"
ORDINARY_TOKEN = "[A-Za-z0-9+/_=-]{6,}"

# Mean log-likelihood ratio per character pair from which a token counts as random.
LEAST_RATIO = 1.0

# The models learn ordinary tokens from about so many documents and as many random strings.
TRAINING_DOCUMENTS = 4000

SPANS = "array<struct<start:int,kind:int,end:int>>"
REPLACEMENT = "[SECRET]"


def matches(text: Column, pattern: str) -> Column:
    """Matches from left to right as (start, end, value); code points, end exclusive."""
    rest = lambda found: F.aggregate(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out")),
        lambda a, x: let(
            a["at"] + F.char_length(x["gap"]),
            lambda start: F.struct(
                (start + F.char_length(x["value"])).alias("at"),
                F.array_append(
                    a["out"],
                    F.struct(start.alias("start"), (start + F.char_length(x["value"])).alias("end"), x["value"].alias("value")),
                ).alias("out"),
            ),
        ),
        lambda a: a["out"],
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, F.filter(rest(found), lambda x: x["value"].isNotNull())).otherwise(none),
    )


def pattern_spans(text: Column) -> Column:
    """What the fixed patterns find, ordered by start, then kind."""
    found = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        long_enough = F.filter(
            matches(text, pattern),
            lambda x: F.char_length(
                F.regexp_extract(x["value"], pattern, group)
            )
            >= least,
        )
        found.append(F.transform(
            long_enough,
            lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")),
        ))
    return F.sort_array(F.concat(*found).cast(SPANS))


def parts_outside(token: Column, known: Column) -> Column:
    """The parts of a match that no span of ``known`` (ordered by start) covers, if long enough for a token."""

    def with_part(parts: Column, start: Column, end: Column) -> Column:
        value = F.substring(token["value"], start - token["start"] + 1, end - start)
        part = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
        return F.when(end - start >= LEAST_TOKEN, F.array_append(parts, part)).otherwise(parts)

    return F.aggregate(
        F.filter(known, lambda k: (k["start"] < token["end"]) & (token["start"] < k["end"])),
        F.struct(token["start"].alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out")),
        lambda a, k: F.struct(
            F.greatest(a["at"], k["end"]).alias("at"), with_part(a["out"], a["at"], k["start"]).alias("out")
        ),
        lambda a: with_part(a["out"], a["at"], token["end"]),
    )


def character_pairs(token: Column) -> Column:
    """Each pair of neighbouring ASCII characters as one number."""
    codes = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.ascii(c))
    return let(
        codes,
        lambda c: F.transform(F.slice(c, 1, F.size(c) - 1), lambda code, i: code * 128 + F.get(c, i + 1)),
    )


def labelled_tokens(docs: DataFrame, count: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Training samples (``token``, ``is_random``) from about ``count`` documents.

    Ordinary tokens are those of the documents that are shorter than what is scanned, so no
    token trains the model that judges it, and that no fixed pattern matches.
    Random strings are digests of numbers in the alphabets that keys use: hex digits, base 64,
    and its capitals and digits alone.
    """
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count()))) < count)
    ordinary = some.select(
        F.explode(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(ORDINARY_TOKEN), F.lit(0))).alias("token"),
        F.lit(False).alias("is_random"),
    ).where((F.char_length("token") < 20) & ~F.col("token").rlike("[0-9a-f]{16,}|AKIA[A-Z0-9]{14,}|="))
    digest = F.sha2(F.col("id").cast("string"), 256)
    key = F.translate(F.base64(F.unhex(digest)), "=", "")
    random = docs.sparkSession.range(count).select(
        F.explode(F.array(digest, key, F.upper(F.regexp_replace(key, "[a-z+/]", "")), key)).alias("token"),
        F.lit(True).alias("is_random"),
    )
    return ordinary.unionAll(random)


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random strings against ordinary tokens.

    Both models are conditional on the first character; where that was rarely seen, they lean
    on how frequent the second one is overall, and that is smoothed over 64 characters.
    """
    counts = (
        samples.select("is_random", F.explode(character_pairs(F.col("token"))).alias("pair"))
        .groupBy("pair").agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
        .collect()  # at most 128 * 128 rows
    )

    def chances(seen: dict[int, int]) -> list[float]:
        firsts, seconds = [0] * 128, [0] * 128
        for pair, n in seen.items():
            firsts[pair // 128] += n
            seconds[pair % 128] += n
        overall = [(n + 0.5) / (sum(seconds) + 32) for n in seconds]
        return [
            (seen.get(pair, 0) + 4 * overall[pair % 128]) / (firsts[pair // 128] + 4) for pair in range(128 * 128)
        ]

    random = chances({row.pair: row.random for row in counts})
    ordinary = chances({row.pair: row.ordinary for row in counts})
    return [math.log(one / other) for one, other in zip(random, ordinary)]


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``found_secrets``: spans (start, kind, end) ordered by start, then kind.

    Kinds 0 to 2 are the fixed patterns in order, 3 a random token; of a token that overlaps a
    pattern's match, the parts outside the match are judged on their own. A null or empty text has no spans. ``ratios`` comes
    from :func:`train_models`.
    """
    text = F.coalesce("text", F.lit(""))
    table = number_table(ratios)

    def random_tokens(known: Column) -> Column:
        def is_random(token: Column) -> Column:
            return let(
                character_pairs(token),
                lambda pairs: F.aggregate(pairs, F.lit(0.0), lambda a, p: a + F.get(table, p)) / F.size(pairs),
            ) >= LEAST_RATIO

        fresh = F.filter(
            F.flatten(F.transform(matches(text, TOKEN), lambda x: parts_outside(x, known))),
            lambda x: is_random(x["value"]),
        )
        kind = F.lit(len(PATTERNS)).alias("kind")
        return F.transform(fresh, lambda x: F.struct(x["start"].alias("start"), kind, x["end"].alias("end")))

    spans = let(
        pattern_spans(text),
        lambda known: F.struct(
            known.alias("by_pattern"), F.sort_array(F.concat(known, random_tokens(known)).cast(SPANS)).alias("all")
        ),
    )
    return docs.select("*", F.explode(F.array(spans)).alias("found_secrets"))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(name) for name, *_ in PATTERNS], F.lit("random"))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secrets of every row: counts and digest of the patterns' spans, and all spans.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows are
    scanned each. Spans are written ``kind:start:end`` and joined by commas.
    """
    found = find_secrets(docs.select("doc_id", "text"), train_models(labelled_tokens(docs)))
    base = F.col("found_secrets.by_pattern")
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{name}") for kind, (name, *_) in enumerate(PATTERNS)],
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("found_secrets.all")).alias("spans"),
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by ``[SECRET]``; no row and no other text changes.

    ``n_chars``, where there is one, is counted anew for changed texts. Overlapping secrets
    become one replacement.
    """
    columns = docs.columns
    found = find_secrets(docs, train_models(labelled_tokens(docs)))
    spans, text = F.col("found_secrets.all"), F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate(
        spans, start,
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= a["at"],
                F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(REPLACEMENT)),
            ).otherwise(a["out"]).alias("out"),
        ),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.char_length(text))),
    )
    changed = found.withColumn("text", F.when(F.size(spans) > 0, cut).otherwise(text))
    if "n_chars" in columns:
        count = F.when(F.size(spans) > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", count.cast(docs.schema["n_chars"].dataType))
    return changed.select(*columns)


def scan_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    return scan_documents(read_table(spark, tables_dir, "documents"))
