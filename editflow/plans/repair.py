"""Repair stored rollups after a stream has dropped late edits.

A stream counts an edit only while its minute is open. The topic still holds the others, so a
recount finds the minutes that came out short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editflow.functions.time import hour_key, instant_literal, parse_span
from editflow.session import materialize
from editflow.sources.commits import latest_snapshot
from editflow.sources.rollup_store import HourTable
from editflow.streaming.rollup_stream import DEFAULT_WATERMARK, KINDS, decode_edits, roll_up

RECOVERED = "recovered_edits"


def recount(spark: SparkSession, messages: DataFrame, kind: str, delay: str = DEFAULT_WATERMARK) -> DataFrame:
    """The rollup of all ``messages``, late ones included, up to the last minute that a stream has closed."""
    seen = Observation("recount")
    edits = decode_edits(messages, kind).observe(seen, F.max("event_time").alias("latest"))
    counted = materialize(spark, roll_up(edits, kind), "recount")
    latest = seen.get["latest"]
    if latest is None:
        return counted
    closed = latest.astimezone() - parse_span(delay)
    return counted.where(F.col("window_end") <= instant_literal(closed))


def repair_rollup(spark: SparkSession, messages: DataFrame, path: str, kind: str) -> DataFrame:
    """Correct the stored ``kind`` ("domain" or "page") rollup at ``path`` by a recount of ``messages``.

    Returns the table's rows with ``recovered_edits``: by how much the repair raised each. Only hours with a
    minute that came out short are written anew, each in one step. A stored count that is higher than the
    recount stays, as the topic may have lost old messages. A second repair changes nothing.
    """
    schema, cluster_by = KINDS[kind]
    table, before = HourTable(path, schema, cluster_by), latest_snapshot(spark, path)
    measures = [field.name for field in schema if isinstance(field.dataType, T.LongType)]  # the total first
    keys = [name for name in schema.fieldNames() if name not in measures]
    stored = table.read(spark, keep_hour=False).groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])
    known = stored.withColumn("stored", F.col(measures[0]))
    found = recount(spark, messages, kind).withColumn("stored", F.lit(0).cast("long"))
    best = F.max(F.struct(*measures)).alias("best")
    repaired = materialize(
        spark,
        known.unionByName(found).groupBy(*keys).agg(best, F.max("stored").alias("stored"))
        .select(*keys, "best.*", (F.col(f"best.{measures[0]}") - F.col("stored")).alias(RECOVERED)),
        "repaired",
    )
    hour = hour_key(F.col("window_start"))
    short = {row["hour"] for row in repaired.where(F.col(RECOVERED) > 0).select(hour.alias("hour")).distinct().collect()}
    if short:
        table.replace_hours(spark, repaired.where(hour.isin(*short)), short, before)
    recovered = repaired.select(*[F.col(key).alias(f"of_{key}") for key in keys], RECOVERED)
    same = [F.col(key).eqNullSafe(F.col(f"of_{key}")) for key in keys]
    return table.read(spark, keep_hour=False).join(recovered, same).select(*schema.fieldNames(), RECOVERED)
