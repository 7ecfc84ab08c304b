"""Who edits: active editors and their working sessions, and who stands behind hot pages.

A re-ingested edit of the archive repeats ``server_name`` and ``rc_id`` and counts once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editflow.functions.time import instant_literal, parse_span
from editflow.operators import rollups, views


def active_editors(edits: DataFrame, as_of: datetime, span: str = "24 hours") -> DataFrame:
    """Edits and different editors since ``as_of - span``, per site and over all sites.

    Columns: ``server_name`` (NULL in the row for all sites, which is always there), ``edits,
    editors, bot_editors, human_editors``. An editor seen both as bot and as human is in both
    classes, one with unknown flags only in neither. Edits are first counted per site and
    user, so a busy bot costs one partial row per task.
    """
    recent = edits.where(F.col("event_time") >= instant_literal(as_of - parse_span(span)))
    per_user = recent.dropDuplicates(["server_name", "rc_id"]).groupBy("server_name", "user").agg(
        F.count(F.lit(1)).alias("edits"),
        F.bool_or("bot").alias("as_bot"),
        F.bool_or(~F.col("bot")).alias("as_human"),
    )
    everywhere = per_user.groupBy("user").agg(
        F.sum("edits").alias("edits"), F.bool_or("as_bot").alias("as_bot"), F.bool_or("as_human").alias("as_human")
    )
    known = F.col("user").isNotNull()
    counts = [
        F.coalesce(F.sum("edits"), F.lit(0)).alias("edits"),
        F.count("user").alias("editors"),
        F.count_if(known & F.col("as_bot")).alias("bot_editors"),
        F.count_if(known & F.col("as_human")).alias("human_editors"),
    ]
    total = everywhere.agg(*counts).select(F.lit(None).cast("string").alias("server_name"), "*")
    return per_user.groupBy("server_name").agg(*counts).unionAll(total)


def editor_sessions(edits: DataFrame) -> DataFrame:
    """Working sessions: runs of one user's edits on one site, each at most an hour after the last.

    ``edits`` also needs ``length``. Columns: ``server_name, user, session_start, session_end,
    edits, pages`` (different titles) and ``net_bytes`` (0 if no edit has both lengths). Edits
    without a user are left out.

    Edits within one clock hour always share a session, so sessions are found over one row per
    user and hour; the ordering is bounded by time, however much a bot edits.
    """
    user_hour = ["server_name", "user", "hour"]
    per_page = (
        edits.where(F.col("user").isNotNull() & F.col("event_time").isNotNull())
        .dropDuplicates(["server_name", "rc_id"])
        .groupBy("server_name", "user", F.date_trunc("hour", "event_time").alias("hour"), "title")
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count(F.lit(1)).alias("edits"),
            F.sum(F.col("length.new") - F.col("length.old")).alias("bytes"),
        )
    )
    hours = per_page.groupBy(*user_hour).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("server_name", "user").orderBy("hour")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    starts = hours.withColumn("start", F.when(F.coalesce(pause > 3600, F.lit(True)), F.col("first")))
    sessions = starts.select(*user_hour, F.last("start", ignorenulls=True).over(in_order).alias("session_start"))
    return (
        per_page.join(sessions, user_hour)
        .groupBy("server_name", "user", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("edits").alias("edits"),
            F.count_distinct("title").alias("pages"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("net_bytes"),
        )
    )


def hot_page_editors(edits: DataFrame, as_of: datetime) -> DataFrame:
    """Different editors of every page that was hot in the hour before ``as_of``.

    ``edits`` are those of that hour, with ``message``, a digest that repeated sends share.
    Columns: ``server_name, page_title, edits, editors, top_editor_edits``. A repeated send can
    make a page hot, as it does in the hot-page rollup, but counts as one edit here. Edits
    without a user count in ``edits`` only.
    """
    page = ["server_name", "title"]
    hot = views.lookback(rollups.page_rollup(edits), as_of).select("server_name", "page_title").distinct()
    per_user = edits.select(*page, "user", "message").distinct().groupBy(*page, "user").agg(F.count(F.lit(1)).alias("n"))
    counts = per_user.groupBy(*page).agg(
        F.sum("n").alias("edits"),
        F.count("user").alias("editors"),
        F.coalesce(F.max(F.when(F.col("user").isNotNull(), F.col("n"))), F.lit(0)).alias("top_editor_edits"),
    )
    same_page = hot["server_name"].eqNullSafe(counts["server_name"]) & hot["page_title"].eqNullSafe(counts["title"])
    return hot.join(counts, same_page).select(hot["server_name"], "page_title", "edits", "editors", "top_editor_edits")
