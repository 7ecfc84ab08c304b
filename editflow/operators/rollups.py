"""Per-minute rollups of edits: per site, and per page with a hot-page threshold.

Windows are tumbling, aligned to the epoch and half-open ``[start, end)``. The same
functions serve batch backfills and watermarked streams: pass ``watermark`` to bound
state in a stream. Aggregation is partial before the shuffle and final after it, so a
hot site costs one partial row per task and window, not one row per edit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WINDOW = "1 minute"
DEFAULT_MIN_EDITS = 2

# The change fields that each rollup reads.
SITE_FIELDS = ("server_name", "bot", "timestamp")
PAGE_FIELDS = ("server_name", "title", "timestamp")


def _windowed(edits: DataFrame, window: str, watermark: str | None) -> DataFrame:
    if watermark is not None:
        edits = edits.withWatermark("event_time", watermark)
    return edits


def domain_rollup(
    edits: DataFrame, window: str = DEFAULT_WINDOW, watermark: str | None = None
) -> DataFrame:
    """Edits per (window, site), split by the bot flag.

    Rows with NULL ``event_time`` are dropped by windowing; a NULL site is its own group.
    ``total_edits`` counts every row, ``bot_edits`` rows with bot true, ``human_edits`` rows
    with bot false, so an unknown flag counts only in the total.
    """
    grouped = _windowed(edits, window, watermark).groupBy(
        F.window("event_time", window).alias("window"), "server_name"
    )
    counts = grouped.agg(
        F.count(F.lit(1)).alias("total_edits"),
        F.count_if(F.col("bot")).alias("bot_edits"),
        F.count_if(~F.col("bot")).alias("human_edits"),
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "server_name",
        "total_edits",
        "bot_edits",
        "human_edits",
    )


def page_minute_counts(
    edits: DataFrame, window: str = DEFAULT_WINDOW, watermark: str | None = None
) -> DataFrame:
    """Edits per (window, site, exact title), before any threshold."""
    grouped = _windowed(edits, window, watermark).groupBy(
        F.window("event_time", window).alias("window"), "server_name", "title"
    )
    counts = grouped.agg(F.count(F.lit(1)).alias("edit_count"))
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "server_name",
        F.col("title").alias("page_title"),
        "edit_count",
    )


def page_rollup(
    edits: DataFrame,
    window: str = DEFAULT_WINDOW,
    watermark: str | None = None,
    min_edits: int = DEFAULT_MIN_EDITS,
) -> DataFrame:
    """Hot pages: (window, site, title) groups with at least ``min_edits`` edits.

    The threshold applies per window, so a page edited once in each of many minutes never
    appears, and hourly sums over this table undercount a page's edits.
    """
    counts = page_minute_counts(edits, window, watermark)
    return counts.where(F.col("edit_count") >= min_edits)
