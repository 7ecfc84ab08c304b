"""Backfill input from the typed change archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editflow.functions.time import epoch_seconds_to_time
from editflow.operators.ingest import DEFAULT_CHANGE_TYPE, DEFAULT_SITE_NEEDLE


def archive_article_edits(
    changes: DataFrame,
    site_needle: str = DEFAULT_SITE_NEEDLE,
    change_type: str = DEFAULT_CHANGE_TYPE,
    namespace: int = 0,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Article edits of one site family from the archive, repeated rows kept.

    The filter is on plain columns, so it reaches the Parquet scan as pushed filters.
    Columns: ``rc_id, server_name, title, user, bot, timestamp, event_time``, then those
    named in ``also``.
    """
    kept = changes.where(
        F.col("server_name").contains(site_needle)
        & (F.col("type") == change_type)
        & (F.col("namespace") == namespace)
    )
    return kept.select(
        "rc_id",
        "server_name",
        "title",
        "user",
        "bot",
        "timestamp",
        epoch_seconds_to_time(F.col("timestamp")).alias("event_time"),
        *also,
    )
