"""Storage jobs: lay stored rollups out by hour, read lookbacks, expire old hours."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow import schemas
from editflow.functions.time import parse_span
from editflow.plans.common import prepare, resolve_as_of
from editflow.session import new_workspace
from editflow.sources import tables
from editflow.sources.commits import latest_snapshot
from editflow.sources.rollup_store import DOMAIN_CLUSTER, PAGE_CLUSTER, HourTable, ended_hours, hour_of, read_hour_table

DEFAULT_KEEP = "3 days"
DEFAULT_SPAN = "60 minutes"


def store_site_minutes(spark: SparkSession, tables_dir: str, path: str | None = None) -> HourTable:
    """Write the stored site rollup as an hour-partitioned table clustered by site."""
    prepare(spark)
    table = HourTable(path or new_workspace(spark, "site-minutes"), schemas.DOMAIN_ROLLUP, DOMAIN_CLUSTER)
    return table.write(spark, tables.domain_minutes(spark, tables_dir))


def store_page_minutes(spark: SparkSession, tables_dir: str, path: str | None = None) -> HourTable:
    """Write the stored hot-page rollup as an hour-partitioned table clustered by site and page."""
    prepare(spark)
    table = HourTable(path or new_workspace(spark, "page-minutes"), schemas.PAGE_ROLLUP, PAGE_CLUSTER)
    return table.write(spark, tables.page_minutes(spark, tables_dir))


def site_minutes_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour-partitioned site table read back, with ``window_hour``."""
    return store_site_minutes(spark, tables_dir).read(spark)


def page_minutes_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour-partitioned page table read back, with ``window_hour``."""
    return store_page_minutes(spark, tables_dir).read(spark)


def _since(spark: SparkSession, as_of: str | datetime | None, span: str | timedelta) -> datetime:
    return resolve_as_of(spark, as_of) - parse_span(span)


def site_minutes_lookback(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | datetime | None = None,
    span: str = DEFAULT_SPAN,
    path: str | None = None,
) -> DataFrame:
    """The last ``span`` of the stored site table, scanning only hours that can match.

    ``path`` names a table already laid out by hour; without it one is written first.
    """
    path = path or store_site_minutes(spark, tables_dir).path
    return read_hour_table(spark, path, schemas.DOMAIN_ROLLUP, _since(spark, as_of, span), keep_hour=False)


def page_minutes_lookback(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | datetime | None = None,
    span: str = DEFAULT_SPAN,
    path: str | None = None,
) -> DataFrame:
    """The last ``span`` of the stored page table, scanning only hours that can match.

    ``path`` names a table already laid out by hour; without it one is written first.
    """
    path = path or store_page_minutes(spark, tables_dir).path
    return read_hour_table(spark, path, schemas.PAGE_ROLLUP, _since(spark, as_of, span), keep_hour=False)


def expire_site_minutes(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, keep: str = DEFAULT_KEEP
) -> DataFrame:
    """Store the site rollup by hour, expire hours older than ``keep``, read what remains."""
    table = store_site_minutes(spark, tables_dir)
    table.expire(spark, resolve_as_of(spark, as_of), keep)
    return table.read(spark)


def expire_page_minutes(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, keep: str = DEFAULT_KEEP
) -> DataFrame:
    """Store the page rollup by hour, expire hours older than ``keep``, read what remains."""
    table = store_page_minutes(spark, tables_dir)
    table.expire(spark, resolve_as_of(spark, as_of), keep)
    return table.read(spark)


def condense_expiring_hours(
    spark: SparkSession, minutes: HourTable, hours: HourTable, as_of: datetime, keep: str = DEFAULT_KEEP
) -> None:
    """Store hourly totals per site of the hours about to expire, then expire their minutes.

    The hourly table remembers which folders of minutes it has counted, so a run that stopped between the two
    steps can be repeated, and minutes that reach an hour after it was condensed are added to it.
    """
    folders = latest_snapshot(spark, minutes.path).folders
    expiring = ended_hours(map(hour_of, folders), as_of - parse_span(keep))
    sources = {folder for folder in folders if hour_of(folder) in expiring}
    minute = F.call_function("shiftleft", F.lit(1).cast("long"), F.minute("window_start"))

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.date_trunc("hour", "window_start").alias("hour_start"), "server_name").agg(
            *[F.sum(name).alias(name) for name in ("total_edits", "bot_edits", "human_edits")],
            F.bit_or(minute).alias("minutes"),
        )

    hours.write_from(spark, minutes, sources, totals)
    minutes.expire(spark, as_of, keep)


def read_site_hours(spark: SparkSession, hours: HourTable) -> DataFrame:
    """Hourly totals per site with the number of active minutes, one row for each hour and site."""
    return hours.read(spark, keep_hour=False).groupBy("hour_start", "server_name").agg(
        *[F.sum(name).alias(name) for name in ("total_edits", "bot_edits", "human_edits")],
        F.bit_count(F.bit_or("minutes")).cast("long").alias("active_minutes"),
    )


def condense_site_history(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, keep: str = DEFAULT_KEEP
) -> DataFrame:
    """Hourly totals per site of the minute history older than ``keep``, which they replace."""
    minutes = store_site_minutes(spark, tables_dir)
    hours = HourTable(new_workspace(spark, "site-hours"), schemas.SITE_HOURS, DOMAIN_CLUSTER)
    condense_expiring_hours(spark, minutes, hours, resolve_as_of(spark, as_of), keep)
    return read_site_hours(spark, hours)


# Reference SQL (DuckDB, session time zone UTC) for the jobs above at the default instant;
# timestamps come out as UTC wall-clock TIMESTAMP values.
_HOUR_KEY = "strftime(timezone('UTC', window_start), '%Y-%m-%d-%H')"
_KEPT_HOUR = (
    "date_trunc('hour', timezone('UTC', window_start)) + INTERVAL 1 HOUR"
    " > TIMESTAMP '2026-03-05 06:00:00' - INTERVAL 3 DAY"
)
_LAST_HOUR = "window_start >= TIMESTAMPTZ '2026-03-05 06:00:00+00' - INTERVAL 60 MINUTE"

_WINDOW = "timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end"
_SITE_ROW = f"{_WINDOW}, server_name, total_edits, bot_edits, human_edits"
_PAGE_ROW = f"{_WINDOW}, server_name, page_title, edit_count"

DOMAIN_ROLLUP_LAYOUT_SQL = f"SELECT {_SITE_ROW}, {_HOUR_KEY} AS window_hour FROM domain_minutes"
PAGE_ROLLUP_LAYOUT_SQL = f"SELECT {_PAGE_ROW}, {_HOUR_KEY} AS window_hour FROM page_minutes"
STORED_ROLLUP_LOOKBACK_SQL = f"SELECT {_SITE_ROW} FROM domain_minutes WHERE {_LAST_HOUR}"
STORED_PAGE_LOOKBACK_SQL = f"SELECT {_PAGE_ROW} FROM page_minutes WHERE {_LAST_HOUR}"
ROLLUP_RETENTION_SQL = (
    f"SELECT {_SITE_ROW}, {_HOUR_KEY} AS window_hour FROM domain_minutes WHERE {_KEPT_HOUR}"
)
PAGE_ROLLUP_RETENTION_SQL = (
    f"SELECT {_PAGE_ROW}, {_HOUR_KEY} AS window_hour FROM page_minutes WHERE {_KEPT_HOUR}"
)
HOURLY_SITE_HISTORY_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', window_start)) AS hour_start, server_name,
       CAST(SUM(total_edits) AS BIGINT) AS total_edits, CAST(SUM(bot_edits) AS BIGINT) AS bot_edits,
       CAST(SUM(human_edits) AS BIGINT) AS human_edits, COUNT(DISTINCT window_start) AS active_minutes
FROM domain_minutes WHERE NOT ({_KEPT_HOUR}) GROUP BY ALL
"""
