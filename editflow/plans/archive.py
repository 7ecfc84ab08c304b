"""Backfill jobs over the typed change archive (``recent_changes``).

A backfill rolls the archive up with the same code as the streams and stores the result
as an hour-partitioned table; the serving jobs then read that table with hour pruning.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from editflow import schemas
from editflow.functions.time import parse_span
from editflow.operators import editors, rollups, views
from editflow.operators.archive import archive_article_edits
from editflow.plans.common import prepare, resolve_as_of
from editflow.session import new_workspace
from editflow.sources import tables
from editflow.sources.rollup_store import DOMAIN_CLUSTER, PAGE_CLUSTER, HourTable


def select_archive_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article edits of the encyclopedia family from the archive, repeats kept."""
    prepare(spark)
    return archive_article_edits(tables.recent_changes(spark, tables_dir))


def backfill_site_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> HourTable:
    """Roll the archive up per site and minute and store it by hour."""
    prepare(spark)
    edits = archive_article_edits(tables.recent_changes(spark, tables_dir))
    table = HourTable(path or new_workspace(spark, "site-backfill"), schemas.DOMAIN_ROLLUP, DOMAIN_CLUSTER)
    return table.write(spark, rollups.domain_rollup(edits))


def backfill_page_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> HourTable:
    """Roll the archive up per page and minute (2+ edits) and store it by hour."""
    prepare(spark)
    edits = archive_article_edits(tables.recent_changes(spark, tables_dir))
    table = HourTable(path or new_workspace(spark, "page-backfill"), schemas.PAGE_ROLLUP, PAGE_CLUSTER)
    return table.write(spark, rollups.page_rollup(edits))


def backfill_site_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored site backfill read back, without its partition column."""
    return backfill_site_table(spark, tables_dir).read(spark, keep_hour=False)


def backfill_page_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hot-page backfill read back, without its partition column."""
    return backfill_page_table(spark, tables_dir).read(spark, keep_hour=False)


def archive_edit_trend(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None
) -> DataFrame:
    """Minute trend of the last 24 hours, served from the backfilled site table."""
    instant = resolve_as_of(spark, as_of)
    table = backfill_site_table(spark, tables_dir)
    since = instant - parse_span(views.DAY)
    return views.edit_trend(table.read(spark, since=since, keep_hour=False), instant)


def archive_top_pages_per_site(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, k: int = 10
) -> DataFrame:
    """Each site's k hottest pages of the last hour, served from the backfilled page table."""
    instant = resolve_as_of(spark, as_of)
    table = backfill_page_table(spark, tables_dir)
    since = instant - parse_span(views.HOUR)
    totals = views.page_totals(table.read(spark, since=since, keep_hour=False), instant)
    return views.rank_pages_in_domain(totals, k)


def count_active_editors(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None
) -> DataFrame:
    """Different people and bots that edited articles in the last 24 hours, per site and overall."""
    return editors.active_editors(select_archive_edits(spark, tables_dir), resolve_as_of(spark, as_of))


def find_editor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each editor's working sessions over the whole archive."""
    prepare(spark)
    changes = tables.recent_changes(spark, tables_dir)
    return editors.editor_sessions(archive_article_edits(changes, also=("length",)))


# Reference SQL (DuckDB) for the jobs above at the default reporting instant; timestamps
# come out as UTC wall-clock TIMESTAMP values.
ARCHIVE_ARTICLE_EDITS_SQL = """
SELECT rc_id, server_name, title, "user", bot, "timestamp",
       timezone('UTC', to_timestamp("timestamp")) AS event_time
FROM recent_changes
WHERE contains(server_name, 'openpedia.example') AND type = 'edit' AND namespace = 0
"""

_WINDOWED = f"""
SELECT *, timezone('UTC', to_timestamp("timestamp" // 60 * 60)) AS window_start
FROM ({ARCHIVE_ARTICLE_EDITS_SQL}) WHERE "timestamp" IS NOT NULL
"""

ARCHIVE_DOMAIN_ROLLUP_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, server_name,
       COUNT(*) AS total_edits, COUNT(CASE WHEN bot THEN 1 END) AS bot_edits,
       COUNT(CASE WHEN NOT bot THEN 1 END) AS human_edits
FROM ({_WINDOWED}) GROUP BY window_start, server_name
"""

ARCHIVE_PAGE_ROLLUP_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, server_name,
       title AS page_title, COUNT(*) AS edit_count
FROM ({_WINDOWED}) GROUP BY window_start, server_name, title HAVING COUNT(*) >= 2
"""

ARCHIVE_EDIT_TREND_SQL = f"""
SELECT window_start, CAST(SUM(bot_edits) AS BIGINT) AS total_bot_edits,
       CAST(SUM(human_edits) AS BIGINT) AS total_human_edits
FROM ({ARCHIVE_DOMAIN_ROLLUP_SQL})
WHERE window_start >= TIMESTAMP '2026-03-05 06:00:00' - INTERVAL 24 HOUR
GROUP BY window_start ORDER BY window_start
"""

ARCHIVE_TOP_PAGES_PER_DOMAIN_SQL = f"""
WITH totals AS (
  SELECT server_name, page_title, CAST(SUM(edit_count) AS BIGINT) AS total_edits_hour
  FROM ({ARCHIVE_PAGE_ROLLUP_SQL})
  WHERE window_start >= TIMESTAMP '2026-03-05 06:00:00' - INTERVAL 60 MINUTE
  GROUP BY server_name, page_title
)
SELECT server_name, page_title, total_edits_hour,
       CAST(ROW_NUMBER() OVER (PARTITION BY server_name
                               ORDER BY total_edits_hour DESC, page_title ASC NULLS FIRST) AS INTEGER) AS rank
FROM totals QUALIFY rank <= 10
"""

ACTIVE_EDITORS_SQL = f"""
WITH edits AS (
  SELECT DISTINCT ON (server_name, rc_id) * FROM ({ARCHIVE_ARTICLE_EDITS_SQL})
  WHERE event_time >= TIMESTAMP '2026-03-05 06:00:00' - INTERVAL 24 HOUR
)
SELECT server_name, COUNT(*) AS edits, COUNT(DISTINCT "user") AS editors,
       COUNT(DISTINCT CASE WHEN bot THEN "user" END) AS bot_editors,
       COUNT(DISTINCT CASE WHEN NOT bot THEN "user" END) AS human_editors
FROM edits GROUP BY GROUPING SETS ((server_name), ())
"""

EDITOR_SESSIONS_SQL = """
WITH edits AS (
  SELECT DISTINCT ON (server_name, rc_id) server_name, "user", title, "timestamp" AS s,
         "length"."new" - "length"."old" AS bytes, rc_id
  FROM recent_changes
  WHERE contains(server_name, 'openpedia.example') AND type = 'edit' AND namespace = 0
    AND "user" IS NOT NULL
), marked AS (
  SELECT *, COALESCE(s - LAG(s) OVER (PARTITION BY server_name, "user" ORDER BY s, rc_id) > 3600, TRUE) AS opens
  FROM edits
), numbered AS (
  SELECT *, SUM(CAST(opens AS INTEGER)) OVER (PARTITION BY server_name, "user" ORDER BY s, rc_id) AS session
  FROM marked
)
SELECT server_name, "user", timezone('UTC', to_timestamp(MIN(s))) AS session_start,
       timezone('UTC', to_timestamp(MAX(s))) AS session_end, COUNT(*) AS edits,
       COUNT(DISTINCT title) AS pages, CAST(COALESCE(SUM(bytes), 0) AS BIGINT) AS net_bytes
FROM numbered GROUP BY server_name, "user", session
"""
