"""Serving jobs over the stored minute rollups (``domain_minutes``, ``page_minutes``).

These answer the dashboard's questions for one reporting instant. Stored rows count as
stored: repeated rows (replayed batches, several writers) and NULL groups included.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.operators import views
from editflow.plans.common import prepare, resolve_as_of
from editflow.session import new_workspace
from editflow.sources import tables

DEFAULT_LEADERBOARD_SITE = "en.openpedia.example"

# The five dashboard results, in panel order.
VIEW_NAMES = ("editor_share", "top_sites", "minute_trend", "top_pages", "top_pages_per_site")


def _sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return tables.domain_minutes(spark, tables_dir)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return tables.page_minutes(spark, tables_dir)


def editor_totals(spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Total bot and human edits of the last hour, one row."""
    return views.editor_totals(_sites(spark, tables_dir), resolve_as_of(spark, as_of))


def editor_share(spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Bot versus human share of the last hour's classified edits."""
    return views.editor_share(editor_totals(spark, tables_dir, as_of))


def site_totals(spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Last-hour bot and human sums per site."""
    return views.domain_totals(_sites(spark, tables_dir), resolve_as_of(spark, as_of))


def top_sites(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, k: int = 5
) -> DataFrame:
    """The k busiest sites of the last hour by bot + human edits."""
    return views.top_domains(site_totals(spark, tables_dir, as_of), k)


def top_sites_by_editor(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, k: int = 5
) -> DataFrame:
    """The top sites in long form, one row per site and editor class."""
    return views.top_domains_by_editor(top_sites(spark, tables_dir, as_of, k))


def minute_trend(spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Bot and human edits per minute over the last 24 hours, in time order."""
    return views.edit_trend(_sites(spark, tables_dir), resolve_as_of(spark, as_of))


def minute_trend_by_editor(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None
) -> DataFrame:
    """The 24-hour minute trend in long form, one row per minute and editor class."""
    return views.edit_trend_by_editor(minute_trend(spark, tables_dir, as_of))


def hot_page_totals(spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Last-hour edit totals per hot page."""
    return views.page_totals(_pages(spark, tables_dir), resolve_as_of(spark, as_of))


def top_hot_pages(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, k: int = 3
) -> DataFrame:
    """The k hottest pages of the last hour over all sites, with display titles."""
    return views.top_pages(hot_page_totals(spark, tables_dir, as_of), k)


def top_pages_per_site(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, k: int = 10
) -> DataFrame:
    """Each site's k hottest pages of the last hour."""
    return views.rank_pages_in_domain(hot_page_totals(spark, tables_dir, as_of), k)


def sites_with_hot_pages(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None
) -> DataFrame:
    """Sites with at least one hot page in the last hour, for the site selector."""
    return views.trending_domains(hot_page_totals(spark, tables_dir, as_of))


def site_leaderboard(
    spark: SparkSession,
    tables_dir: str,
    as_of: str | datetime | None = None,
    site: str = DEFAULT_LEADERBOARD_SITE,
    k: int = 10,
) -> DataFrame:
    """One site's leaderboard of hot pages for the last hour, largest first."""
    return views.domain_leaderboard(_pages(spark, tables_dir), resolve_as_of(spark, as_of), site, k)


def editor_share_per_site(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None
) -> DataFrame:
    """Bot versus human share of the last hour's classified edits, per site."""
    return views.site_editor_share(site_totals(spark, tables_dir, as_of))


def activity_gaps_per_site(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None
) -> DataFrame:
    """Per site over the last 24 hours: active minutes and the longest silent stretch."""
    return views.site_activity_gaps(_sites(spark, tables_dir), resolve_as_of(spark, as_of))


def traffic_change_per_site(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None
) -> DataFrame:
    """Each site's last hour against the same hour of the three days before: surges and outages."""
    return views.site_traffic_change(_sites(spark, tables_dir), resolve_as_of(spark, as_of))


def page_bursts(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, factor: float = 3.0
) -> DataFrame:
    """Hot-page minutes of the last hour with at least ``factor`` times the page's usual edits."""
    return views.page_edit_bursts(_pages(spark, tables_dir), resolve_as_of(spark, as_of), factor)


def bot_share_trend_per_site(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None
) -> DataFrame:
    """Per site and hour of the last 24 hours, bot and human edits and the bot share."""
    return views.site_bot_share_trend(_sites(spark, tables_dir), resolve_as_of(spark, as_of))


def hot_page_spans(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None
) -> DataFrame:
    """Per page over the last 24 hours: first and last hot minute and how many minutes it was hot."""
    return views.hot_page_first_seen(_pages(spark, tables_dir), resolve_as_of(spark, as_of))


def serving_results(site_rollup: DataFrame, page_rollup: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """The five dashboard results for one instant, keyed by panel name."""
    pages = views.page_totals(page_rollup, as_of)
    return {
        "editor_share": views.editor_share(views.editor_totals(site_rollup, as_of)),
        "top_sites": views.top_domains_by_editor(
            views.top_domains(views.domain_totals(site_rollup, as_of))
        ),
        "minute_trend": views.edit_trend_by_editor(views.edit_trend(site_rollup, as_of)),
        "top_pages": views.top_pages(pages),
        "top_pages_per_site": views.rank_pages_in_domain(pages),
    }


REFRESH_KEY = "refreshed_as_of"
REFRESH_RUN = "refresh"


def write_serving_results(
    spark: SparkSession,
    site_rollup: DataFrame,
    page_rollup: DataFrame,
    as_of: datetime,
    out_dir: str,
) -> DataFrame:
    """Recompute and write the five results for one instant; return ``(view, rows)``.

    Row counts come from the written files, not from recomputing the views.
    """
    prepare(spark)
    paths = write_results(serving_results(site_rollup, page_rollup, as_of), as_of, out_dir)
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view"), "rows")
        for name, path in paths.items()
    ]
    summary = counts[0]
    for frame in counts[1:]:
        summary = summary.unionByName(frame)
    return summary


def write_results(results: dict[str, DataFrame], as_of: datetime, out_dir: str) -> dict[str, str]:
    """Write several small results, each under its name, for one instant; return where each was written.

    Each refresh lands in its own folder
    ``<out_dir>/<view>/refreshed_as_of=<yyyyMMddHHmmss>/refresh=<epoch ms>/``; nothing
    written earlier is replaced or removed, so a refresh that fails midway leaves earlier
    ones readable. Readers take the newest (:func:`read_latest_view`).
    """
    key = as_of.strftime("%Y%m%d%H%M%S")
    run = int(time.time() * 1000)

    def write(item: tuple[str, DataFrame]) -> str:
        name, frame = item
        path = f"{out_dir.rstrip('/')}/{name}/{REFRESH_KEY}={key}/{REFRESH_RUN}={run}"
        frame.coalesce(1).write.mode("error").parquet(path)
        return path

    # The five results are small and independent: run their jobs side by side.
    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        return dict(zip(results, pool.map(write, results.items())))


def read_latest_view(spark: SparkSession, out_dir: str, view: str) -> DataFrame:
    """The newest refresh of one written view, without its refresh keys."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{view}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Both keys have a fixed width, so the last name is the newest; it may hold no rows.
    for key in (REFRESH_KEY, REFRESH_RUN):
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        folder = jvm.org.apache.hadoop.fs.Path(folder, max(n for n in names if n.startswith(f"{key}=")))
    return spark.read.parquet(folder.toString())


def refresh_dashboard(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Recompute and write all five serving results together for one instant."""
    instant = resolve_as_of(spark, as_of)
    target = out_dir or new_workspace(spark, "dashboard")
    return write_serving_results(
        spark, _sites(spark, tables_dir), _pages(spark, tables_dir), instant, target
    )


# Reference SQL (DuckDB, tables as views under their names) for the jobs above at the
# default reporting instant; timestamps come out as UTC wall-clock TIMESTAMP values.
# Tests compare the jobs with these statements.
_LAST_HOUR = "window_start >= TIMESTAMPTZ '2026-03-05 06:00:00+00' - INTERVAL 60 MINUTE"
_LAST_DAY = "window_start >= TIMESTAMPTZ '2026-03-05 06:00:00+00' - INTERVAL 24 HOUR"

EDITOR_TOTALS_SQL = f"""
SELECT CAST(COALESCE(SUM(bot_edits), 0) AS BIGINT) AS total_bot_edits,
       CAST(COALESCE(SUM(human_edits), 0) AS BIGINT) AS total_human_edits
FROM domain_minutes WHERE {_LAST_HOUR}
"""

EDITOR_SHARE_SQL = f"""
WITH totals AS ({EDITOR_TOTALS_SQL}),
long AS (
  SELECT 'Bots' AS editor, total_bot_edits AS edits, total_bot_edits + total_human_edits AS classified FROM totals
  UNION ALL
  SELECT 'Humans', total_human_edits, total_bot_edits + total_human_edits FROM totals
)
SELECT editor, edits, CAST(edits AS DOUBLE) * 100.0 / classified AS pct FROM long WHERE classified > 0
"""

DOMAIN_TOTALS_SQL = f"""
SELECT server_name,
       CAST(SUM(bot_edits) AS BIGINT) AS total_bot_edits,
       CAST(SUM(human_edits) AS BIGINT) AS total_human_edits
FROM domain_minutes WHERE {_LAST_HOUR} GROUP BY server_name
"""

TOP_DOMAINS_SQL = f"""
SELECT server_name, total_bot_edits, total_human_edits,
       CAST(ROW_NUMBER() OVER (ORDER BY total_bot_edits + total_human_edits DESC,
                                        server_name ASC NULLS FIRST) AS INTEGER) AS rank
FROM ({DOMAIN_TOTALS_SQL}) QUALIFY rank <= 5
"""

TOP_DOMAINS_BY_EDITOR_SQL = f"""
WITH top AS ({TOP_DOMAINS_SQL})
SELECT server_name, 'Bots' AS editor, total_bot_edits AS edits, rank FROM top
UNION ALL
SELECT server_name, 'Humans', total_human_edits, rank FROM top
"""

EDIT_TREND_SQL = f"""
SELECT timezone('UTC', window_start) AS window_start,
       CAST(SUM(bot_edits) AS BIGINT) AS total_bot_edits,
       CAST(SUM(human_edits) AS BIGINT) AS total_human_edits
FROM domain_minutes WHERE {_LAST_DAY} GROUP BY window_start ORDER BY window_start
"""

EDIT_TREND_BY_EDITOR_SQL = f"""
WITH trend AS ({EDIT_TREND_SQL})
SELECT window_start, 'Bots' AS editor, total_bot_edits AS edits FROM trend
UNION ALL
SELECT window_start, 'Humans', total_human_edits FROM trend
"""

PAGE_TOTALS_SQL = f"""
SELECT server_name, page_title, CAST(SUM(edit_count) AS BIGINT) AS total_edits_hour
FROM page_minutes WHERE {_LAST_HOUR} GROUP BY server_name, page_title
"""

TOP_PAGES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_edits_hour DESC, server_name ASC NULLS FIRST,
                                        page_title ASC NULLS FIRST) AS INTEGER) AS rank,
       server_name, page_title, total_edits_hour, replace(page_title, '_', ' ') AS clean_title
FROM ({PAGE_TOTALS_SQL}) QUALIFY rank <= 3
"""

TOP_PAGES_PER_DOMAIN_SQL = f"""
SELECT server_name, page_title, total_edits_hour,
       CAST(ROW_NUMBER() OVER (PARTITION BY server_name
                               ORDER BY total_edits_hour DESC, page_title ASC NULLS FIRST) AS INTEGER) AS rank
FROM ({PAGE_TOTALS_SQL}) QUALIFY rank <= 10
"""

TRENDING_DOMAINS_SQL = f"""
SELECT DISTINCT server_name FROM ({PAGE_TOTALS_SQL}) WHERE server_name IS NOT NULL ORDER BY server_name
"""

DOMAIN_LEADERBOARD_SQL = f"""
SELECT rank, page_title, replace(page_title, '_', ' ') AS clean_title, total_edits_hour
FROM ({TOP_PAGES_PER_DOMAIN_SQL}) WHERE server_name = 'en.openpedia.example' ORDER BY rank
"""

SITE_EDITOR_SHARE_SQL = f"""
SELECT server_name, total_bot_edits, total_human_edits,
       CAST(total_bot_edits AS DOUBLE) * 100.0 / (total_bot_edits + total_human_edits) AS bot_pct,
       CAST(total_human_edits AS DOUBLE) * 100.0 / (total_bot_edits + total_human_edits) AS human_pct
FROM ({DOMAIN_TOTALS_SQL}) WHERE total_bot_edits + total_human_edits > 0
ORDER BY server_name NULLS FIRST
"""

SITE_ACTIVITY_GAPS_SQL = f"""
WITH minutes AS (
  SELECT DISTINCT server_name, window_start FROM domain_minutes
  WHERE {_LAST_DAY} AND server_name IS NOT NULL
), gaps AS (
  SELECT server_name, window_start,
         CAST((epoch(window_start) - COALESCE(epoch(LAG(window_start) OVER (
             PARTITION BY server_name ORDER BY window_start)),
             epoch(TIMESTAMPTZ '2026-03-05 06:00:00+00') - 86400 - 60)) / 60 - 1 AS BIGINT) AS gap
  FROM minutes
)
SELECT server_name, timezone('UTC', MIN(window_start)) AS first_minute,
       timezone('UTC', MAX(window_start)) AS last_minute,
       COUNT(*) AS active_minutes,
       GREATEST(MAX(gap), 0, CAST((epoch(TIMESTAMPTZ '2026-03-05 06:00:00+00') - epoch(MAX(window_start)))
                                  / 60 - 1 AS BIGINT)) AS longest_gap_minutes
FROM gaps GROUP BY server_name ORDER BY server_name
"""

PAGE_EDIT_BURSTS_SQL = """
WITH per_minute AS (
  SELECT window_start, server_name, page_title, CAST(SUM(edit_count) AS BIGINT) AS edits
  FROM page_minutes
  WHERE window_start >= TIMESTAMPTZ '2026-03-05 06:00:00+00' - INTERVAL 120 MINUTE
  GROUP BY window_start, server_name, page_title
), scored AS (
  SELECT *, AVG(edits) OVER (PARTITION BY server_name, page_title ORDER BY epoch(window_start)
                             RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) AS baseline
  FROM per_minute
)
SELECT server_name, page_title, timezone('UTC', window_start) AS window_start, edits, baseline,
       edits / baseline AS ratio
FROM scored
WHERE window_start >= TIMESTAMPTZ '2026-03-05 06:00:00+00' - INTERVAL 60 MINUTE
  AND baseline IS NOT NULL AND edits >= 3.0 * baseline
"""

SITE_BOT_SHARE_TREND_SQL = f"""
SELECT server_name, hour_start, bot_edits, human_edits,
       CAST(bot_edits AS DOUBLE) * 100.0 / (bot_edits + human_edits) AS bot_pct
FROM (
  SELECT server_name, date_trunc('hour', timezone('UTC', window_start)) AS hour_start,
         CAST(SUM(bot_edits) AS BIGINT) AS bot_edits, CAST(SUM(human_edits) AS BIGINT) AS human_edits
  FROM domain_minutes WHERE {_LAST_DAY} AND server_name IS NOT NULL
  GROUP BY server_name, date_trunc('hour', timezone('UTC', window_start))
)
WHERE bot_edits + human_edits > 0
ORDER BY server_name, hour_start
"""

HOT_PAGE_FIRST_SEEN_SQL = f"""
SELECT server_name, page_title,
       timezone('UTC', MIN(window_start)) AS first_hot,
       timezone('UTC', MAX(window_start)) AS last_hot,
       COUNT(DISTINCT window_start) AS hot_minutes
FROM page_minutes WHERE {_LAST_DAY}
GROUP BY server_name, page_title
ORDER BY first_hot, server_name NULLS FIRST, page_title NULLS FIRST
"""

SITE_TRAFFIC_CHANGE_SQL = """
WITH periods AS (
  SELECT server_name, bot_edits + human_edits AS edits, day
  FROM domain_minutes, range(4) AS days(day)
  WHERE window_start >= TIMESTAMPTZ '2026-03-05 05:00:00+00' - to_days(CAST(day AS INTEGER))
    AND window_start < TIMESTAMPTZ '2026-03-05 06:00:00+00' - to_days(CAST(day AS INTEGER))
), sums AS (
  SELECT server_name, CAST(COALESCE(SUM(edits) FILTER (day = 0), 0) AS BIGINT) AS edits_hour,
         COALESCE(SUM(edits) FILTER (day > 0), 0) / 3.0 AS usual_edits
  FROM periods GROUP BY server_name
)
SELECT server_name, edits_hour, CAST(usual_edits AS DOUBLE) AS usual_edits,
       edits_hour / NULLIF(CAST(usual_edits AS DOUBLE), 0) AS ratio FROM sums
"""
