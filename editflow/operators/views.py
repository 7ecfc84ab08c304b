"""Serving views over the stored minute rollups: the data behind each dashboard panel.

Every view takes a rollup DataFrame and one ``as_of`` instant. The lookback keeps rows
with ``window_start >= as_of - span``: inclusive, with no upper bound, so a window that
straddles the cutoff is excluded whole and windows after ``as_of`` still count. Rankings
break ties by ``server_name`` then ``page_title``, ascending with NULL first.

All results are small (one row, a top-k, or one row per minute), but the inputs need not
be: aggregation is partial before its shuffle, top-k keeps only k rows per task, and the
per-site ranking is limited on both sides of its shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editflow.functions.text import clean_title
from editflow.functions.time import instant_literal, parse_span

HOUR = "60 minutes"
DAY = "24 hours"
EDITOR_LABELS = {"total_bot_edits": "Bots", "total_human_edits": "Humans"}


def lookback(rollup: DataFrame, as_of: datetime, span: str | timedelta = HOUR) -> DataFrame:
    """Rows whose ``window_start`` is at or after ``as_of - span``; no upper bound."""
    cutoff = as_of - parse_span(span)
    return rollup.where(F.col("window_start") >= instant_literal(cutoff))


def _editor_sums() -> list:
    return [
        F.coalesce(F.sum("bot_edits"), F.lit(0)).cast("long").alias("total_bot_edits"),
        F.coalesce(F.sum("human_edits"), F.lit(0)).cast("long").alias("total_human_edits"),
    ]


def editor_totals(domain_rollup: DataFrame, as_of: datetime, span: str = HOUR) -> DataFrame:
    """Exactly one row: bot and human edit sums over the lookback, 0 when empty."""
    return lookback(domain_rollup, as_of, span).agg(*_editor_sums())


def editor_share(totals: DataFrame) -> DataFrame:
    """Each class's share of bot + human edits: ``editor, edits, pct``.

    No rows when both totals are 0. Edits with an unknown bot flag are in neither class
    and not in the denominator.
    """
    both = totals.select(
        (F.col("total_bot_edits") + F.col("total_human_edits")).alias("_all"),
        *[F.col(name).alias(label) for name, label in EDITOR_LABELS.items()],
    ).where(F.col("_all") > 0)
    long = both.unpivot("_all", list(EDITOR_LABELS.values()), "editor", "edits")
    pct = F.try_divide(F.col("edits").cast("double") * F.lit(100.0), F.col("_all"))
    return long.select("editor", "edits", pct.alias("pct")).orderBy("editor")


def domain_totals(domain_rollup: DataFrame, as_of: datetime, span: str = HOUR) -> DataFrame:
    """Per-site bot and human sums over the lookback; the NULL site is its own row."""
    return lookback(domain_rollup, as_of, span).groupBy("server_name").agg(*_editor_sums())


def _rank_in_order(rows: DataFrame, order: list) -> DataFrame:
    """Number the (already limited) rows 1, 2, ... in ``order``."""
    return rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_domains(totals: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest sites by bot + human edits (not by total_edits), with ``rank``."""
    order = [
        (F.col("total_bot_edits") + F.col("total_human_edits")).desc(),
        F.col("server_name").asc_nulls_first(),
    ]
    top = totals.orderBy(*order).limit(k)
    return _rank_in_order(top, order).select(
        "server_name", "total_bot_edits", "total_human_edits", "rank"
    ).orderBy("rank")


def top_domains_by_editor(top: DataFrame) -> DataFrame:
    """Top sites in long form: one row per site and editor class."""
    labelled = top.select(
        "server_name", "rank", *[F.col(name).alias(label) for name, label in EDITOR_LABELS.items()]
    )
    long = labelled.unpivot(["server_name", "rank"], list(EDITOR_LABELS.values()), "editor", "edits")
    return long.select("server_name", "editor", "edits", "rank").orderBy("rank", "editor")


def edit_trend(domain_rollup: DataFrame, as_of: datetime, span: str = DAY) -> DataFrame:
    """Bot and human sums per minute over all sites, in time order; empty minutes absent."""
    rows = lookback(domain_rollup, as_of, span)
    return rows.groupBy("window_start").agg(*_editor_sums()).orderBy("window_start")


def edit_trend_by_editor(trend: DataFrame) -> DataFrame:
    """The minute trend in long form: ``window_start, editor, edits``."""
    labelled = trend.select(
        "window_start", *[F.col(name).alias(label) for name, label in EDITOR_LABELS.items()]
    )
    long = labelled.unpivot("window_start", list(EDITOR_LABELS.values()), "editor", "edits")
    return long.orderBy("window_start", "editor")


def page_totals(page_rollup: DataFrame, as_of: datetime, span: str = HOUR) -> DataFrame:
    """Per-page sums of hot-minute edits over the lookback.

    One title on two sites is two pages; titles compare exactly; NULL site or title form
    their own groups.
    """
    rows = lookback(page_rollup, as_of, span)
    return rows.groupBy("server_name", "page_title").agg(
        F.sum("edit_count").cast("long").alias("total_edits_hour")
    )


def top_pages(totals: DataFrame, k: int = 3) -> DataFrame:
    """The k hottest pages over all sites, with ``rank`` and a display ``clean_title``."""
    order = [
        F.col("total_edits_hour").desc(),
        F.col("server_name").asc_nulls_first(),
        F.col("page_title").asc_nulls_first(),
    ]
    top = totals.orderBy(*order).limit(k)
    return _rank_in_order(top, order).select(
        "rank",
        "server_name",
        "page_title",
        "total_edits_hour",
        clean_title(F.col("page_title")).alias("clean_title"),
    ).orderBy("rank")


def rank_pages_in_domain(totals: DataFrame, k: int = 10) -> DataFrame:
    """Each site's k hottest pages, numbered 1..k without shared numbers.

    Filtering ``row_number`` against a literal lets Spark limit every task to k rows per
    site before the shuffle, so a site with many pages does not overload one task.
    """
    order = Window.partitionBy("server_name").orderBy(
        F.col("total_edits_hour").desc(), F.col("page_title").asc_nulls_first()
    )
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "server_name", "page_title", "total_edits_hour", "rank"
    )


def trending_domains(totals: DataFrame) -> DataFrame:
    """Distinct non-NULL sites with a hot page in the lookback, in code-point order."""
    sites = totals.where(F.col("server_name").isNotNull()).select("server_name").distinct()
    return sites.orderBy("server_name")


def domain_leaderboard(
    page_rollup: DataFrame, as_of: datetime, domain: str, k: int = 10, span: str = HOUR
) -> DataFrame:
    """One site's top-k pages, largest first, with display titles.

    The site filter is applied to the rollup rows, before aggregation.
    """
    rows = page_rollup.where(F.col("server_name") == F.lit(domain))
    ranked = rank_pages_in_domain(page_totals(rows, as_of, span), k)
    return ranked.select(
        "rank",
        "page_title",
        clean_title(F.col("page_title")).alias("clean_title"),
        "total_edits_hour",
    ).orderBy("rank")


def site_editor_share(totals: DataFrame) -> DataFrame:
    """Per site, the bot and human shares of its classified edits (percent).

    Sites whose bot + human total is 0 are left out; ordered by site, NULL first.
    """
    both = F.col("total_bot_edits") + F.col("total_human_edits")

    def share(name: str):
        return F.try_divide(F.col(name).cast("double") * F.lit(100.0), both)

    return (
        totals.where(both > 0)
        .select(
            "server_name",
            "total_bot_edits",
            "total_human_edits",
            share("total_bot_edits").alias("bot_pct"),
            share("total_human_edits").alias("human_pct"),
        )
        .orderBy(F.col("server_name").asc_nulls_first())
    )


def site_activity_gaps(domain_rollup: DataFrame, as_of: datetime, span: str = DAY) -> DataFrame:
    """Per site, its stored minutes over the lookback and its longest silent stretch.

    Columns: ``server_name, first_minute, last_minute, active_minutes,
    longest_gap_minutes`` (whole minutes without a stored row, from the start of the
    lookback up to ``as_of``; 0 when every minute is active). A site with a long gap while others
    keep reporting points to a stalled source rather than an idle site. Each site has at
    most one row per minute of the lookback, so the per-site ordering is bounded by the
    span, not by the data volume. The NULL site is left out.
    """
    minutes = (
        lookback(domain_rollup, as_of, span)
        .where(F.col("server_name").isNotNull())
        .select("server_name", "window_start")
        .distinct()
    )
    previous = F.lag("window_start").over(Window.partitionBy("server_name").orderBy("window_start"))
    end, start = int(as_of.timestamp()), int((as_of - parse_span(span)).timestamp())
    before = F.coalesce(F.unix_seconds(previous), F.lit(start - 60))
    gaps = minutes.withColumn(
        "_gap", F.floor((F.unix_seconds("window_start") - before) / 60 - 1)
    )
    return (
        gaps.groupBy("server_name")
        .agg(
            F.min("window_start").alias("first_minute"),
            F.max("window_start").alias("last_minute"),
            F.count(F.lit(1)).alias("active_minutes"),
            F.greatest(
                F.max("_gap"), F.floor((F.lit(end) - F.unix_seconds(F.max("window_start"))) / 60 - 1), F.lit(0)
            ).alias("longest_gap_minutes"),
        )
        .orderBy("server_name")
    )


def page_edit_bursts(
    page_rollup: DataFrame, as_of: datetime, factor: float = 3.0, span: str = HOUR
) -> DataFrame:
    """Hot-page minutes of the lookback with at least ``factor`` times the page's usual edits.

    A page's edits in a minute (stored rows summed) are compared with its average over its
    stored minutes of the preceding ``span`` (the minute itself excluded). Pages without
    earlier stored minutes have no baseline and are not reported. Columns: ``server_name,
    page_title, window_start, edits, baseline, ratio``, by time then site and title.

    The window is per page and covers two spans of minutes, so its size is bounded by
    time, however many edits a page gets.
    """
    seconds = int(parse_span(span).total_seconds())
    recent = lookback(page_rollup, as_of, 2 * parse_span(span))
    per_minute = recent.groupBy("window_start", "server_name", "page_title").agg(
        F.sum("edit_count").cast("long").alias("edits")
    )
    before = (
        Window.partitionBy("server_name", "page_title")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-seconds, -1)
    )
    scored = per_minute.withColumn("baseline", F.avg("edits").over(before))
    cutoff = instant_literal(as_of - parse_span(span))
    bursts = scored.where(
        (F.col("window_start") >= cutoff)
        & F.col("baseline").isNotNull()
        & (F.col("edits") >= F.lit(float(factor)) * F.col("baseline"))
    )
    return bursts.select(
        "server_name",
        "page_title",
        "window_start",
        "edits",
        "baseline",
        (F.col("edits") / F.col("baseline")).alias("ratio"),
    ).orderBy("window_start", F.col("server_name").asc_nulls_first(), F.col("page_title").asc_nulls_first())


def site_bot_share_trend(domain_rollup: DataFrame, as_of: datetime, span: str = DAY) -> DataFrame:
    """Per site and hour of the lookback, bot and human edits and the bot share (percent).

    Hours are UTC hours of ``window_start``; hours without classified edits and the NULL
    site are left out. Ordered by site, then hour. One row per site and hour, so the
    output is bounded by sites times hours in the span.
    """
    rows = lookback(domain_rollup, as_of, span).where(F.col("server_name").isNotNull())
    hourly = rows.groupBy("server_name", F.date_trunc("hour", "window_start").alias("hour_start")).agg(
        *_editor_sums()
    )
    both = F.col("total_bot_edits") + F.col("total_human_edits")
    return (
        hourly.where(both > 0)
        .select(
            "server_name",
            "hour_start",
            F.col("total_bot_edits").alias("bot_edits"),
            F.col("total_human_edits").alias("human_edits"),
            F.try_divide(F.col("total_bot_edits").cast("double") * F.lit(100.0), both).alias("bot_pct"),
        )
        .orderBy("server_name", "hour_start")
    )


def hot_page_first_seen(page_rollup: DataFrame, as_of: datetime, span: str = DAY) -> DataFrame:
    """Per page, when it first and last reached the hot threshold in the lookback.

    Columns: ``server_name, page_title, first_hot, last_hot, hot_minutes`` (distinct
    minutes with a stored hot-page row; repeated stored rows count once). NULL site or
    title form their own groups, as in the page totals. Ordered by ``first_hot``, then site
    and title. A page has at most one row per minute of the span, so each group is bounded
    by time however hot the page is.
    """
    rows = lookback(page_rollup, as_of, span)
    return (
        rows.groupBy("server_name", "page_title")
        .agg(
            F.min("window_start").alias("first_hot"),
            F.max("window_start").alias("last_hot"),
            F.count_distinct("window_start").alias("hot_minutes"),
        )
        .orderBy(
            "first_hot", F.col("server_name").asc_nulls_first(), F.col("page_title").asc_nulls_first()
        )
    )


def site_traffic_change(domain_rollup: DataFrame, as_of: datetime, span: str = HOUR, days: int = 3) -> DataFrame:
    """Each site's edits in the last ``span`` against the same time of the ``days`` before.

    Columns: ``server_name, edits_hour, usual_edits`` (mean over all of the days, silent ones
    included) and ``ratio`` (NULL without usual edits). A site that fell silent is listed with
    0 edits. Only edits known to be by bots or humans count; the NULL site is its own row.
    """
    start = F.col("window_start")
    periods = [
        (start >= instant_literal(as_of - parse_span(span) - timedelta(days=day)))
        & (start < instant_literal(as_of - timedelta(days=day)))
        for day in range(days + 1)
    ]
    edits = F.col("bot_edits") + F.col("human_edits")
    sums = (
        domain_rollup.where(reduce(or_, periods))
        .groupBy("server_name")
        .agg(
            F.sum(F.when(periods[0], edits).otherwise(0)).alias("edits_hour"),
            (F.sum(F.when(periods[0], 0).otherwise(edits)) / F.lit(float(days))).alias("usual_edits"),
        )
    )
    return sums.withColumn("ratio", F.try_divide(F.col("edits_hour").cast("double"), F.col("usual_edits")))
