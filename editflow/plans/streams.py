"""Streaming jobs that replay the archived topic or feed capture through live streams.

Streams over the whole topic read the topic table where it lies. Drills that need the
input to arrive in parts (restart, late start, arrival order, feed restarts) stage it into
a fresh folder topic or capture folder below the session's shared root. Streams run with
bounded ``availableNow`` triggers and the jobs return what the streams wrote. The same start functions run live with the default or a
processing-time trigger against a growing folder or a Kafka topic.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.functions.time import instant_literal, parse_instant, parse_span
from editflow.operators import ingest, lateness, rollups, views
from editflow.operators.archive import archive_article_edits
from editflow.operators.decode import parse_edits
from editflow.plans.common import prepare, resolve_as_of
from editflow.plans.serving import VIEW_NAMES, read_latest_view, write_serving_results
from editflow.session import materialize, new_workspace
from editflow.sources import tables
from editflow.sources.rollup_store import HourTable
from editflow.sources.topic import LineFolder, MessageFolder
from editflow.streaming.ingest_stream import admitted_per_batch, start_feed_ingest_stream
from editflow.streaming.refresh import refresh_between
from editflow.streaming.rollup_stream import (
    KINDS,
    await_all,
    read_rollup_table,
    start_rollup_stream,
)

log = logging.getLogger(__name__)

BOUNDED = {"availableNow": True}


class InjectedSinkFailure(RuntimeError):
    """Raised by the replay drill right after a batch is written, before its commit."""


class _Layout:
    """Folders of one streaming job run."""

    def __init__(self, spark: SparkSession, job: str):
        self.root = new_workspace(spark, job)

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def topic(self, name: str = "edits") -> MessageFolder:
        return MessageFolder(f"{self.root}/topics/{name}")


def _run_rollup(
    spark: SparkSession,
    topic: MessageFolder,
    kind: str,
    layout: _Layout,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    after_write: Callable[[int], None] | None = None,
    state_partitions: int | None = None,
) -> None:
    checkpoint = layout.checkpoint(kind)
    messages = topic.read_stream(spark, starting, checkpoint, max_files_per_trigger)
    query = start_rollup_stream(
        spark,
        messages,
        kind,
        layout.table(kind),
        checkpoint,
        BOUNDED,
        after_write=after_write,
        state_partitions=state_partitions,
    )
    await_all(spark, [query])


def _stream_whole_topic(spark: SparkSession, tables_dir: str, kind: str, job: str) -> tuple[_Layout, str]:
    """Run one rollup stream over the whole topic table, read in place as one backlog."""
    prepare(spark)
    layout = _Layout(spark, job)
    messages = tables.read_table_stream(spark, tables_dir, "edit_messages")
    query = start_rollup_stream(
        spark, messages, kind, layout.table(kind), layout.checkpoint(kind), BOUNDED
    )
    await_all(spark, [query])
    return layout, layout.table(kind)


def stream_site_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-minute site rollup maintained by a watermarked stream over the topic.

    The whole backlog arrives as one micro-batch; the result holds the windows the stream
    has closed (``window_end <= max event time - 1 minute``).
    """
    _, path = _stream_whole_topic(spark, tables_dir, "domain", "site-stream")
    return read_rollup_table(spark, path, "domain")


def stream_hot_page_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot-page rollup maintained by a watermarked stream over the topic."""
    _, path = _stream_whole_topic(spark, tables_dir, "page", "page-stream")
    return read_rollup_table(spark, path, "page")


def stream_both_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both rollups as two concurrent streams from one topic definition.

    Returns the two written tables as one: ``target`` is ``domain`` or ``page``.
    """
    prepare(spark)
    layout = _Layout(spark, "both-streams")
    source = tables.read_table_stream(spark, tables_dir, "edit_messages")
    started = [
        start_rollup_stream(spark, source, kind, layout.table(kind), layout.checkpoint(kind), BOUNDED)
        for kind in ("domain", "page")
    ]
    await_all(spark, started)
    return read_both_tables(spark, layout.table("domain"), layout.table("page"))


def read_both_tables(spark: SparkSession, site_table: str, page_table: str) -> DataFrame:
    """The site and the page table as one; ``target`` (``domain`` or ``page``) tells them apart."""
    sites = read_rollup_table(spark, site_table, "domain").select(
        F.lit("domain").alias("target"),
        "window_start",
        "window_end",
        "server_name",
        F.lit(None).cast("string").alias("page_title"),
        F.col("total_edits").alias("edits"),
        "bot_edits",
        "human_edits",
    )
    pages = read_rollup_table(spark, page_table, "page").select(
        F.lit("page").alias("target"),
        "window_start",
        "window_end",
        "server_name",
        "page_title",
        F.col("edit_count").alias("edits"),
        F.lit(None).cast("long").alias("bot_edits"),
        F.lit(None).cast("long").alias("human_edits"),
    )
    return sites.unionByName(pages)


def fill_live_tables(spark: SparkSession, tables_dir: str, cutover: str | datetime) -> DataFrame:
    """Both rollup tables, filled from the change archive before ``cutover`` and by the streams after it.

    ``cutover`` is the start of a minute. Backfill and stream write to the same two tables, in
    any order, and a repeated backfill adds nothing.
    """
    prepare(spark)
    layout, instant = _Layout(spark, "live-tables"), parse_instant(cutover)
    archived = archive_article_edits(tables.recent_changes(spark, tables_dir))
    before = archived.where(F.col("event_time") < instant_literal(instant))

    def backfill() -> None:
        for kind, roll_up in (("domain", rollups.domain_rollup), ("page", rollups.page_rollup)):
            HourTable(layout.table(kind), *KINDS[kind]).write(spark, roll_up(before))

    backfill()
    source = tables.read_table_stream(spark, tables_dir, "edit_messages")
    started = [
        start_rollup_stream(
            spark, source, kind, layout.table(kind), layout.checkpoint(kind), BOUNDED, since=instant
        )
        for kind in KINDS
    ]
    await_all(spark, started)
    backfill()  # as a job that is scheduled again would: nothing is added
    return read_both_tables(spark, layout.table("domain"), layout.table("page"))


def _split_topic(spark: SparkSession, tables_dir: str, split_at: str | datetime):
    messages = tables.edit_messages(spark, tables_dir)
    before = F.col("timestamp") < instant_literal(parse_instant(split_at))
    return messages.where(before), messages.where(~before)


def _restart_drill(spark: SparkSession, tables_dir: str, kind: str, split_at, starting: str) -> DataFrame:
    prepare(spark)
    layout = _Layout(spark, f"{kind}-restart")
    topic = layout.topic()
    first, rest = _split_topic(spark, tables_dir, split_at)
    topic.append(spark, first)
    _run_rollup(spark, topic, kind, layout, starting)
    topic.append(spark, rest)
    _run_rollup(spark, topic, kind, layout, starting)
    return read_rollup_table(spark, layout.table(kind), kind)


def restart_site_stream(
    spark: SparkSession, tables_dir: str, split_at: str | datetime
) -> DataFrame:
    """Stop the site stream after the messages that arrived before ``split_at`` and
    restart it on the same checkpoint for the rest."""
    return _restart_drill(spark, tables_dir, "domain", split_at, "earliest")


def restart_page_stream(
    spark: SparkSession, tables_dir: str, split_at: str | datetime
) -> DataFrame:
    """The restart drill for the hot-page stream."""
    return _restart_drill(spark, tables_dir, "page", split_at, "earliest")


def start_site_stream_at_latest(
    spark: SparkSession, tables_dir: str, split_at: str | datetime
) -> DataFrame:
    """First start from the latest offset: the backlog present at first start is skipped,
    and the restart afterwards resumes from the checkpoint."""
    return _restart_drill(spark, tables_dir, "domain", split_at, "latest")


def _replay_drill(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    prepare(spark)
    layout = _Layout(spark, f"{kind}-replay")
    failed = []

    def fail_once(batch_id: int) -> None:
        if not failed:
            failed.append(batch_id)
            raise InjectedSinkFailure(f"sink stopped after writing batch {batch_id}")

    def run(after_write: Callable[[int], None] | None = None) -> None:
        messages = tables.read_table_stream(spark, tables_dir, "edit_messages")
        query = start_rollup_stream(
            spark, messages, kind, layout.table(kind), layout.checkpoint(kind), BOUNDED,
            after_write=after_write,
        )
        await_all(spark, [query])

    try:
        run(after_write=fail_once)
    except (StreamingQueryException, InjectedSinkFailure) as error:
        if not failed or InjectedSinkFailure.__name__ not in str(error) + type(error).__name__:
            raise
        log.info("stream failed as planned, restarting: %s", str(error).splitlines()[0])
    run()
    return read_rollup_table(spark, layout.table(kind), kind)


def replay_site_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fail the site sink after its first written batch, restart, and check nothing doubles."""
    return _replay_drill(spark, tables_dir, "domain")


def replay_page_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay drill for the hot-page stream."""
    return _replay_drill(spark, tables_dir, "page")


def _decoded_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic decoded once into the narrow columns the late-row audit needs, written
    as a table so both of its passes read columns instead of parsing JSON again."""
    messages = tables.edit_messages(spark, tables_dir)
    edits = parse_edits(messages, keep=("timestamp",), rename={"timestamp": "arrival"})
    narrow = edits.select("arrival", "server_name", "title", "bot", "event_time")
    return materialize(spark, narrow, "late-audit-edits")


def late_edit_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, how many edits of the topic a stream fed in arrival order drops as late.

    Columns: ``server_name, edits, late_edits, late_share`` (percent). Every message with
    an event time counts in ``edits``; ``late_edits`` are those whose one-minute window had
    closed by the watermark of the earlier arrival minutes. Sorted by late edits, largest
    first, then site.
    """
    prepare(spark)
    edits = _decoded_arrivals(spark, tables_dir).where(F.col("event_time").isNotNull())
    arrival_minute = F.floor(F.unix_seconds(F.col("arrival")) / 60)
    kept = lateness.on_time_rows(edits, arrival_minute)
    totals = edits.groupBy("server_name").agg(F.count(F.lit(1)).alias("edits"))
    on_time = kept.groupBy("server_name").agg(F.count(F.lit(1)).alias("_on_time"))
    joined = totals.join(on_time, totals["server_name"].eqNullSafe(on_time["server_name"]), "left")
    late = (F.col("edits") - F.coalesce(F.col("_on_time"), F.lit(0))).alias("late_edits")
    report = joined.select(totals["server_name"], "edits", late)
    share = F.try_divide(F.col("late_edits").cast("double") * F.lit(100.0), F.col("edits"))
    return report.withColumn("late_share", share).orderBy(
        F.col("late_edits").desc(), F.col("server_name").asc_nulls_first()
    )


def _stream_table_rows(spark: SparkSession, tables_dir: str, kind: str, as_of, span: str):
    """Run one rollup stream over the topic, then read back only the hours ``span`` needs."""
    instant = resolve_as_of(spark, as_of)
    _, path = _stream_whole_topic(spark, tables_dir, kind, f"{kind}-stream")
    rows = read_rollup_table(spark, path, kind, since=instant - parse_span(span))
    return rows, instant


def stream_top_sites(spark: SparkSession, tables_dir: str, as_of=None, k: int = 5) -> DataFrame:
    """The k busiest sites of the last hour, from the table the site stream wrote."""
    rows, instant = _stream_table_rows(spark, tables_dir, "domain", as_of, views.HOUR)
    return views.top_domains(views.domain_totals(rows, instant), k)


def stream_minute_trend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Bot and human edits per minute over 24 hours, from the table the site stream wrote."""
    rows, instant = _stream_table_rows(spark, tables_dir, "domain", as_of, views.DAY)
    return views.edit_trend(rows, instant)


def stream_editor_totals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Last-hour bot and human totals, from the table the site stream wrote."""
    rows, instant = _stream_table_rows(spark, tables_dir, "domain", as_of, views.HOUR)
    return views.editor_totals(rows, instant)


def stream_top_pages_per_site(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """Each site's k hottest pages of the last hour, from the table the page stream wrote."""
    rows, instant = _stream_table_rows(spark, tables_dir, "page", as_of, views.HOUR)
    return views.rank_pages_in_domain(views.page_totals(rows, instant), k)


def _capture_in_parts(spark: SparkSession, tables_dir: str, parts: int) -> list[DataFrame]:
    """Split the capture into ``parts`` consecutive line ranges (in line order)."""
    lines = tables.feed_lines(spark, tables_dir)
    bounds = lines.agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi")).first()
    if bounds["lo"] is None:
        return [lines]
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    step = (hi - lo) // parts + 1
    return [
        lines.where((F.col("line_no") >= lo + i * step) & (F.col("line_no") < lo + (i + 1) * step))
        for i in range(parts)
    ]


def ingest_feed_stream(spark: SparkSession, tables_dir: str, parts: int = 3) -> DataFrame:
    """The feed ingest as a stream, stopped and restarted between parts of the capture.

    Every admitted line is published exactly once across the restarts.
    """
    prepare(spark)
    layout = _Layout(spark, "ingest-stream")
    capture = LineFolder(f"{layout.root}/capture")
    topic = layout.topic("feed")
    for part in _capture_in_parts(spark, tables_dir, parts):
        capture.append(spark, part)
        query = start_feed_ingest_stream(
            spark, capture.read_stream(spark), topic, layout.checkpoint("ingest"), BOUNDED
        )
        await_all(spark, [query])
        for batch_id, admitted in admitted_per_batch(query):
            log.info("ingest batch %d admitted %d messages", batch_id, admitted)
    back = ingest.read_back_messages(topic.read(spark).select("line_no", "key", "value"))
    return back.select(
        "line_no",
        F.col("key_text").alias("key"),
        "server_name",
        "title",
        "user",
        "bot",
        "timestamp",
        "field_names",
    )


def run_live_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines streamed into keyed messages, and those streamed into the site rollup."""
    prepare(spark)
    layout = _Layout(spark, "live-feed")
    lines = tables.read_table_stream(spark, tables_dir, "feed_lines")
    topic = layout.topic("feed")
    ingest_query = start_feed_ingest_stream(spark, lines, topic, layout.checkpoint("ingest"), BOUNDED)
    await_all(spark, [ingest_query])
    _run_rollup(spark, topic, "domain", layout)
    return read_rollup_table(spark, layout.table("domain"), "domain")


def refresh_views_while_streaming(
    spark: SparkSession, tables_dir: str, as_of=None, refresh_seconds: float = 60.0
) -> DataFrame:
    """Both rollup streams, and the five serving results recomputed by the clock meanwhile.

    A refresh runs every ``refresh_seconds`` whether or not rows arrived, as of that moment
    unless ``as_of`` (or the session setting) fixes it, and once more after both streams have
    ended. Returns ``(view, rows)`` of the last refresh.
    """
    prepare(spark)
    layout = _Layout(spark, "views-refresh")
    out_dir = f"{layout.root}/views"

    def refresh() -> None:
        instant = resolve_as_of(spark, as_of)
        # Read only the hours the views can use: a day of sites, an hour of pages.
        write_serving_results(
            spark,
            read_rollup_table(spark, layout.table("domain"), "domain", since=instant - parse_span(views.DAY)),
            read_rollup_table(spark, layout.table("page"), "page", since=instant - parse_span(views.HOUR)),
            instant,
            out_dir,
        )

    source = tables.read_table_stream(spark, tables_dir, "edit_messages")
    queries = [
        start_rollup_stream(spark, source, kind, layout.table(kind), layout.checkpoint(kind), BOUNDED)
        for kind in ("domain", "page")
    ]
    due = time.monotonic() + refresh_seconds
    try:
        while any(query.isActive for query in queries):
            time.sleep(min(0.2, refresh_seconds))
            if time.monotonic() >= due:
                refresh()
                due += refresh_seconds
        await_all(spark, queries)
    finally:  # a refresh that fails ends the streams too
        for query in queries:
            query.stop()
    refresh()
    return written_view_sizes(spark, out_dir)


def written_view_sizes(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(view, rows)`` of the serving results written under ``out_dir``."""
    sizes = [
        read_latest_view(spark, out_dir, name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("view"), "rows")
        for name in VIEW_NAMES
    ]
    result = sizes[0]
    for frame in sizes[1:]:
        result = result.unionByName(frame)
    return result


def refresh_idle_feed(spark: SparkSession, tables_dir: str, start: str | datetime, end: str | datetime) -> DataFrame:
    """The serving results at every minute from ``start`` to ``end`` while no edits arrive.

    One row for each refresh and result: its rows and the edits they sum up to, which fade out as the last
    hour moves on.
    """
    prepare(spark)
    return refresh_between(
        spark, tables.domain_minutes(spark, tables_dir), tables.page_minutes(spark, tables_dir),
        parse_instant(start), parse_instant(end), new_workspace(spark, "idle-refresh"),
    )
