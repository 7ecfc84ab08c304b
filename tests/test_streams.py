"""Watermarked rollup streams: window closing, late rows, restart, replay."""

from __future__ import annotations

import collections
import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from editflow import schemas
from editflow.operators import lateness, rollups, views
from editflow.operators.decode import parse_edits
from editflow.plans import archive, streams
from editflow.session import shared_root
from editflow.sources.rollup_store import HourTable
from editflow.sources.topic import MessageFolder
from editflow.streaming.rollup_stream import await_all, read_rollup_table, start_rollup_stream
from tests import brute_force as brute
from tests.helpers import assert_same_rows

SPLIT_AT = "2026-03-05 00:00:00"

BASE = 1704067200  # 2024-01-01 00:00:00 UTC, a minute boundary
UTC = dt.timezone.utc


def _messages(spark, events, arrival_minute=0):
    """Made-up topic records: one site, one page; ``events`` are seconds after BASE."""
    rows = []
    for i, second in enumerate(events):
        value = json.dumps({"server_name": "en.openpedia.example", "type": "edit", "bot": False,
                            "title": "A", "user": "u", "timestamp": BASE + second})
        arrival = dt.datetime.fromtimestamp(BASE + 3600 + 60 * arrival_minute + i, UTC)
        rows.append((b"en", value.encode(), "t", 0, arrival_minute * 1000 + i, arrival, 0))
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


def _folders(spark, name):
    root = f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"
    return MessageFolder(f"{root}/topic"), f"{root}/table", f"{root}/checkpoint"


def _run(spark, topic, table, checkpoint, max_files=None):
    query = start_rollup_stream(spark, topic.read_stream(spark, max_files_per_trigger=max_files),
                                "domain", table, checkpoint, {"availableNow": True}, state_partitions=2)
    await_all(spark, [query])
    rows = read_rollup_table(spark, table, "domain").collect()
    return sorted((int(r["window_start"].replace(tzinfo=UTC).timestamp()) - BASE, r["total_edits"]) for r in rows)


def _append_by_minute(spark, topic, messages):
    """One file for each arrival minute, in order; returns how many."""
    minute = F.floor(F.unix_seconds("timestamp") / 60)
    minutes = sorted(row[0] for row in messages.select(minute).distinct().collect())
    for number in minutes:
        topic.append(spark, messages.where(minute == number).coalesce(1))
    return len(minutes)


RUNS = [[10, 20, 70], [150], [30, 80], [40, 85], [240]]
WRITTEN_AFTER_RUN = [[], [(0, 2)], [(0, 2)], [(0, 2)], [(0, 2), (60, 3), (120, 1)]]


def test_watermark_steps_one_run_per_file(spark):
    from editflow.sources.rollup_store import list_hour_keys

    topic, table, checkpoint = _folders(spark, "steps")
    for run, (events, written) in enumerate(zip(RUNS, WRITTEN_AFTER_RUN)):
        topic.append(spark, _messages(spark, events))
        assert _run(spark, topic, table, checkpoint) == written
        if run == 0:
            # No window has closed yet: the empty micro-batches wrote nothing at all.
            assert list_hour_keys(spark, table) == []


def test_arrival_ordered_backlog_matches_one_run_per_file(spark):
    topic, table, checkpoint = _folders(spark, "backlog")
    frames = [_messages(spark, events, minute) for minute, events in enumerate(RUNS)]
    backlog = frames[0]
    for frame in frames[1:]:
        backlog = backlog.unionByName(frame)
    assert _append_by_minute(spark, topic, backlog) == len(RUNS)
    assert _run(spark, topic, table, checkpoint, max_files=1) == WRITTEN_AFTER_RUN[-1]


def _late_messages(spark):
    """Made-up arrivals over eight minutes, several sites and pages, some rows late."""
    rows = []
    offset = 0
    for minute in range(8):
        for k in range(12):
            lag = [0, 5, 20, 95, 200, 30, 0, 61][(minute + k) % 8]
            second = 60 * minute + 7 * k - lag + 600
            value = json.dumps({"server_name": ["en", "de", "fr"][k % 3] + ".openpedia.example",
                                "type": "edit", "bot": [True, False, None][k % 3] if k % 5 else None,
                                "title": ["A", "B"][k % 2], "user": "u", "timestamp": BASE + second})
            arrival = dt.datetime.fromtimestamp(BASE + 1200 + 60 * minute + k, UTC)
            rows.append((b"k", value.encode(), "t", k % 2, offset, arrival, 0))
            offset += 1
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


def test_late_row_audit_matches_a_real_stream(spark):
    messages = _late_messages(spark)
    topic, table, checkpoint = _folders(spark, "late")
    _append_by_minute(spark, topic, messages)
    _run(spark, topic, table, checkpoint, max_files=1)
    streamed = read_rollup_table(spark, table, "domain")
    edits = parse_edits(messages, keep=("timestamp",), rename={"timestamp": "arrival"})
    kept = lateness.on_time_rows(edits, F.floor(F.unix_seconds("arrival") / 60))
    final = edits.agg(F.max("event_time")).first()[0] - dt.timedelta(minutes=1)
    audited = rollups.domain_rollup(kept).where(F.col("window_end") <= F.lit(final))
    assert_same_rows(streamed.collect(), audited.collect())

    python_edits = [
        {"arrival": r["timestamp"].replace(tzinfo=UTC), **brute.edit_fields(json.loads(r["value"]))}
        for r in messages.collect()
    ]
    on_time = brute.on_time_by_arrival_minute(python_edits)
    assert 0 < len(on_time) < len(python_edits), "the made-up arrivals must include late rows"
    expected = brute.closed(brute.site_rollup(on_time), python_edits)
    assert_same_rows(expected, audited.collect())


def test_stream_closes_only_finished_windows(spark, odd_tables):
    edits = brute.message_edits(odd_tables)
    expected = brute.closed(brute.site_rollup(edits), edits)
    assert_same_rows(expected, streams.stream_site_rollup(spark, odd_tables).collect())


def test_replay_after_sink_failure_stores_each_window_once(spark, odd_tables):
    edits = brute.message_edits(odd_tables)
    expected = brute.closed(brute.page_rollup(edits), edits)
    assert_same_rows(expected, streams.replay_page_stream(spark, odd_tables).collect())


def test_restart_resumes_offsets_watermark_and_state(spark, small_tables):
    edits = brute.message_edits(small_tables)
    split = dt.datetime(2026, 3, 5, tzinfo=UTC)
    first = [e for e in edits if e["arrival"] < split]
    rest = [e for e in edits if e["arrival"] >= split]
    first_watermark = max(e["timestamp"] for e in first if e["timestamp"] is not None) - 60
    kept = first + [e for e in rest if e["timestamp"] is not None
                    and e["timestamp"] - e["timestamp"] % 60 + 60 > first_watermark]
    expected = brute.closed(brute.site_rollup(kept), edits)
    assert_same_rows(expected, streams.restart_site_stream(spark, small_tables, SPLIT_AT).collect())


def test_latest_start_skips_the_backlog(spark, small_tables):
    edits = brute.message_edits(small_tables)
    later = [e for e in edits if e["arrival"] >= dt.datetime(2026, 3, 5, tzinfo=UTC)]
    expected = brute.closed(brute.site_rollup(later), later)
    assert_same_rows(expected, streams.start_site_stream_at_latest(spark, small_tables, SPLIT_AT).collect())


def test_stream_reports_of_the_last_hour_and_day(spark, small_tables):
    edits = brute.message_edits(small_tables)
    sites = [tuple(r) for r in brute.closed(brute.site_rollup(edits), edits)]
    stored = spark.createDataFrame(
        [(r[0].replace(tzinfo=UTC), r[1].replace(tzinfo=UTC), *r[2:]) for r in sites], schemas.DOMAIN_ROLLUP
    )
    as_of = dt.datetime(2026, 3, 5, 6, tzinfo=UTC)
    assert_same_rows(views.editor_totals(stored, as_of).collect(), streams.stream_editor_totals(spark, small_tables).collect())
    assert_same_rows(views.edit_trend(stored, as_of).collect(), streams.stream_minute_trend(spark, small_tables).collect())
    top = views.top_domains(views.domain_totals(stored, as_of))
    assert_same_rows(top.collect(), streams.stream_top_sites(spark, small_tables).collect())


@pytest.mark.parametrize("step", ["_store", "_cluster"])
def test_a_write_that_stops_halfway_stays_unseen_and_a_restart_stores_every_row_once(spark, small_tables, monkeypatch, step):
    topic, table, checkpoint = _folders(spark, "stopped-write")
    topic.append(spark, spark.read.parquet(f"{small_tables}/edit_messages.parquet"))
    whole = getattr(HourTable, step)

    def stopped(self, *args):
        whole(self, *args)  # "_store" has written all its files by now
        raise OSError("the sink lost its connection")

    monkeypatch.setattr(HourTable, step, stopped)
    with pytest.raises(Exception, match="lost its connection"):
        _run(spark, topic, table, checkpoint)
    assert read_rollup_table(spark, table, "domain").count() == 0
    monkeypatch.undo()
    _run(spark, topic, table, checkpoint)
    edits = brute.message_edits(small_tables)
    assert_same_rows(brute.closed(brute.site_rollup(edits), edits), read_rollup_table(spark, table, "domain").collect())


def test_live_feed_counts_each_admitted_line_once(spark, odd_tables):
    feed_edits = brute.article_edits(odd_tables)
    expected = brute.closed(brute.site_rollup(feed_edits), feed_edits)
    assert_same_rows(expected, streams.run_live_feed(spark, odd_tables).collect())


def test_backfill_and_stream_fill_one_table(spark, odd_tables):
    cutover = dt.datetime(2026, 3, 5)
    result = streams.fill_live_tables(spark, odd_tables, cutover)
    edits = brute.message_edits(odd_tables)
    archived = [r.asDict() for r in archive.select_archive_edits(spark, odd_tables).collect()]
    for target, roll_up, columns in (
        ("domain", brute.site_rollup, ["edits", "bot_edits", "human_edits"]),
        ("page", brute.page_rollup, ["page_title", "edits"]),
    ):
        expected = [r for r in roll_up(archived) if r[0] < cutover]
        expected += [r for r in brute.closed(roll_up(edits), edits) if r[0] >= cutover]
        stored = result.where(F.col("target") == target).select("window_start", "window_end", "server_name", *columns)
        assert_same_rows(expected, stored.collect())


def test_late_edit_loss_report(spark, odd_tables):
    edits = [e for e in brute.message_edits(odd_tables) if e["timestamp"] is not None]
    kept = brute.on_time_by_arrival_minute(edits)
    total = collections.Counter(e["server_name"] for e in edits)
    on_time = collections.Counter(e["server_name"] for e in kept)
    expected = [(site, n, n - on_time[site], 100.0 * (n - on_time[site]) / n) for site, n in total.items()]
    rows = streams.late_edit_loss(spark, odd_tables).collect()
    assert_same_rows(expected, rows)
    assert [r["late_edits"] for r in rows] == sorted((r["late_edits"] for r in rows), reverse=True)


def test_page_stream_with_rocksdb_state(spark, small_tables):
    topic, table, checkpoint = _folders(spark, "rocksdb")
    topic.append(spark, spark.read.parquet(f"{small_tables}/edit_messages.parquet"))
    query = start_rollup_stream(spark, topic.read_stream(spark), "page", table, checkpoint,
                                {"availableNow": True}, state_partitions=2, rocksdb_state=True)
    await_all(spark, [query])
    edits = brute.message_edits(small_tables)
    assert_same_rows(brute.closed(brute.page_rollup(edits), edits),
                     read_rollup_table(spark, table, "page").collect())


def test_views_refresh_while_streams_run(spark, small_tables):
    from editflow.plans import serving

    sizes = {r["view"]: r["rows"] for r in streams.refresh_views_while_streaming(spark, small_tables, refresh_seconds=1).collect()}
    assert set(sizes) == set(serving.VIEW_NAMES)
    edits = brute.message_edits(small_tables)
    closed_sites = brute.closed(brute.site_rollup(edits), edits)
    day_start = dt.datetime(2026, 3, 4, 6)
    assert sizes["minute_trend"] == 2 * len({r[0] for r in closed_sites if r[0] >= day_start})


def test_processor_ends_when_either_stream_stops(spark, small_tables):
    from editflow.session import new_workspace
    from editflow.sources import tables
    from editflow.streaming.rollup_stream import await_any

    root = new_workspace(spark, "processor")
    messages = tables.read_table_stream(spark, small_tables, "edit_messages")
    bounded = start_rollup_stream(spark, messages, "domain", f"{root}/site", f"{root}/cp-site",
                                  {"availableNow": True}, state_partitions=2)
    live = start_rollup_stream(spark, messages, "page", f"{root}/page", f"{root}/cp-page",
                               {"processingTime": "1 second"}, state_partitions=2)
    stopped = await_any(spark, [bounded, live])
    assert stopped.id == bounded.id
    assert not live.isActive
