"""Tables that several writers fill, merge, repair and expire; topics published in runs; records of progress."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from editflow import schemas
from editflow.operators.numbering import number_rows
from editflow.plans import repair, streams
from editflow.session import new_workspace
from editflow.sources import commits, rollup_store
from editflow.sources.rollup_store import DOMAIN_CLUSTER, HourTable
from editflow.sources.topic import MessageFolder
from editflow.streaming.progress import ProgressRecorder
from editflow.streaming.refresh import refresh_between
from editflow.streaming.rollup_stream import await_all, read_rollup_table, start_rollup_stream
from tests import brute_force as brute
from tests.helpers import as_bag, assert_same_rows

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 1, tzinfo=UTC)


def minutes(spark, *rows):
    """Made-up rollup rows: minutes after START, site, edits (all by people)."""
    at = lambda minute: START + dt.timedelta(minutes=minute)
    return spark.createDataFrame([(at(m), at(m + 1), site, n, 0, n) for m, site, n in rows], schemas.DOMAIN_ROLLUP)


def messages(spark, *seconds):
    """Made-up messages of one site, edited so many seconds after START."""
    value = lambda s: json.dumps({"server_name": "en", "title": "A", "bot": False, "timestamp": int(START.timestamp()) + s})
    rows = [(b"en", value(s).encode(), "t", 0, i, START, 0) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def new_table(spark):
    return HourTable(new_workspace(spark, "live-tables"), schemas.DOMAIN_ROLLUP, DOMAIN_CLUSTER)


def edits_by_minute(rows):
    return sorted(((r["window_start"] - START.replace(tzinfo=None)).total_seconds() // 60, r["server_name"], r["total_edits"]) for r in rows)


def data_files(table, frame):
    return defaultdict(int, {r["window_hour"]: r["n"] for r in frame.groupBy("window_hour").agg(F.count_distinct("_metadata.file_path").alias("n")).collect()})


@pytest.mark.parametrize("target_size", [2**29, 7000])
def test_merging_keeps_the_rows_and_a_replayed_batch_adds_nothing(spark, monkeypatch, target_size):
    monkeypatch.setattr(rollup_store, "MERGED_BYTES", target_size)
    table = new_table(spark)
    rows = [(7 * i % 130, f"site {i % 9}", i) for i in range(120)]
    for batch in range(4):
        table.write(spark, minutes(spark, *rows[30 * batch : 30 * batch + 30]), "stream-a", batch)
    before = table.read(spark)
    merged = table.merge_files(spark, START + dt.timedelta(hours=2, minutes=5))
    assert merged == ["2026-03-01-00", "2026-03-01-01"]
    after = data_files(table, table.read(spark))
    assert after["2026-03-01-02"] > 1
    assert after["2026-03-01-00"] == 1 if target_size > 7000 else after["2026-03-01-00"] > 1
    assert as_bag(table.read(spark).collect()) == as_bag(before.collect())  # also those who read the old files go on
    table.write(spark, minutes(spark, *rows[90:]), "stream-a", 3)
    assert table.read(spark).count() == len(rows)
    table.write(spark, minutes(spark, (5, "late", 1)), "stream-a", 4)
    assert table.read(spark).count() == len(rows) + 1
    if target_size > 7000:
        assert table.merge_files(spark, START + dt.timedelta(hours=2)) == ["2026-03-01-00"]
        assert table.merge_files(spark, START + dt.timedelta(hours=2)) == []


def test_a_writer_that_comes_second_builds_on_the_first(spark):
    table = new_table(spark)
    table.write(spark, minutes(spark, (0, "en", 1)), "stream-a", 0)
    asked = []

    def change(snapshot):
        if not asked:  # another job commits in between
            HourTable(table.path, table.schema, table.cluster_by).write(spark, minutes(spark, (1, "en", 2)), "backfill")
        asked.append(snapshot)
        return commits.Snapshot(folders=snapshot.folders, progress={**snapshot.progress, "own": 1})

    assert commits.commit(spark, table.path, change)
    assert len(asked) == 2 and table.read(spark).count() == 2
    assert commits.latest_snapshot(spark, table.path).progress == {"stream-a": 0, "backfill": 0, "own": 1}


def test_a_stream_that_starts_over_replaces_only_what_streams_have_stored(spark):
    table = new_table(spark)
    table.write(spark, minutes(spark, (1, "old", 5)))
    table.write(spark, minutes(spark, (1, "en", 2), (2, "en", 3), (70, "en", 4)), "stream-a", 7)
    for _ in range(2):
        table.write(spark, minutes(spark, (2, "en", 9), (2, "de", 1)), "stream-b", 0, supersedes="stream-")
    assert edits_by_minute(table.read(spark).collect()) == [
        (1, "en", 2), (1, "old", 5), (2, "de", 1), (2, "en", 9), (70, "en", 4)
    ]


def test_repair_raises_short_minutes_and_leaves_other_hours_alone(spark):
    table = new_table(spark)
    table.write(spark, minutes(spark, (0, "en", 1), (1, "en", 5), (61, "en", 1)))
    found = messages(spark, 3, 4, 70, 140, 3660, 3725, 3790)
    untouched = {f for f in commits.latest_snapshot(spark, table.path).folders if f.endswith("-01")}
    rows = repair.repair_rollup(spark, found, table.path, "domain").collect()
    # Minute 0 had one of two edits and minute 2 none; minute 1 has more than the topic still holds.
    assert sorted((m, n) for m, _, n in edits_by_minute(rows)) == [(0, 2), (1, 5), (2, 1), (61, 1)]
    assert sorted(r["recovered_edits"] for r in rows) == [0, 0, 1, 1]
    after = commits.latest_snapshot(spark, table.path)
    assert untouched <= set(after.folders)
    assert {r["recovered_edits"] for r in repair.repair_rollup(spark, found, table.path, "domain").collect()} == {0}
    assert commits.latest_snapshot(spark, table.path) == after


def test_repair_brings_back_what_the_page_stream_dropped(spark):
    root = new_workspace(spark, "page-repair")
    topic = MessageFolder(f"{root}/topic")
    parts = [messages(spark, 1, 200), messages(spark, 5, 7, 400)]
    for part in parts:
        topic.append(spark, part)
        await_all(spark, [start_rollup_stream(spark, topic.read_stream(spark), "page", f"{root}/page", f"{root}/cp", {"availableNow": True})])
    assert read_rollup_table(spark, f"{root}/page", "page").count() == 0
    rows = repair.repair_rollup(spark, parts[0].unionAll(parts[1]), f"{root}/page", "page").collect()
    assert [(r["edit_count"], r["recovered_edits"]) for r in rows] == [(3, 3)]


def test_numbers_have_no_gap_whatever_the_tasks(spark):
    rows = spark.range(500).select("id", (F.col("id") % 3).alias("part")).repartition(7)
    numbered, counts = number_rows(spark, rows, ["id"], within=("part",))
    assert counts == {(0,): 167, (1,): 167, (2,): 166}
    assert all(r["number"] == r["id"] // 3 for r in numbered.collect())


def test_offsets_continue_over_runs_and_a_repeated_run_adds_nothing(spark):
    topic = MessageFolder(new_workspace(spark, "offsets"), partitions=3)
    keyed = lambda numbers: spark.createDataFrame([(n, f"site {n % 5}".encode(), b"{}") for n in numbers], "line_no long, key binary, value binary")
    assert [topic.publish(spark, keyed(range(a, b)), run) for run, (a, b) in enumerate([(0, 40), (40, 41), (41, 41), (41, 90)])] == [40, 1, 0, 49]
    assert topic.publish(spark, keyed(range(41, 90)), 3) == 0
    by_partition = defaultdict(list)
    for row in topic.read(spark).orderBy("line_no").collect():
        by_partition[row["partition"]].append(row["offset"])
    assert len(by_partition) > 1 and all(offsets == list(range(len(offsets))) for offsets in by_partition.values())
    # Messages that came with offsets of their own are followed without a repeat.
    topic.append(spark, topic.read(spark).limit(1).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(500)))
    assert topic.next_offsets(spark)[0] == 501


def test_recorded_progress_finds_every_late_edit(spark):
    root = new_workspace(spark, "progress")
    topic, recorder = MessageFolder(f"{root}/topic"), ProgressRecorder(spark, f"{root}/log")
    spark.streams.addListener(recorder)
    try:
        for run, seconds in enumerate([(10, 20, 200), (15, 16, 30, 130, 170), (500,)]):
            topic.append(spark, messages(spark, *seconds))
            query = start_rollup_stream(spark, topic.read_stream(spark), "domain", f"{root}/site", f"{root}/cp", {"availableNow": True})
            await_all(spark, [query])
            recorder.record_run(query, str(run), f"{root}/site", f"{root}/cp")
    finally:
        spark.streams.removeListener(recorder)
    rows = [(r["name"], r["messages"], r["late_edits"], r["written_windows"], r["open_windows"]) for r in recorder.report().orderBy("name").collect()]
    # The first run leaves the watermark at 140 seconds: minutes 0 and 1 are closed, minute 2 is open.
    assert rows == [("0", 3, 0, 1, 1), ("1", 5, 3, 0, 2), ("2", 1, 0, 2, 1)]
    assert recorder.batches().agg(F.sum("dropped_rows")).first()[0] > 0


def test_an_old_last_hour_fades_out_without_new_edits(spark):
    sites = minutes(spark, (0, "en", 3), (2, "en", 4))
    pages = spark.createDataFrame([(START, START, "en", "A", 2)], schemas.PAGE_ROLLUP)
    hour = dt.timedelta(hours=1)
    rows = refresh_between(spark, sites, pages, START + hour, START + hour + dt.timedelta(minutes=3), new_workspace(spark, "clock")).collect()
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["refreshed_at"]):
        found[row["view"]].append((row["row_count"], row["edits"]))
    assert found["editor_totals"] == [(1, 7), (1, 4), (1, 4), (1, 0)]
    assert found["top_domains"] == [(1, 7), (1, 4), (1, 4), (0, 0)]
    assert found["edit_trend"] == [(2, 7)] * 4
    assert found["top_pages"] == found["top_pages_per_domain"] == [(1, 2), (0, 0), (0, 0), (0, 0)]


def test_a_failed_refresh_stops_both_streams(spark, small_tables, monkeypatch):
    def fail(*args):
        raise OSError("no space for results")

    monkeypatch.setattr(streams, "write_serving_results", fail)
    with pytest.raises(OSError, match="no space"):
        streams.refresh_views_while_streaming(spark, small_tables, refresh_seconds=0.1)
    assert not spark.streams.active


def test_each_message_of_the_feed_is_published_once(spark, odd_tables):
    rows = streams.ingest_feed_stream(spark, odd_tables).collect()
    assert_same_rows([(e["line_no"],) for e in brute.article_edits(odd_tables)], [(r["line_no"],) for r in rows])


def test_a_consumer_reads_by_offset_and_resumes_with_the_next_message(spark):
    from editflow.sources.topic_source import TopicSource

    spark.dataSource.register(TopicSource)
    topic = MessageFolder(new_workspace(spark, "by-offset"), partitions=3)
    keyed = lambda numbers: spark.createDataFrame([(n, f"site {n % 5}".encode(), b"%d" % n) for n in numbers], "line_no long, key binary, value binary")
    seen = defaultdict(list)

    def consume(name):
        reader = spark.readStream.format("message_folder").option("path", topic.path).option("startingOffsets", name)
        query = (
            reader.load().writeStream.option("checkpointLocation", f"{topic.path}-{name}")
            .foreachBatch(lambda batch, _: seen[name].append(sorted(int(r["value"]) for r in batch.collect())))
            .trigger(availableNow=True).start()
        )
        await_all(spark, [query])

    topic.publish(spark, keyed(range(10)))
    consume("earliest")
    consume("latest")
    for start in (10, 20):
        topic.publish(spark, keyed(range(start, start + 10)))
    for name in ("earliest", "latest", "latest"):
        consume(name)
    read = {name: [numbers for numbers in batches if numbers] for name, batches in seen.items()}
    assert read == {"earliest": [list(range(10)), list(range(10, 30))], "latest": [list(range(10, 30))]}
