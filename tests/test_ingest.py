"""Feed ingest and message decoding against the brute-force brute."""

from __future__ import annotations

import pytest

from editflow.operators import ingest
from editflow.operators.decode import parse_edits
from editflow.plans import feed, messages, streams
from tests import brute_force as brute
from tests.helpers import assert_same_rows

FOLDERS = ["small_tables", "odd_tables"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_payloads_and_validity(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(brute.payloads(tables_dir), feed.extract_feed_payloads(spark, tables_dir).collect())
    assert_same_rows(brute.valid_payloads(tables_dir), feed.keep_valid_payloads(spark, tables_dir).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_article_edits_and_count(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = [
        (e["line_no"], e["server_name"], e["type"], e["title"], e["user"], e["bot"], e["timestamp"])
        for e in brute.article_edits(tables_dir)
    ]
    assert_same_rows(expected, feed.select_feed_article_edits(spark, tables_dir).collect())
    assert feed.count_admitted_edits(spark, tables_dir).collect()[0]["n"] == len(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyed_messages_round_trip(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = [
        (e["line_no"], e["server_name"], e["fields"], e["title"], e["timestamp"])
        for e in brute.article_edits(tables_dir)
    ]
    assert_same_rows(expected, feed.form_keyed_messages(spark, tables_dir).collect())


def _ingest_rows(tables_dir):
    return [
        (e["line_no"], e["server_name"], e["server_name"], e["title"], e["user"], e["bot"],
         e["timestamp"], e["fields"])
        for e in brute.article_edits(tables_dir)
    ]


def test_feed_ingest_writes_keyed_messages(spark, odd_tables):
    assert_same_rows(_ingest_rows(odd_tables), feed.ingest_feed(spark, odd_tables).collect())


def test_feed_ingest_stream_survives_restarts(spark, odd_tables):
    result = streams.ingest_feed_stream(spark, odd_tables, parts=3)
    assert_same_rows(_ingest_rows(odd_tables), result.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_parsed_edits(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = [
        (e["partition"], e["offset"], e["server_name"], e["type"], e["bot"], e["title"], e["user"],
         e["timestamp"], brute.to_time(e["timestamp"]) if e["timestamp"] is not None else None)
        for e in brute.message_edits(tables_dir)
    ]
    assert_same_rows(expected, messages.parse_topic_edits(spark, tables_dir).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_rollups(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    edits = brute.message_edits(tables_dir)
    assert_same_rows(brute.site_rollup(edits), messages.roll_up_topic_by_site(spark, tables_dir).collect())
    assert_same_rows(brute.page_rollup(edits), messages.roll_up_topic_hot_pages(spark, tables_dir).collect())
    assert_same_rows(brute.page_rollup(edits, 1), messages.count_topic_page_minutes(spark, tables_dir).collect())
    feed_edits = brute.article_edits(tables_dir)
    assert_same_rows(brute.site_rollup(feed_edits), feed.roll_up_feed_by_site(spark, tables_dir).collect())
    assert_same_rows(brute.page_rollup(feed_edits), feed.roll_up_feed_hot_pages(spark, tables_dir).collect())


# Made-up payloads for the test, each a variation of one article edit.
BASE = ('{"server_name":"en.openpedia.example","type":"edit","namespace":0,"bot":false,'
        '"title":"A_b","user":"u1","timestamp":1704067210}')
PAYLOAD_CASES = [
    (BASE, True),
    # Only a bare number may be rejected for such a word, not a string with escapes.
    (BASE[:-1] + r',"c":"<a href=\"/wiki/INF\">INF</a>"}', True),
    (BASE[:-1] + r',"c":"say \"INFO\" now \\"}', True),
    (BASE[:-1] + r',"c":"\\","n":+Infinity}', False),
    (BASE[:-1] + r',"c":"\"","n":-INF}', False),
    (BASE[:-1] + ',"comment":"x"}', True),
    ('{"server_name":"en.openpedia.example","type":"edit","namespace":0}', True),
    (BASE.replace("en.openpedia.example", "en.openpedia.example.mirror.test"), True),
    (BASE.replace("en.openpedia.example", "EN.OPENPEDIA.EXAMPLE"), False),
    (BASE.replace("en.openpedia.example", "commons.openmedia.example"), False),
    (BASE.replace('"server_name":"en.openpedia.example",', ""), False),
    (BASE.replace('"en.openpedia.example"', '""'), False),
    (BASE.replace('"edit"', '"new"'), False),
    (BASE.replace('"namespace":0', '"namespace":1'), False),
    (BASE.replace('"namespace":0', '"namespace":"0"'), False),
    (BASE.replace('"namespace":0,', ""), False),
    (BASE.replace('"namespace":0', '"namespace":0.0'), True),
    (BASE.replace('"namespace":0', '"namespace":false'), True),
    (BASE.replace('"bot":false', '"bot":NaN'), True),
    (BASE.replace('"bot":false', '"bot":-Infinity'), True),
    (BASE.replace('"bot":false', '"bot":+Infinity'), False),
    (BASE.replace('"bot":false', '"bot":-INF'), False),
    (BASE.replace('"A_b"', '"INF +Infinity"'), True),
    (BASE[:-1] + ',"type":"log"}', False),
    ('{"type":"log",' + BASE[1:], True),
    (BASE + " trailing", False),
    (BASE + "}", False),
    (BASE + "]", False),
    ("  " + BASE + "  ", True),
    (BASE[:40], False),
    (BASE.replace('"', "'"), False),
    ("[1]", False),
    ("null", False),
    ("{}", False),
]


def test_admission_rules_on_made_up_payloads(spark):
    rows = [(i, text) for i, (text, _) in enumerate(PAYLOAD_CASES)]
    payloads = spark.createDataFrame(rows, "line_no long, payload string")
    admitted = {r["line_no"] for r in ingest.admitted_changes(payloads).collect()}
    expected = {i for i, (text, ok) in enumerate(PAYLOAD_CASES) if ok}
    assert admitted == expected
    python_view = {i for i, (text, _) in enumerate(PAYLOAD_CASES)
                   if (o := brute.one_object(text)) is not None and brute.is_article_edit(o)}
    assert admitted == python_view


def test_wrongly_typed_fields_are_null_and_others_survive(spark):
    # Made-up message values for the test; the last one is not valid UTF-8.
    values = [
        b'{"server_name":"en.openpedia.example","bot":"true","timestamp":"17","title":5,"user":"u"}',
        b'{"Server_name":"en.openpedia.example","bot":true,"timestamp":1704067210}',
        b"[1]",
        None,
        b'{"title":"\xff\xfe"}',
    ]
    frame = spark.createDataFrame([(v,) for v in values], "value binary")
    rows = parse_edits(frame).collect()
    assert (rows[0]["server_name"], rows[0]["bot"], rows[0]["timestamp"], rows[0]["title"], rows[0]["user"]) == (
        "en.openpedia.example", None, None, None, "u")
    assert (rows[1]["server_name"], rows[1]["bot"], rows[1]["timestamp"]) == (None, True, 1704067210)
    for row in rows[2:]:
        assert all(row[name] is None for name in ("server_name", "type", "bot", "title", "user", "timestamp"))
    assert rows[1]["event_time"] is not None and rows[0]["event_time"] is None


def test_decoding_stays_in_the_jvm(spark, small_tables):
    plan = messages.roll_up_topic_by_site(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_segment_publish_is_exactly_once(spark, small_tables):
    from editflow.session import new_workspace
    from editflow.sources.topic import MessageFolder

    topic = MessageFolder(new_workspace(spark, "segments") + "/topic")
    records = spark.read.parquet(f"{small_tables}/edit_messages.parquet")
    assert topic.write_segment(spark, records, 7) is True
    before = set(spark.read.schema(topic.read_schema).parquet(topic.path).inputFiles())
    assert topic.write_segment(spark, records.limit(3), 7) is False
    after = set(spark.read.schema(topic.read_schema).parquet(topic.path).inputFiles())
    assert before == after
    assert topic.read(spark).count() == records.count()


def test_ingest_stream_crash_after_publish_repeats_nothing(spark, odd_tables):
    from pyspark.errors import StreamingQueryException

    from editflow.session import new_workspace
    from editflow.sources import tables
    from editflow.sources.topic import MessageFolder
    from editflow.streaming.ingest_stream import start_feed_ingest_stream
    from editflow.streaming.rollup_stream import await_all

    root = new_workspace(spark, "ingest-crash")
    topic = MessageFolder(f"{root}/topic")

    def crash(batch_id):
        raise RuntimeError(f"stopped after publishing batch {batch_id}")

    def run(after_write=None):
        lines = tables.read_table_stream(spark, odd_tables, "feed_lines")
        query = start_feed_ingest_stream(spark, lines, topic, f"{root}/cp", {"availableNow": True}, after_write)
        await_all(spark, [query])

    with pytest.raises(StreamingQueryException):
        run(after_write=crash)
    run()
    got = topic.read(spark).select("line_no").collect()
    assert sorted(r["line_no"] for r in got) == sorted(e["line_no"] for e in brute.article_edits(odd_tables))


def test_published_messages_keep_one_partition_per_site(spark, odd_tables):
    from pyspark.sql import functions as F

    from editflow.session import new_workspace
    from editflow.sources.topic import MessageFolder

    topic = MessageFolder(new_workspace(spark, "keyed") + "/topic")
    changes = ingest.admitted_changes(ingest.feed_payloads(spark.read.parquet(f"{odd_tables}/feed_lines.parquet")))
    published = topic.publish(spark, ingest.to_messages(changes))
    records = topic.read(spark)
    assert published == records.count() == len(brute.article_edits(odd_tables))
    spread = records.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1")
    assert spread.count() == 0
    assert records.select("partition").distinct().count() > 1


def test_text_captures_may_overlap_and_be_loaded_twice(spark, odd_tables):
    from editflow.plans import feed
    from editflow.session import new_workspace
    from editflow.sources import tables

    root = new_workspace(spark, "capture")
    lines = tables.feed_lines(spark, odd_tables)
    lines.select("value").write.text(f"{root}/capture")
    expected = {}
    for edit in brute.article_edits(odd_tables):
        change_id = brute.typed(brute.one_object(edit["payload"]), "id", int)
        expected[edit["payload"]] = (change_id, *(edit[c] for c in ("server_name", "title", "user", "bot", "timestamp")))
    feed.load_text_capture(spark, lines.limit(200), f"{root}/history")
    for _ in range(2):
        history = feed.load_text_capture(spark, tables.text_lines(spark, f"{root}/capture"), f"{root}/history")
        assert_same_rows(expected.values(), history.drop("event_time").collect())


def test_each_message_is_decoded_to_text_once(spark, small_tables):
    edits = parse_edits(spark.read.parquet(f"{small_tables}/edit_messages.parquet"))
    plan = edits._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cast(value#") == 1
