"""Session helpers: temporary settings, the shared work folder, written intermediates."""

from __future__ import annotations

import datetime as dt

from editflow.functions.time import hour_key_of, parse_instant, parse_span
from editflow.plans.common import AS_OF_SETTING, resolve_as_of
from editflow.session import materialize, new_workspace, session_conf, shared_root
from tests.helpers import assert_same_rows


def test_session_conf_restores_previous_values(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with session_conf(spark, spark__sql__shuffle__partitions="3", editflow__test__flag="on"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        assert spark.conf.get("editflow.test.flag") == "on"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("editflow.test.flag", None) is None


def test_workspaces_are_fresh_folders_below_the_shared_root(spark):
    first, second = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert first != second and first.startswith(shared_root(spark))


def test_materialize_round_trips_rows(spark):
    rows = [(1, "a", None), (2, None, 3.5), (2, None, 3.5)]
    frame = spark.createDataFrame(rows, "id long, name string, score double")
    assert_same_rows(rows, materialize(spark, frame, "roundtrip").collect())


def test_reporting_instant_resolution(spark):
    with session_conf(spark, editflow__as_of="now"):
        spark.conf.unset(AS_OF_SETTING)
        assert abs(resolve_as_of(spark) - dt.datetime.now(dt.timezone.utc)) < dt.timedelta(minutes=1)
    with session_conf(spark, editflow__as_of="2024-01-02 12:00:00"):
        assert resolve_as_of(spark) == dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc)
    assert resolve_as_of(spark, "2024-01-01 00:00:00").tzinfo is not None
    assert AS_OF_SETTING == "editflow.as_of"


def test_time_helpers():
    assert parse_span("60 minutes") == dt.timedelta(hours=1)
    assert parse_span("3 days") == dt.timedelta(days=3)
    assert hour_key_of(dt.datetime(2026, 3, 5, 6, 59, tzinfo=dt.timezone.utc)) == "2026-03-05-06"


def test_table_stored_as_a_folder_streams_in_place(spark, small_tables):
    import uuid

    from editflow.sources import tables
    from editflow.streaming.rollup_stream import await_all

    folder = new_workspace(spark, "folder-tables")
    lines = spark.read.parquet(f"{small_tables}/feed_lines.parquet")
    lines.repartition(3).write.parquet(f"{folder}/feed_lines.parquet")
    name = f"lines_{uuid.uuid4().hex[:8]}"
    query = (
        tables.read_table_stream(spark, folder, "feed_lines")
        .writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    )
    await_all(spark, [query])
    assert spark.table(name).count() == lines.count()
