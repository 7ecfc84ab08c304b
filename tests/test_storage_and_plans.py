"""Hour-partitioned storage and the physical plans of the main jobs."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from editflow import schemas
from editflow.plans import messages, serving, storage
from editflow.session import shared_root
from editflow.sources.rollup_store import DOMAIN_CLUSTER, HourTable, list_hour_keys, read_hour_table
from editflow.sources import commits, tables

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 5, 6, tzinfo=UTC)


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_lookback_prunes_hour_partitions(spark, small_tables):
    table = storage.store_site_minutes(spark, small_tables)
    since = AS_OF - dt.timedelta(hours=1)
    frame = table.read(spark, since=since)
    plan = _plan(frame)
    assert "PartitionFilters: [isnotnull(window_hour" in plan and "2026-03-05-05" in plan
    assert {r["window_hour"] for r in frame.collect()} <= {"2026-03-05-05", "2026-03-05-06"}


def test_empty_or_missing_table_reads_with_fixed_schema(spark):
    path = f"{shared_root(spark)}/tests/missing-{uuid.uuid4().hex[:8]}"
    frame = read_hour_table(spark, path, schemas.DOMAIN_ROLLUP, since=AS_OF)
    assert frame.count() == 0 and frame.columns == schemas.DOMAIN_ROLLUP.fieldNames() + ["window_hour"]


def test_expiry_removes_whole_old_hours_and_is_repeatable(spark, small_tables):
    table = storage.store_site_minutes(spark, small_tables)
    before = list_hour_keys(spark, table.path)
    removed = table.expire(spark, AS_OF, "3 days")
    cutoff = AS_OF - dt.timedelta(days=3)
    assert removed and all(
        dt.datetime.strptime(k, "%Y-%m-%d-%H").replace(tzinfo=UTC) + dt.timedelta(hours=1) <= cutoff for k in removed
    )
    assert list_hour_keys(spark, table.path) == sorted(set(before) - set(removed))
    assert table.expire(spark, AS_OF, "3 days") == []
    assert spark.read.parquet(table.path).where(f"window_hour in ({','.join(repr(k) for k in removed)})").count() == 0


def test_any_session_expires_tables_of_this_run_and_none_of_an_earlier_one(spark, small_tables, monkeypatch):
    written = storage.store_site_minutes(spark, small_tables)
    other = HourTable(written.path, schemas.DOMAIN_ROLLUP, DOMAIN_CLUSTER)
    before = list_hour_keys(spark, written.path)
    with monkeypatch.context() as patch:
        patch.setattr(commits, "_made", set())  # as after a restart of the program
        with pytest.raises(PermissionError):
            other.expire(spark, AS_OF)
    assert list_hour_keys(spark, written.path) == before
    assert other.expire(spark.newSession(), AS_OF)


def test_layout_keeps_microsecond_timestamps(spark, small_tables):
    import pyarrow.parquet as pq
    import glob

    table = storage.store_site_minutes(spark, small_tables)
    local = table.path.replace("file:", "")
    files = glob.glob(f"{local}/write=*/window_hour=*/*.parquet")
    field = pq.read_schema(files[0]).field("window_start")
    assert str(field.type) == "timestamp[us, tz=UTC]"


def test_scans_prune_columns_and_push_filters(spark, small_tables):
    plan = _plan(serving.editor_totals(spark, small_tables))
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan
    assert "ReadSchema: struct<window_start:timestamp,bot_edits:bigint,human_edits:bigint>" in plan
    rollup_plan = _plan(messages.roll_up_topic_by_site(spark, small_tables))
    assert "ReadSchema: struct<value:binary>" in rollup_plan


def test_top_k_plans_limit_before_the_shuffle(spark, small_tables):
    assert "TakeOrderedAndProject" in _plan(serving.top_hot_pages(spark, small_tables))
    per_site = _plan(serving.top_pages_per_site(spark, small_tables))
    assert per_site.count("WindowGroupLimit") >= 1
    rollup = _plan(messages.roll_up_topic_by_site(spark, small_tables))
    assert rollup.count("HashAggregate") >= 2


def test_no_python_evaluation_in_jobs(spark, small_tables):
    for frame in (messages.roll_up_topic_hot_pages(spark, small_tables), serving.top_sites(spark, small_tables),
                  tables.feed_lines(spark, small_tables)):
        plan = _plan(frame)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_expiry_keeps_rows_without_an_hour(spark):
    from editflow.session import new_workspace

    # Made-up rollup rows: one old hour, one recent hour and one row without a window.
    rows = [
        (dt.datetime(2026, 3, 1, 0, 5), dt.datetime(2026, 3, 1, 0, 6), "en", 3, 1, 2),
        (dt.datetime(2026, 3, 5, 5, 5), dt.datetime(2026, 3, 5, 5, 6), "en", 2, 1, 1),
        (None, None, "de", 1, 0, 1),
    ]
    frame = spark.createDataFrame(rows, schemas.DOMAIN_ROLLUP)
    table = HourTable(new_workspace(spark, "null-hour"), schemas.DOMAIN_ROLLUP, DOMAIN_CLUSTER).write(spark, frame)
    assert table.expire(spark, AS_OF, "3 days") == ["2026-03-01-00"]
    left = sorted((r["server_name"], r["window_hour"]) for r in table.read(spark).collect())
    assert left == [("de", None), ("en", "2026-03-05-05")]


def test_a_repeated_backfill_adds_nothing(spark, small_tables):
    table = storage.store_site_minutes(spark, small_tables)
    before = table.read(spark).count()
    table.write(spark, tables.domain_minutes(spark, small_tables))
    assert table.read(spark).count() == before > 0


def test_condensed_and_remaining_minutes_add_up_and_a_second_run_changes_nothing(spark, small_tables):
    from editflow.session import new_workspace

    minutes = storage.store_site_minutes(spark, small_tables)
    hours = HourTable(new_workspace(spark, "hours"), schemas.SITE_HOURS, DOMAIN_CLUSTER)
    total = minutes.read(spark).agg({"total_edits": "sum"}).first()[0]
    seen = []
    for _ in range(2):
        storage.condense_expiring_hours(spark, minutes, hours, AS_OF)
        seen.append([t.read(spark).agg({"total_edits": "sum"}).first()[0] for t in (hours, minutes)])
    assert seen[0] == seen[1] and sum(seen[0]) == total and min(seen[0]) > 0


def test_lookback_on_a_stored_table_writes_nothing(spark, small_tables, monkeypatch):
    path = storage.store_site_minutes(spark, small_tables).path
    expected = storage.site_minutes_lookback(spark, small_tables).count()
    monkeypatch.setattr(HourTable, "write", None)
    assert storage.site_minutes_lookback(spark, small_tables, path=path).count() == expected


def test_rollup_decodes_only_the_fields_it_counts(spark, small_tables):
    plan = _plan(messages.roll_up_topic_by_site(spark, small_tables))
    assert "server_name" in plan and "title" not in plan and "user" not in plan
