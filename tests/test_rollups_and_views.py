"""Rollup and serving rules on small made-up rows."""

from __future__ import annotations

import datetime as dt

from editflow import schemas
from editflow.operators import editors, rollups, views
from editflow.operators.decode import with_event_time
from tests import brute_force as brute
from tests.helpers import assert_same_rows

UTC = dt.timezone.utc
BASE = 1704067200


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_minute_rollups_count_bots_humans_and_unknown(spark):
    # (second, site, title, bot): made-up edits around two minute boundaries.
    rows = [
        (0, "en", "A", True), (30, "en", "A", False), (59, "en", "A", None), (59, "en", "B", False),
        (60, "en", "A", False), (61, "de", "A", True), (62, "de", "A", True),
        (70, "de", None, False), (71, "de", None, False), (125, None, "C", False), (None, "en", "A", False),
    ]
    edits = with_event_time(spark.createDataFrame(
        [(None if s is None else BASE + s, site, title, bot) for s, site, title, bot in rows],
        "timestamp long, server_name string, title string, bot boolean",
    ))
    m = lambda s: dt.datetime.fromtimestamp(BASE + s, UTC).replace(tzinfo=None)
    assert_same_rows(
        [(m(0), m(60), "en", 4, 1, 2), (m(60), m(120), "en", 1, 0, 1),
         (m(60), m(120), "de", 4, 2, 2), (m(120), m(180), None, 1, 0, 1)],
        rollups.domain_rollup(edits).collect(),
    )
    assert_same_rows(
        [(m(0), m(60), "en", "A", 3), (m(60), m(120), "de", "A", 2), (m(60), m(120), "de", None, 2)],
        rollups.page_rollup(edits).collect(),
    )


AS_OF = t("2024-01-02 12:00:00")


def _sites(spark, rows):
    data = [(t(s), t(s) + dt.timedelta(minutes=1), site, total, bot, human) for s, site, total, bot, human in rows]
    return spark.createDataFrame(data, schemas.DOMAIN_ROLLUP)


SITE_ROWS = [
    ("2024-01-01 11:59:00", "en", 9, 4, 5),   # outside 24 hours
    ("2024-01-01 12:00:00", "en", 3, 1, 2),   # on the 24-hour cutoff
    ("2024-01-02 10:59:00", "en", 7, 3, 4),   # outside 60 minutes
    ("2024-01-02 11:00:00", "en", 10, 1, 2),  # on the cutoff; seven unknown-flag edits
    ("2024-01-02 11:00:00", "de", 4, 0, 4),   # ties with fr
    ("2024-01-02 11:30:00", "fr", 4, 3, 1),
    ("2024-01-02 12:05:00", "pl", 1, 1, 0),   # in the future, still included
]


def test_last_hour_totals_share_and_ranking(spark):
    sites = _sites(spark, SITE_ROWS)
    assert views.editor_totals(sites, AS_OF).collect()[0].asDict() == {"total_bot_edits": 5, "total_human_edits": 7}
    share = {r["editor"]: (r["edits"], round(r["pct"], 2)) for r in views.editor_share(views.editor_totals(sites, AS_OF)).collect()}
    assert share == {"Bots": (5, 41.67), "Humans": (7, 58.33)}
    top = views.top_domains(views.domain_totals(sites, AS_OF)).collect()
    assert [(r["server_name"], r["rank"]) for r in top] == [("de", 1), ("fr", 2), ("en", 3), ("pl", 4)]
    long = views.top_domains_by_editor(views.top_domains(views.domain_totals(sites, AS_OF))).collect()
    assert ("pl", "Humans", 0, 4) in [tuple(r) for r in long] and len(long) == 8


def test_trend_is_per_minute_and_in_time_order(spark):
    trend = views.edit_trend(_sites(spark, SITE_ROWS), AS_OF).collect()
    assert [r["window_start"] for r in trend] == sorted(r["window_start"] for r in trend)
    assert len(trend) == 5
    assert (trend[2]["total_bot_edits"], trend[2]["total_human_edits"]) == (1, 6)
    long = views.edit_trend_by_editor(views.edit_trend(_sites(spark, SITE_ROWS), AS_OF)).collect()
    assert len(long) == 10 and long[0]["editor"] == "Bots"


def test_empty_lookback(spark):
    empty = _sites(spark, [])
    assert tuple(views.editor_totals(empty, AS_OF).collect()[0]) == (0, 0)
    assert views.editor_share(views.editor_totals(empty, AS_OF)).count() == 0
    assert views.top_domains(views.domain_totals(empty, AS_OF)).count() == 0
    assert views.edit_trend(empty, AS_OF).count() == 0


PAGE_ROWS = [
    ("2024-01-02 10:59:00", "en", "Old", 50),
    ("2024-01-02 11:00:00", "en", "A_b", 2),
    ("2024-01-02 11:10:00", "en", "A_b", 3),
    ("2024-01-02 11:10:00", "en", "A b", 4),
    ("2024-01-02 11:20:00", "de", "A_b", 5),
    ("2024-01-02 11:20:00", "de", "Z", 2),
]


def test_hot_pages(spark):
    data = [(t(s), t(s) + dt.timedelta(minutes=1), site, title, n) for s, site, title, n in PAGE_ROWS]
    pages = spark.createDataFrame(data, schemas.PAGE_ROLLUP)
    totals = views.page_totals(pages, AS_OF)
    top = [tuple(r) for r in views.top_pages(totals).collect()]
    assert top == [(1, "de", "A_b", 5, "A b"), (2, "en", "A_b", 5, "A b"), (3, "en", "A b", 4, "A b")]
    per_site = [tuple(r) for r in views.rank_pages_in_domain(totals, k=1).collect()]
    assert sorted(per_site) == [("de", "A_b", 5, 1), ("en", "A_b", 5, 1)]
    assert [r["server_name"] for r in views.trending_domains(totals).collect()] == ["de", "en"]
    board = [tuple(r) for r in views.domain_leaderboard(pages, AS_OF, "en").collect()]
    assert board == [(1, "A_b", "A b", 5), (2, "A b", "A b", 4)]


def test_dashboard_refresh_writes_the_five_views(spark, small_tables):
    from editflow.plans import serving
    from editflow.session import new_workspace

    out = new_workspace(spark, "dashboard-test")
    summary = {r["view"]: r["rows"] for r in serving.refresh_dashboard(spark, small_tables, out_dir=out).collect()}
    assert set(summary) == set(serving.VIEW_NAMES)
    assert summary["top_pages_per_site"] == serving.top_pages_per_site(spark, small_tables).count()
    assert summary["minute_trend"] == serving.minute_trend_by_editor(spark, small_tables).count()
    written = serving.read_latest_view(spark, out, "top_sites").collect()
    assert sorted(map(tuple, written)) == sorted(map(tuple, serving.top_sites_by_editor(spark, small_tables).collect()))
    earlier = serving.refresh_dashboard(spark, small_tables, as_of="2026-03-05 05:00:00", out_dir=out)
    assert earlier.count() == 5
    assert sorted(map(tuple, serving.read_latest_view(spark, out, "top_sites").collect())) == sorted(map(tuple, written))


def test_stream_sink_with_another_format(spark, small_tables):
    from editflow.sources.topic import MessageFolder
    from editflow.streaming.rollup_stream import await_all, start_rollup_stream
    from editflow.session import new_workspace

    root = new_workspace(spark, "json-sink")
    topic = MessageFolder(f"{root}/topic")
    topic.append(spark, spark.read.parquet(f"{small_tables}/edit_messages.parquet"))
    query = start_rollup_stream(spark, topic.read_stream(spark), "domain", f"{root}/json", f"{root}/cp",
                                {"availableNow": True}, state_partitions=2, sink_format="json")
    await_all(spark, [query])
    assert spark.read.schema(schemas.DOMAIN_ROLLUP).json(f"{root}/json").count() > 0


def test_page_edit_bursts(spark):
    rows = [
        ("2024-01-02 10:30:00", "en", "A", 2),   # before the last hour: only a baseline for 11:10
        ("2024-01-02 11:10:00", "en", "A", 2),   # 2 < 3 * 2
        ("2024-01-02 11:40:00", "en", "A", 5),   # baseline 2 (10:30 is over an hour back): 5 < 6
        ("2024-01-02 11:50:00", "en", "A", 11),  # baseline mean(2, 5) = 3.5: 11 >= 10.5, a burst
        ("2024-01-02 11:30:00", "en", "B", 40),  # no earlier minute: no baseline
        ("2024-01-02 11:31:00", "en", "C", 3),
        ("2024-01-02 11:31:00", "en", "C", 3),   # repeated stored row: summed to 6
        ("2024-01-02 11:20:00", "en", "C", 2),   # 6 >= 3 * 2: a burst
    ]
    data = [(t(s), t(s) + dt.timedelta(minutes=1), site, title, n) for s, site, title, n in rows]
    pages = spark.createDataFrame(data, schemas.PAGE_ROLLUP)
    found = [(r["page_title"], r["window_start"], r["edits"], round(r["baseline"], 3))
             for r in views.page_edit_bursts(pages, AS_OF).collect()]
    assert found == [("C", naive("2024-01-02 11:31:00"), 6, 2.0), ("A", naive("2024-01-02 11:50:00"), 11, 3.5)]


def test_silence_up_to_the_reporting_instant_counts_as_a_gap(spark):
    minutes = ["2024-01-02 09:22:00", "2024-01-02 09:23:00"]
    rows = [(t(m), t(m) + dt.timedelta(minutes=1), "arz", 1, 0, 1) for m in minutes]
    sites = spark.createDataFrame(rows, schemas.DOMAIN_ROLLUP)
    (row,) = views.site_activity_gaps(sites, AS_OF, "3 hours").collect()
    silent = int((AS_OF - t(minutes[-1])).total_seconds() // 60) - 1
    assert (row["active_minutes"], row["longest_gap_minutes"]) == (2, silent)


def test_an_empty_refresh_is_the_newest_view(spark):
    from editflow.plans import serving
    from editflow.session import new_workspace

    out = new_workspace(spark, "empty-refresh")
    site = spark.createDataFrame([(t("2024-01-02 11:30:00"), t("2024-01-02 11:31:00"), "en", 2, 1, 1)], schemas.DOMAIN_ROLLUP)
    page = spark.createDataFrame([], schemas.PAGE_ROLLUP)
    serving.write_serving_results(spark, site, page, AS_OF, out)
    assert serving.read_latest_view(spark, out, "top_sites").count() == 2
    serving.write_serving_results(spark, site, page, AS_OF + dt.timedelta(days=2), out)
    assert serving.read_latest_view(spark, out, "top_sites").count() == 0


def test_editor_sessions_last_while_pauses_are_at_most_an_hour(spark):
    # (id, user, title, second, old length, new length): made-up edits; the second one is re-ingested.
    start = BASE + 1800
    rows = [
        (1, "Ada", "A", start, 10, 15), (2, "Ada", "B", start + 3600, None, 7), (2, "Ada", "B", start + 3600, None, 7),
        (3, "Ada", "A", start + 7201, 15, 12), (4, None, "A", start, 1, 2),
    ]
    edits = spark.createDataFrame(
        [("en", i, user, title, s, (old, new)) for i, user, title, s, old, new in rows],
        "server_name string, rc_id long, user string, title string, timestamp long, length struct<old: long, new: long>",
    )
    at = lambda s: dt.datetime.fromtimestamp(s, UTC)
    assert_same_rows(
        [("en", "Ada", at(start), at(start + 3600), 2, 2, 5), ("en", "Ada", at(start + 7201), at(start + 7201), 1, 1, -3)],
        [tuple(row) for row in editors.editor_sessions(with_event_time(edits)).collect()],
    )


def test_editors_behind_hot_pages(spark, small_tables):
    from editflow.plans import messages

    since = int(dt.datetime(2026, 3, 5, 5, tzinfo=dt.timezone.utc).timestamp())
    edits = {}
    every = brute.message_edits(small_tables)
    for raw, edit in zip(brute.load(small_tables, "edit_messages"), every):
        if edit["timestamp"] is not None and edit["timestamp"] >= since:
            edits[raw["value"]] = edit
    expected = []
    for site, title in {r[2:4] for r in brute.page_rollup(every) if r[0] >= brute.to_time(since)}:
        users = [e["user"] for e in edits.values() if (e["server_name"], e["title"]) == (site, title)]
        known = [u for u in users if u is not None]
        expected.append((site, title, len(users), len(set(known)), max(map(known.count, known), default=0)))
    assert expected
    assert_same_rows(expected, messages.editors_of_hot_pages(spark, small_tables).collect())
