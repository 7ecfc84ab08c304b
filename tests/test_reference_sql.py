"""Jobs that SQL can state exactly, compared with their DuckDB reference statements."""

from __future__ import annotations

import pytest

from editflow.plans import archive, serving, storage
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (serving.editor_totals, serving.EDITOR_TOTALS_SQL),
    (serving.editor_share, serving.EDITOR_SHARE_SQL),
    (serving.site_totals, serving.DOMAIN_TOTALS_SQL),
    (serving.top_sites, serving.TOP_DOMAINS_SQL),
    (serving.top_sites_by_editor, serving.TOP_DOMAINS_BY_EDITOR_SQL),
    (serving.minute_trend, serving.EDIT_TREND_SQL),
    (serving.minute_trend_by_editor, serving.EDIT_TREND_BY_EDITOR_SQL),
    (serving.hot_page_totals, serving.PAGE_TOTALS_SQL),
    (serving.top_hot_pages, serving.TOP_PAGES_SQL),
    (serving.top_pages_per_site, serving.TOP_PAGES_PER_DOMAIN_SQL),
    (serving.sites_with_hot_pages, serving.TRENDING_DOMAINS_SQL),
    (serving.site_leaderboard, serving.DOMAIN_LEADERBOARD_SQL),
    (serving.editor_share_per_site, serving.SITE_EDITOR_SHARE_SQL),
    (serving.activity_gaps_per_site, serving.SITE_ACTIVITY_GAPS_SQL),
    (serving.page_bursts, serving.PAGE_EDIT_BURSTS_SQL),
    (serving.bot_share_trend_per_site, serving.SITE_BOT_SHARE_TREND_SQL),
    (serving.hot_page_spans, serving.HOT_PAGE_FIRST_SEEN_SQL),
    (serving.traffic_change_per_site, serving.SITE_TRAFFIC_CHANGE_SQL),
    (storage.site_minutes_layout, storage.DOMAIN_ROLLUP_LAYOUT_SQL),
    (storage.page_minutes_layout, storage.PAGE_ROLLUP_LAYOUT_SQL),
    (storage.site_minutes_lookback, storage.STORED_ROLLUP_LOOKBACK_SQL),
    (storage.page_minutes_lookback, storage.STORED_PAGE_LOOKBACK_SQL),
    (storage.expire_site_minutes, storage.ROLLUP_RETENTION_SQL),
    (storage.expire_page_minutes, storage.PAGE_ROLLUP_RETENTION_SQL),
    (storage.condense_site_history, storage.HOURLY_SITE_HISTORY_SQL),
    (archive.select_archive_edits, archive.ARCHIVE_ARTICLE_EDITS_SQL),
    (archive.backfill_site_rollup, archive.ARCHIVE_DOMAIN_ROLLUP_SQL),
    (archive.backfill_page_rollup, archive.ARCHIVE_PAGE_ROLLUP_SQL),
    (archive.archive_edit_trend, archive.ARCHIVE_EDIT_TREND_SQL),
    (archive.archive_top_pages_per_site, archive.ARCHIVE_TOP_PAGES_PER_DOMAIN_SQL),
    (archive.count_active_editors, archive.ACTIVE_EDITORS_SQL),
    (archive.find_editor_sessions, archive.EDITOR_SESSIONS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["medium_tables", "odd_tables"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    expected = duckdb_rows(tables_dir, sql)
    result = job(spark, tables_dir)
    assert_same_rows(expected, [tuple(row) for row in result.collect()])
