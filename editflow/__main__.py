"""Run one ready-made job from the command line.

    python -m editflow JOB TABLES_DIR [--as-of "YYYY-MM-DD HH:MM:SS"] [--out PATH] [--show N]

``JOB`` is one of the names printed by ``python -m editflow --list``. Without ``--out`` the
first rows are shown; with it the result is written as Parquet to a new folder (an existing
one is never replaced). Master, memory and the
shared ``spark.checkpoint.dir`` come from the usual ``spark-submit`` settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from editflow.plans import archive, feed, messages, serving, storage, streams
from editflow.plans.common import AS_OF_SETTING

JOBS = {
    # Feed capture
    "feed-payloads": feed.extract_feed_payloads,
    "valid-payloads": feed.keep_valid_payloads,
    "feed-article-edits": feed.select_feed_article_edits,
    "admitted-count": feed.count_admitted_edits,
    "keyed-messages": feed.form_keyed_messages,
    "ingest-feed": feed.ingest_feed,
    "feed-site-rollup": feed.roll_up_feed_by_site,
    "feed-hot-pages": feed.roll_up_feed_hot_pages,
    "feed-top-pages-per-site": feed.feed_top_pages_per_site,
    # Message topic
    "topic-edits": messages.parse_topic_edits,
    "topic-site-rollup": messages.roll_up_topic_by_site,
    "topic-page-minutes": messages.count_topic_page_minutes,
    "topic-hot-pages": messages.roll_up_topic_hot_pages,
    "topic-editor-totals": messages.topic_editor_totals,
    "topic-top-sites": messages.topic_top_domains,
    "topic-minute-trend": messages.topic_edit_trend,
    "topic-top-pages-per-site": messages.topic_top_pages_per_site,
    "topic-hot-page-editors": messages.editors_of_hot_pages,
    # Change archive
    "archive-edits": archive.select_archive_edits,
    "archive-site-backfill": archive.backfill_site_rollup,
    "archive-page-backfill": archive.backfill_page_rollup,
    "archive-minute-trend": archive.archive_edit_trend,
    "archive-top-pages-per-site": archive.archive_top_pages_per_site,
    # Stored rollups
    "editor-totals": serving.editor_totals,
    "editor-share": serving.editor_share,
    "site-totals": serving.site_totals,
    "top-sites": serving.top_sites,
    "top-sites-by-editor": serving.top_sites_by_editor,
    "minute-trend": serving.minute_trend,
    "minute-trend-by-editor": serving.minute_trend_by_editor,
    "hot-page-totals": serving.hot_page_totals,
    "top-pages": serving.top_hot_pages,
    "top-pages-per-site": serving.top_pages_per_site,
    "sites-with-hot-pages": serving.sites_with_hot_pages,
    "site-leaderboard": serving.site_leaderboard,
    "site-editor-share": serving.editor_share_per_site,
    "site-activity-gaps": serving.activity_gaps_per_site,
    "page-edit-bursts": serving.page_bursts,
    "site-bot-share-trend": serving.bot_share_trend_per_site,
    "hot-page-first-seen": serving.hot_page_spans,
    "refresh-dashboard": serving.refresh_dashboard,
    "store-site-minutes": storage.site_minutes_layout,
    "store-page-minutes": storage.page_minutes_layout,
    "site-minutes-lookback": storage.site_minutes_lookback,
    "page-minutes-lookback": storage.page_minutes_lookback,
    "condense-site-history": storage.condense_site_history,
    # Streams over the stored topic or capture
    "stream-site-rollup": streams.stream_site_rollup,
    "stream-hot-pages": streams.stream_hot_page_rollup,
    "stream-both-rollups": streams.stream_both_rollups,
    "stream-feed-ingest": streams.ingest_feed_stream,
    "stream-live-feed": streams.run_live_feed,
    "stream-views-refresh": streams.refresh_views_while_streaming,
    "late-edit-loss": streams.late_edit_loss,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m editflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--as-of", help="reporting instant, UTC, or 'now'")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in JOBS.items():
            print(f"{name:28s} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    spark = SparkSession.builder.appName(f"editflow {args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set(AS_OF_SETTING, args.as_of)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
