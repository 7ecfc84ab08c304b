"""Jobs over a captured change feed (the ``feed_lines`` table of a table folder)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.operators import ingest, rollups, views
from editflow.operators.decode import with_event_time
from editflow.plans.common import prepare, resolve_as_of
from editflow.session import new_workspace
from editflow.sources import tables
from editflow.sources.commits import path_exists
from editflow.sources.topic import MessageFolder


def extract_feed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data payloads of the captured feed: ``line_no, payload``."""
    prepare(spark)
    return ingest.feed_payloads(tables.feed_lines(spark, tables_dir))


def keep_valid_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads that are exactly one JSON object: ``line_no, payload``."""
    prepare(spark)
    return ingest.valid_payloads(ingest.feed_payloads(tables.feed_lines(spark, tables_dir)))


def select_feed_article_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted article edits of the feed, one row per admitted line."""
    prepare(spark)
    edits = ingest.article_edits(tables.feed_lines(spark, tables_dir))
    return edits.select("line_no", "server_name", "type", "title", "user", "bot", "timestamp")


def count_admitted_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``n``: how many feed lines the ingest admits."""
    prepare(spark)
    return ingest.admitted_count(ingest.article_edits(tables.feed_lines(spark, tables_dir)))


def form_keyed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed messages of the admitted edits, decoded again for inspection."""
    prepare(spark)
    changes = ingest.admitted_changes(ingest.feed_payloads(tables.feed_lines(spark, tables_dir)))
    back = ingest.read_back_messages(ingest.to_messages(changes))
    return back.select("line_no", "key_text", "field_names", "title", "timestamp")


def ingest_feed(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish the feed's article edits to a message folder and read them back.

    Messages are keyed by site; one site's messages share a topic partition.
    """
    prepare(spark)
    folder = MessageFolder(topic_dir or new_workspace(spark, "feed-topic"))
    changes = ingest.admitted_changes(ingest.feed_payloads(tables.feed_lines(spark, tables_dir)))
    folder.publish(spark, ingest.to_messages(changes))
    back = ingest.read_back_messages(folder.read(spark).select("line_no", "key", "value"))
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


def load_text_capture(spark: SparkSession, lines: DataFrame, history: str) -> DataFrame:
    """Add the article edits of a capture to the table at ``history``; returns the whole table.

    An edit that the table already holds is not added again, so captures may overlap and be
    loaded twice. For a live capture, call this for each micro-batch (``foreachBatch``).
    """
    prepare(spark)
    edits = ingest.distinct_edits(lines)
    if path_exists(spark, history):
        stored = spark.read.schema(edits.schema).parquet(history).select("digest")
        edits = edits.join(stored, "digest", "left_anti")
    edits.write.mode("append").parquet(history)
    return spark.read.schema(edits.schema).parquet(history).drop("digest")


def feed_edits_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted feed edits with ``event_time``; rows without a timestamp are dropped."""
    edits = with_event_time(ingest.article_edits(tables.feed_lines(spark, tables_dir)))
    return edits.where(F.col("event_time").isNotNull())


def roll_up_feed_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From a raw feed capture to the per-minute site rollup, in one batch job."""
    prepare(spark)
    return rollups.domain_rollup(feed_edits_with_time(spark, tables_dir))


def roll_up_feed_hot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From a raw feed capture to the per-minute hot-page rollup, in one batch job."""
    prepare(spark)
    return rollups.page_rollup(feed_edits_with_time(spark, tables_dir))


def feed_top_pages_per_site(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, k: int = 10
) -> DataFrame:
    """From a raw feed capture to each site's k hottest pages of the last hour."""
    prepare(spark)
    instant = resolve_as_of(spark, as_of)
    pages = rollups.page_rollup(feed_edits_with_time(spark, tables_dir))
    return views.rank_pages_in_domain(views.page_totals(pages, instant), k)
