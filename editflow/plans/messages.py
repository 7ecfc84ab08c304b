"""Jobs over the keyed message topic (the ``edit_messages`` table of a table folder).

Every message counts, however late it arrived: these are batch jobs over the whole topic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.functions.json import json_integer, json_string, utf8_text, with_parsed_object
from editflow.functions.time import instant_literal, parse_span
from editflow.operators import editors, rollups, views
from editflow.operators.decode import parse_edits
from editflow.plans.common import prepare, resolve_as_of
from editflow.session import materialize
from editflow.sources import tables
from editflow.sources.topic import MessageFolder


def parse_topic_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into a typed edit row, keyed by (partition, offset)."""
    prepare(spark)
    return parse_edits(tables.edit_messages(spark, tables_dir), keep=("partition", "offset"))


def topic_edits(spark: SparkSession, tables_dir: str, fields: tuple[str, ...]) -> DataFrame:
    """Decoded edits of the topic with the given change fields, without message coordinates."""
    return parse_edits(tables.edit_messages(spark, tables_dir), fields=fields)


def roll_up_topic_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute site rollup of the whole topic, newest windows included."""
    prepare(spark)
    return rollups.domain_rollup(topic_edits(spark, tables_dir, rollups.SITE_FIELDS))


def count_topic_page_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per page per minute, before the hot-page threshold."""
    prepare(spark)
    return rollups.page_minute_counts(topic_edits(spark, tables_dir, rollups.PAGE_FIELDS))


def roll_up_topic_hot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages edited at least twice within a minute: the hot-page rollup."""
    prepare(spark)
    return rollups.page_rollup(topic_edits(spark, tables_dir, rollups.PAGE_FIELDS))


def topic_editor_totals(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None
) -> DataFrame:
    """From raw messages to last-hour bot and human totals, in one batch job."""
    prepare(spark)
    instant = resolve_as_of(spark, as_of)
    return views.editor_totals(rollups.domain_rollup(topic_edits(spark, tables_dir, rollups.SITE_FIELDS)), instant)


def topic_top_domains(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, k: int = 5
) -> DataFrame:
    """From raw messages to the k busiest sites of the last hour."""
    prepare(spark)
    instant = resolve_as_of(spark, as_of)
    site_rollup = rollups.domain_rollup(topic_edits(spark, tables_dir, rollups.SITE_FIELDS))
    return views.top_domains(views.domain_totals(site_rollup, instant), k)


def topic_edit_trend(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None
) -> DataFrame:
    """From raw messages to bot and human edits per minute over the last 24 hours."""
    prepare(spark)
    instant = resolve_as_of(spark, as_of)
    return views.edit_trend(rollups.domain_rollup(topic_edits(spark, tables_dir, rollups.SITE_FIELDS)), instant)


def topic_top_pages_per_site(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None, k: int = 10
) -> DataFrame:
    """From raw messages to each site's k hottest pages of the last hour."""
    prepare(spark)
    instant = resolve_as_of(spark, as_of)
    pages = rollups.page_rollup(topic_edits(spark, tables_dir, rollups.PAGE_FIELDS))
    return views.rank_pages_in_domain(views.page_totals(pages, instant), k)


def editors_of_hot_pages(
    spark: SparkSession, tables_dir: str, as_of: str | datetime | None = None
) -> DataFrame:
    """How many different editors stand behind each hot page of the last hour: a trend has many,
    one person saving again and again is no trend."""
    prepare(spark)
    instant = resolve_as_of(spark, as_of)
    messages = tables.edit_messages(spark, tables_dir).withColumn("message", F.sha2("value", 256))
    edits = parse_edits(messages, keep=("message",), fields=(*rollups.PAGE_FIELDS, "user"))
    recent = edits.where(F.col("event_time") >= instant_literal(instant - parse_span(views.HOUR)))
    # Both steps below read the last hour's edits; the topic is decoded once.
    return editors.hot_page_editors(materialize(spark, recent, "recent-edits"), instant)


def read_topic(spark: SparkSession, topic: MessageFolder) -> DataFrame:
    """A topic's messages with their place in it: ``partition, offset, key, change_id, title, timestamp``.

    Fields that are missing or of another JSON type are NULL.
    """
    records = topic.read(spark).select("partition", "offset", F.col("key").cast("string").alias("key"), "value")
    place = ["partition", "offset", "key"]
    parsed = with_parsed_object(records, utf8_text(F.col("value")), ("id", "title", "timestamp"), place)
    return parsed.select(
        *place,
        json_integer(F.col("change.id")).alias("change_id"),
        json_string(F.col("change.title")).alias("title"),
        json_integer(F.col("change.timestamp")).alias("timestamp"),
    )
