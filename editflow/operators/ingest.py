"""Feed ingest: captured server-sent-events lines to keyed article-edit messages.

The producer's work, re-expressed as one narrow Spark plan (no shuffle):

    feed lines -> data payloads -> valid JSON objects -> article edits -> keyed messages

Each function takes and returns a DataFrame and works on batch and streaming input alike.
Input frames carry ``line_no`` (position in the capture) and ``value`` (the line text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editflow.functions.json import (
    json_boolean,
    json_integer,
    json_is_numeric_zero,
    json_string,
    top_level_keys,
    with_parsed_object,
)
from editflow.operators.decode import with_event_time

# Server-sent-events data line prefix: lower case "data:", one space.
DATA_PREFIX = "data: "

# Admission defaults: the encyclopedia site family, page edits, the article namespace.
DEFAULT_SITE_NEEDLE = "openpedia.example"
DEFAULT_CHANGE_TYPE = "edit"

# Keys read from each payload to decide admission and fill the edit columns.
CHANGE_KEYS = ("server_name", "type", "namespace", "bot", "title", "user", "timestamp")

EDIT_COLUMNS = ("server_name", "type", "title", "user", "bot", "timestamp")


def feed_payloads(lines: DataFrame) -> DataFrame:
    """Keep data lines and strip the prefix: ``(line_no, payload)``.

    A line qualifies only when it starts with exactly ``data: ``; any further leading space
    stays in the payload. Lines are never joined, so repeated lines stay separate rows.
    """
    value = F.col("value")
    return lines.where(value.startswith(DATA_PREFIX)).select(
        "line_no", F.expr(f"substr(value, {len(DATA_PREFIX) + 1})").alias("payload")
    )


def decode_payloads(payloads: DataFrame, keys: tuple[str, ...] = CHANGE_KEYS) -> DataFrame:
    """Add ``change``: the payload parsed as one JSON object (NULL when it is not one)."""
    return with_parsed_object(payloads, F.col("payload"), keys, payloads.columns)


def valid_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that are exactly one JSON object; malformed ones are skipped silently."""
    return decode_payloads(payloads).where(F.col("change").isNotNull()).select("line_no", "payload")


def typed_change_columns(change: Column) -> list[Column]:
    """The edit columns, each NULL when missing or of another JSON type."""
    return [
        json_string(change.getField("server_name")).alias("server_name"),
        json_string(change.getField("type")).alias("type"),
        json_string(change.getField("title")).alias("title"),
        json_string(change.getField("user")).alias("user"),
        json_boolean(change.getField("bot")).alias("bot"),
        json_integer(change.getField("timestamp")).alias("timestamp"),
    ]


def is_article_edit(
    change: Column,
    site_needle: str = DEFAULT_SITE_NEEDLE,
    change_type: str = DEFAULT_CHANGE_TYPE,
) -> Column:
    """Admission test on a parsed change; never NULL.

    The site name must be a non-empty string containing ``site_needle`` (case-sensitive,
    so look-alike hosts pass), the type exactly ``change_type`` and the namespace
    numerically 0 (``0``, ``0.0`` or ``false``; a string or a missing field rejects).
    """
    site = json_string(change.getField("server_name"))
    kind = json_string(change.getField("type"))
    admitted = (
        (F.length(site) > 0)
        & site.contains(site_needle)
        & (kind == F.lit(change_type))
        & json_is_numeric_zero(change.getField("namespace"))
    )
    return F.coalesce(admitted, F.lit(False))


def admitted_changes(
    payloads: DataFrame,
    site_needle: str = DEFAULT_SITE_NEEDLE,
    change_type: str = DEFAULT_CHANGE_TYPE,
) -> DataFrame:
    """Admitted payloads with their typed fields: ``line_no, payload`` + edit columns."""
    decoded = decode_payloads(payloads)
    admitted = decoded.where(is_article_edit(F.col("change"), site_needle, change_type))
    return admitted.select("line_no", "payload", *typed_change_columns(F.col("change")))


def article_edits(
    lines: DataFrame,
    site_needle: str = DEFAULT_SITE_NEEDLE,
    change_type: str = DEFAULT_CHANGE_TYPE,
) -> DataFrame:
    """Feed lines to admitted article edits, one row per admitted line.

    Columns: ``line_no, server_name, type, title, user, bot, timestamp``.
    """
    changes = admitted_changes(feed_payloads(lines), site_needle, change_type)
    return changes.select("line_no", *EDIT_COLUMNS)


def distinct_edits(lines: DataFrame) -> DataFrame:
    """Admitted article edits, one row per different payload: a reconnect repeats events.

    Columns: ``digest`` of the payload, ``change_id, server_name, title, user, bot, timestamp,
    event_time``.
    """
    decoded = decode_payloads(feed_payloads(lines), (*CHANGE_KEYS, "id"))
    edits = decoded.where(is_article_edit(F.col("change"))).select(
        F.sha2("payload", 256).alias("digest"),
        json_integer(F.col("change.id")).alias("change_id"),
        *typed_change_columns(F.col("change")),
    )
    return with_event_time(edits.drop("type")).dropDuplicates(["digest"])


def admitted_count(edits: DataFrame) -> DataFrame:
    """Exactly one row ``n``: the number of admitted lines (0 when none)."""
    return edits.agg(F.count(F.lit(1)).alias("n"))


def to_messages(changes: DataFrame) -> DataFrame:
    """Keyed messages from admitted changes: ``line_no, key, value``.

    The key is the UTF-8 bytes of the site name, so one site's messages share a topic
    partition; the value carries the whole payload, unknown fields included.
    """
    return changes.select(
        "line_no",
        F.col("server_name").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    )


def read_back_messages(messages: DataFrame) -> DataFrame:
    """Decode keyed messages for inspection: key text, field names and typed fields."""
    text = F.col("value").cast("string")
    labelled = messages.select(
        "line_no",
        F.col("key").cast("string").alias("key_text"),
        top_level_keys(text).alias("field_names"),
        "value",
    )
    parsed = with_parsed_object(labelled, text, CHANGE_KEYS, ["line_no", "key_text", "field_names"])
    return parsed.select(
        "line_no",
        "key_text",
        "field_names",
        *typed_change_columns(F.col("change")),
    )
