"""Decode topic messages into typed edit rows, as the rollup processor reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editflow.functions.json import (
    json_boolean,
    json_integer,
    json_string,
    utf8_text,
    with_parsed_object,
)
from editflow.functions.time import epoch_seconds_to_time
from editflow.schemas import EDIT_FIELDS


FIELD_READERS = {
    "server_name": json_string,
    "type": json_string,
    "bot": json_boolean,
    "title": json_string,
    "user": json_string,
    "timestamp": json_integer,
}


def parse_edits(
    messages: DataFrame,
    keep: tuple[str, ...] = (),
    rename: dict[str, str] | None = None,
    fields: tuple[str, ...] = EDIT_FIELDS,
) -> DataFrame:
    """One typed edit row per message; nothing is filtered.

    The value is read as UTF-8 JSON and the six fields are taken by exact, case-sensitive
    name. A field that is missing or of another JSON type is NULL while the others
    survive; a NULL value, invalid UTF-8, malformed JSON or a non-object gives all six
    fields NULL. ``event_time`` is ``timestamp`` (epoch seconds) as an instant.
    Columns named in ``keep`` (such as ``partition`` and ``offset``) are carried along,
    under the names given in ``rename`` when they clash with edit columns. ``fields`` names the
    change fields to decode, ``timestamp`` among them.
    """
    rename = rename or {}
    renamed = messages.select(
        *[F.col(name).alias(rename.get(name, name)) for name in keep], F.col("value")
    )
    keep = tuple(rename.get(name, name) for name in keep)
    parsed = with_parsed_object(renamed, utf8_text(F.col("value")), fields, keep)
    typed = parsed.select(
        *keep,
        *[FIELD_READERS[name](F.col(f"change.{name}")).alias(name) for name in fields],
    )
    return with_event_time(typed)


def with_event_time(edits: DataFrame) -> DataFrame:
    """Add ``event_time`` from the payload's epoch seconds, not from arrival time."""
    return edits.withColumn("event_time", epoch_seconds_to_time(F.col("timestamp")))
