"""Fixed schemas of every record the jobs read or write.

No schema is inferred from data: readers pass these, so an empty or partially written
table still has the right columns and types. All fields are nullable.
"""

from pyspark.sql import types as T

# One captured server-sent-events line.
FEED_LINE = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# A message as a topic reader delivers it (the layout of Spark's Kafka source).
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The six change fields the rollup processor reads from a message value.
EDIT_FIELDS = ("server_name", "type", "bot", "title", "user", "timestamp")

# Typed archive of the change feed.
RECENT_CHANGE = T.StructType(
    [
        T.StructField("rc_id", T.LongType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("wiki", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("namespace", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("minor", T.BooleanType()),
        T.StructField("patrolled", T.BooleanType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("comment", T.StringType()),
        T.StructField(
            "length",
            T.StructType([T.StructField("old", T.LongType()), T.StructField("new", T.LongType())]),
        ),
        T.StructField(
            "revision",
            T.StructType([T.StructField("old", T.LongType()), T.StructField("new", T.LongType())]),
        ),
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField(name, T.StringType())
                    for name in ("id", "dt", "domain", "stream", "request_id")
                ]
            ),
        ),
    ]
)

# Per-minute site rollup.
DOMAIN_ROLLUP = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("total_edits", T.LongType()),
        T.StructField("bot_edits", T.LongType()),
        T.StructField("human_edits", T.LongType()),
    ]
)

# Hourly site totals, kept after the minute rows have expired.
SITE_HOURS = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("total_edits", T.LongType()),
        T.StructField("bot_edits", T.LongType()),
        T.StructField("human_edits", T.LongType()),
        T.StructField("minutes", T.LongType()),  # one bit for each minute of the hour with a row
    ]
)

# Per-minute hot-page rollup (pages edited at least twice in the minute).
PAGE_ROLLUP = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("edit_count", T.LongType()),
    ]
)

# Partition column of stored rollups: hour of window_start, UTC, as yyyy-MM-dd-HH.
HOUR_COLUMN = "window_hour"


def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """Return ``schema`` with one more nullable field appended."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])
