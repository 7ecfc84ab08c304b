"""Watermarked minute rollups as Structured Streaming queries.

Both rollups read the message topic, decode the change fields they count, set an event-time
watermark (largest event time seen minus the delay, one for all sites), count in
one-minute tumbling windows held in state, and emit each window once, in append mode,
when ``window_end <= watermark``. A row whose window has already closed is dropped
(no side output); a row older than the watermark still counts while its window is open.

The sink appends each micro-batch to an hour-partitioned Parquet table in one step, and the table
remembers the last batch of each stream, so a batch replayed after a crash between write and commit
doubles nothing. Empty micro-batches write nothing. Checkpoints keep offsets, watermark and open
windows. A stream whose checkpoint was lost starts anew on the same table: what it counts again takes
the place of what the stream before it had stored.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editflow import schemas
from editflow.functions.time import instant_literal
from editflow.operators import rollups
from editflow.operators.decode import parse_edits
from editflow.session import session_conf
from editflow.sources.commits import path_exists, read_text, write_new_text
from editflow.sources.rollup_store import DOMAIN_CLUSTER, PAGE_CLUSTER, HourTable, read_hour_table

log = logging.getLogger(__name__)

DEFAULT_WATERMARK = "1 minute"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
KINDS = {
    "domain": (schemas.DOMAIN_ROLLUP, DOMAIN_CLUSTER),
    "page": (schemas.PAGE_ROLLUP, PAGE_CLUSTER),
}


def decode_edits(messages: DataFrame, kind: str) -> DataFrame:
    """Edits with the fields that the ``kind`` rollup counts."""
    fields = {"domain": rollups.SITE_FIELDS, "page": rollups.PAGE_FIELDS}[kind]
    return parse_edits(messages.select("value"), fields=fields)


def roll_up(
    edits: DataFrame, kind: str, window: str = rollups.DEFAULT_WINDOW, watermark: str | None = None
) -> DataFrame:
    """The ``kind`` rollup of decoded edits."""
    return {"domain": rollups.domain_rollup, "page": rollups.page_rollup}[kind](edits, window, watermark)


def rollup_of_messages(
    messages: DataFrame,
    kind: str,
    watermark: str | None = DEFAULT_WATERMARK,
    window: str = rollups.DEFAULT_WINDOW,
    since: datetime | None = None,
) -> DataFrame:
    """The site (``kind="domain"``) or hot-page (``kind="page"``) rollup of a message stream.

    With ``since``, the start of a window, earlier edits are left out.
    """
    edits = decode_edits(messages, kind)
    if since is not None:
        edits = edits.where(F.col("event_time") >= instant_literal(since))
    if messages.isStreaming:
        edits = edits.observe(
            INPUT_METRICS, F.count(F.lit(1)).alias("messages"), F.count("event_time").alias("edits"),
            F.unix_seconds(F.max("event_time")).alias("latest"),
        )
    return roll_up(edits, kind, window, watermark)


# What a rollup stream reports about the messages of each micro-batch.
INPUT_METRICS = "input"

# How the names of streams begin in a table's record of its writers.
STREAM = "stream-"


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The name under which a stream writes: one for each checkpoint, kept beside it."""
    path = f"{checkpoint.rstrip('/')}/editflow-stream-name"
    if not path_exists(spark, path):
        write_new_text(spark, path, f"{STREAM}{uuid.uuid4().hex[:12]}")
    return read_text(spark, path)


class HourTableSink:
    """``foreachBatch`` sink writing closed windows into an hour-partitioned table.

    ``name`` tells the table which stream is writing.
    ``after_write(batch_id)`` runs after a non-empty batch is written and before Spark
    commits the batch; it exists for fault drills. With ``format`` other than ``parquet``
    (for example a warehouse connector, configured by ``options``) batches are appended
    as they are, which is at-least-once: a replayed batch is written again.
    """

    def __init__(
        self,
        path: str,
        kind: str,
        name: str,
        after_write: Callable[[int], None] | None = None,
        format: str = "parquet",
        options: dict[str, str] | None = None,
    ):
        self.path = path.rstrip("/")
        self.table = HourTable(path, *KINDS[kind])
        self.name = name
        self.after_write = after_write
        self.format = format
        self.options = options or {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            rows = batch.select(*self.table.schema.fieldNames())
            if self.format != "parquet":
                writer = rows.write.format(self.format).options(**self.options).mode("append")
                writer.save(self.path or None)
            else:
                # A batch that fails here stays uncommitted and is written again after a restart.
                self.table.write(batch.sparkSession, rows, self.name, batch_id, supersedes=STREAM)
            log.info("batch %d written to %s", batch_id, self.path)
            if self.after_write is not None:
                self.after_write(batch_id)
        finally:
            batch.unpersist()


def start_rollup_stream(
    spark: SparkSession,
    messages: DataFrame,
    kind: str,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: str = DEFAULT_WATERMARK,
    window: str = rollups.DEFAULT_WINDOW,
    state_partitions: int | None = None,
    after_write: Callable[[int], None] | None = None,
    query_name: str | None = None,
    rocksdb_state: bool = False,
    sink_format: str = "parquet",
    sink_options: dict[str, str] | None = None,
    since: datetime | None = None,
) -> StreamingQuery:
    """Start one rollup stream from a streaming message DataFrame.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` or ``{"processingTime": "30 seconds"}``); by default a new
    micro-batch starts as soon as the previous one ends. ``state_partitions`` fixes the
    number of state partitions at the first start (a checkpoint keeps it afterwards).
    ``rocksdb_state`` keeps open windows in RocksDB instead of executor memory, for the
    page rollup when many distinct titles are open at once; choose it at the first start.
    ``sink_format`` and ``sink_options`` send closed windows to another writer format.
    ``since`` leaves out edits before it, where a backfill covers them.
    """
    frame = rollup_of_messages(messages, kind, watermark, window, since)
    name = stream_name(spark, checkpoint)
    writer = (
        frame.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(HourTableSink(table_path, kind, name, after_write, sink_format, sink_options))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    # One stateful operator per query: a single watermark filters late rows and evicts
    # state, so rows of a micro-batch are judged against every earlier batch's events.
    settings = {
        "spark__sql__shuffle__partitions": str(partitions),
        "spark__sql__streaming__statefulOperator__allowMultiple": "false",
    }
    if rocksdb_state:
        settings["spark__sql__streaming__stateStore__providerClass"] = ROCKSDB_PROVIDER
    with session_conf(spark, **settings):
        return writer.start()


def await_all(spark: SparkSession, queries: Iterable[StreamingQuery], poll_seconds: float = 0.2) -> None:
    """Wait for queries that end on their own (bounded triggers).

    When any query fails, the others are stopped and the failure is raised: the job ends
    when either stream stops with an error, as a single processor process would. Only the
    given queries are watched, so failures of unrelated queries in the session are ignored.
    """
    pending = list(queries)
    try:
        while pending:
            for query in list(pending):
                if query.awaitTermination(poll_seconds):
                    pending.remove(query)
    finally:
        for query in pending:
            if query.isActive:
                query.stop()


def await_any(spark: SparkSession, queries: Iterable[StreamingQuery], poll_seconds: float = 0.5) -> StreamingQuery:
    """Wait until any of ``queries`` stops, stop the others, and return the one that stopped.

    Raises the stopped query's failure, if it failed. This is how a long-running processor
    ends as a whole when one of its streams ends.
    """
    pending = list(queries)
    try:
        while True:
            for query in pending:
                if query.awaitTermination(poll_seconds):
                    return query
    finally:
        for query in pending:
            if query.isActive:
                query.stop()


def run_rollup_processor(
    spark: SparkSession,
    messages: DataFrame,
    site_table: str,
    page_table: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    page_state_in_rocksdb: bool = True,
) -> StreamingQuery:
    """Run both rollups from one message source until either stream stops.

    Each stream has its own checkpoint below ``checkpoint_root`` (``site`` and ``page``);
    the call returns the stream that stopped first, after stopping the other, and raises
    its failure if it failed.
    """
    root = checkpoint_root.rstrip("/")
    site = start_rollup_stream(
        spark, messages, "domain", site_table, f"{root}/site", trigger, state_partitions=state_partitions,
        query_name="site_rollup",
    )
    page = start_rollup_stream(
        spark, messages, "page", page_table, f"{root}/page", trigger, state_partitions=state_partitions,
        query_name="page_rollup", rocksdb_state=page_state_in_rocksdb,
    )
    return await_any(spark, [site, page])


def read_rollup_table(
    spark: SparkSession, path: str, kind: str, since: datetime | None = None
) -> DataFrame:
    """Rows a rollup stream has written, with the fixed rollup schema.

    With ``since``, only hour partitions that can hold ``window_start >= since`` are read.
    """
    schema, _ = KINDS[kind]
    return read_hour_table(spark, path, schema, since=since, keep_hour=False)
