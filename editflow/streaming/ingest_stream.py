"""The feed ingest as a stream: feed lines in, keyed article-edit messages out.

Each micro-batch's messages are published as topic segment ``<batch_id>``, renamed into
place only if that segment does not exist yet, so a batch replayed after a restart is not
published twice: no message is lost or repeated across stops and restarts, and a stream
reading the topic never sees a replaced segment. The admitted count of every micro-batch
is reported as an observed metric (``query.lastProgress["observedMetrics"]["ingest"]``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editflow.operators import ingest
from editflow.sources.topic import MessageFolder

INGEST_METRICS = "ingest"


def messages_of_lines(lines: DataFrame) -> DataFrame:
    """Keyed messages of the admitted article edits among feed lines."""
    return ingest.to_messages(ingest.admitted_changes(ingest.feed_payloads(lines)))


def start_feed_ingest_stream(
    spark: SparkSession,
    lines: DataFrame,
    topic: MessageFolder,
    checkpoint: str,
    trigger: dict | None = None,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the ingest stream from a streaming DataFrame of ``line_no, value``.

    ``after_write(batch_id)`` runs after a batch's segment is published and before Spark
    commits the batch; it exists for fault drills.
    """
    topic.ensure(spark)
    records = messages_of_lines(lines).observe(
        INGEST_METRICS, F.count(F.lit(1)).alias("admitted")
    )

    def write_segment(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read once, so that every message is counted once
        try:
            topic.publish(spark, batch, batch_id)
        finally:
            batch.unpersist()
        if after_write is not None:
            after_write(batch_id)

    writer = (
        records.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_segment)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def admitted_per_batch(query: StreamingQuery) -> list[tuple[int, int]]:
    """``(batch_id, admitted)`` for the micro-batches the query still remembers."""
    out = []
    for progress in query.recentProgress:
        metrics = (progress.get("observedMetrics") or {}).get(INGEST_METRICS)
        if metrics is not None:
            out.append((int(progress["batchId"]), int(metrics["admitted"])))
    return out
