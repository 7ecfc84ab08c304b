"""Keep a record of how rollup streams are doing, in files that outlive them.

A listener notes the figures of every micro-batch as Spark reports them. What a stream has dropped as late
is found by counting: edits that it has read, less those in its table and in its open windows.
"""

from __future__ import annotations

import json
import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from editflow.functions.time import parse_span
from editflow.sources.commits import path_exists, write_new_text
from editflow.streaming.rollup_stream import DEFAULT_WATERMARK, INPUT_METRICS, read_rollup_table

BATCH = (
    "run string, batch long, messages long, edits long, latest long, written_windows long, open_windows long, "
    "dropped_rows long"
)
RUN = "number long, run string, name string, late_edits long"


class ProgressRecorder(StreamingQueryListener):
    """Stores the figures of every micro-batch as a file in ``folder``.

    ``dropped_rows`` is Spark's own count, in which several late edits of one window and task are one row.
    Add it with ``spark.streams.addListener`` before the streams start.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._over: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        metrics, state = progress.observedMetrics.get(INPUT_METRICS), progress.stateOperators
        if metrics is None or not state:
            return
        record = {
            "run": str(progress.runId), "batch": progress.batchId,
            **{name: metrics[name] for name in ("messages", "edits", "latest")},
            "written_windows": state[0].numRowsRemoved, "open_windows": state[0].numRowsTotal,
            "dropped_rows": state[0].numRowsDroppedByWatermark,
        }
        write_new_text(self.spark, f"{self.folder}/batches/{progress.runId}-{progress.batchId}.json", json.dumps(record))

    def onQueryTerminated(self, event) -> None:
        self._over[str(event.runId)].set()

    def record_run(self, query: StreamingQuery, name: str, table_path: str, checkpoint: str) -> None:
        """After a run of the site rollup has ended, store how many edits it dropped as late, under ``name``.

        The table must hold nothing but this stream's windows, whole.
        """
        if not self._over[str(query.runId)].wait(60):
            raise TimeoutError(f"no report on the end of run {query.runId}")
        stored = read_rollup_table(self.spark, table_path, "domain").agg(F.sum("total_edits").alias("n")).first()["n"]
        state = self.spark.read.format("statestore").load(checkpoint)
        total = F.col("value").cast("struct<total: long, bots: long, humans: long>").getField("total")
        still_open = state.agg(F.sum(total).alias("n")).first()["n"]
        read = self.batches().agg(F.sum("edits").alias("n")).first()["n"]
        runs = self.runs()
        before = runs.agg(F.count(F.lit(1)).alias("runs"), F.sum("late_edits").alias("late")).first()
        record = {
            "number": before["runs"], "run": str(query.runId), "name": name,
            "late_edits": (read or 0) - (stored or 0) - (still_open or 0) - (before["late"] or 0),
        }
        write_new_text(self.spark, f"{self.folder}/runs/{record['number']:010d}.json", json.dumps(record))

    def batches(self) -> DataFrame:
        return self._read("batches", BATCH)

    def runs(self) -> DataFrame:
        return self._read("runs", RUN)

    def _read(self, kind: str, schema: str) -> DataFrame:
        return read_records(self.spark, f"{self.folder}/{kind}", schema)

    def report(self, delay: str = DEFAULT_WATERMARK) -> DataFrame:
        """One row for each run: ``name, messages, late_edits, watermark, written_windows, open_windows``.

        ``watermark`` is where the run left it, null as long as no edit had a time.
        """
        figures = self.batches().groupBy("run").agg(
            F.sum("messages").alias("messages"), F.max("latest").alias("latest"),
            F.sum("written_windows").alias("written_windows"), F.max_by("open_windows", "batch").alias("open_windows"),
        )
        runs = self.runs().join(figures, "run")
        earlier = runs.select(F.col("number").alias("earlier"), F.col("latest").alias("seen"))
        watermark = F.timestamp_seconds(F.max("seen") - int(parse_span(delay).total_seconds()))
        kept = ("name", "messages", "late_edits", "written_windows", "open_windows")
        return (
            runs.join(earlier, F.col("earlier") <= F.col("number")).groupBy("number", *kept)
            .agg(watermark.alias("watermark"))
            .select("name", "messages", "late_edits", "watermark", "written_windows", "open_windows")
        )


def read_records(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Records stored one a file; none if nothing was stored yet."""
    return spark.read.schema(schema).json(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)
