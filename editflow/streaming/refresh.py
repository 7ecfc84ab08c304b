"""Refresh the serving results by the clock, whether or not edits arrive.

The results look back from the moment they are made, so they go out of date even if the tables
stay the same. The clock is a stream of its own: Spark's rate source ticks, and every tick
recomputes and writes all results. A clock that ticks as fast as it can, from any start, serves replays
and tests.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editflow.functions.time import to_utc
from editflow.operators import views
from editflow.plans.serving import REFRESH_KEY, write_results


def wall_clock(spark: SparkSession) -> DataFrame:
    """A stream of ``timestamp``, one row a second."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select("timestamp")


def set_clock(spark: SparkSession, start: datetime, step: timedelta = timedelta(minutes=1)) -> DataFrame:
    """A stream of ``timestamp`` that goes on by ``step`` with every micro-batch, however long that takes."""
    return (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1)
        .option("startTimestamp", int(to_utc(start).timestamp() * 1000))
        .option("advanceMillisPerBatch", int(step.total_seconds() * 1000))
        .load().select("timestamp")
    )


def results_at(site_rollup: DataFrame, page_rollup: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """The five serving results as of one moment, by name."""
    pages = views.page_totals(page_rollup, as_of)
    return {
        "editor_totals": views.editor_totals(site_rollup, as_of),
        "top_domains": views.top_domains(views.domain_totals(site_rollup, as_of)),
        "edit_trend": views.edit_trend(site_rollup, as_of),
        "top_pages": views.top_pages(pages),
        "top_pages_per_domain": views.rank_pages_in_domain(pages),
    }


def start_refresh_stream(
    spark: SparkSession,
    clock: DataFrame,
    read_tables: Callable[[datetime], tuple[DataFrame, DataFrame]],
    out_dir: str,
    checkpoint: str,
    every: str | None = "1 minute",
    until: datetime | None = None,
) -> tuple[StreamingQuery, threading.Event]:
    """Write all results at every tick of ``clock``; ``read_tables`` gives the site and page rollup for a moment.

    ``every`` is the time between ticks of a wall clock; several rows that have come in meanwhile are one
    tick, the latest. The event is set once ``until`` is over, and later ticks are left out.
    """
    over = threading.Event()

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # Seconds since the epoch, as Python shows timestamps in the machine's own time zone.
        second = batch.agg(F.unix_seconds(F.max("timestamp")).alias("at")).first()["at"]
        if second is None or over.is_set():
            return
        as_of = to_utc(datetime(1970, 1, 1)) + timedelta(seconds=second)
        if until is not None and as_of > to_utc(until):
            over.set()
            return
        write_results(results_at(*read_tables(as_of), as_of), as_of, out_dir)

    writer = clock.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    if every:
        writer = writer.trigger(processingTime=every)
    return writer.start(), over


def refresh_history(spark: SparkSession, out_dir: str, edits: dict[str, str]) -> DataFrame:
    """What every refresh has written: ``refreshed_at``, ``view``, ``row_count`` and ``edits``.

    ``edits`` names, for each view, the expression that is summed over its rows. A refresh without rows
    has its line too: every refresh has a folder, and the first view always has a row.
    """
    parts = []
    for view, expression in edits.items():
        written = spark.read.parquet(f"{out_dir}/{view}")
        moment = F.to_timestamp(F.col(REFRESH_KEY).cast("string"), "yyyyMMddHHmmss")
        parts.append(
            written.groupBy(moment.alias("refreshed_at"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.expr(expression)).cast("long").alias("edits"))
            .select("refreshed_at", F.lit(view).alias("view"), "row_count", "edits")
        )
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    moments = parts[0].select("refreshed_at").distinct()
    every = moments.select("refreshed_at", F.explode(F.array(*map(F.lit, edits))).alias("view"))
    zero = F.lit(0).cast("long")
    return every.join(found, ["refreshed_at", "view"], "left").select(
        "refreshed_at", "view", F.coalesce("row_count", zero).alias("row_count"), F.coalesce("edits", zero).alias("edits")
    )


# What counts as edits in each result.
EDITS_OF_VIEW = {
    **dict.fromkeys(("editor_totals", "top_domains", "edit_trend"), "total_bot_edits + total_human_edits"),
    **dict.fromkeys(("top_pages", "top_pages_per_domain"), "total_edits_hour"),
}


def refresh_between(
    spark: SparkSession, sites: DataFrame, pages: DataFrame, start: datetime, end: datetime, root: str
) -> DataFrame:
    """Refresh every minute from ``start`` to ``end`` by a clock of its own; returns the history of what was written."""
    query, over = start_refresh_stream(
        spark, set_clock(spark, start), lambda _: (sites, pages), f"{root}/views", f"{root}/clock", None, end
    )
    try:
        while not over.wait(0.2):
            if not query.isActive:
                query.awaitTermination()  # raises what went wrong
                raise RuntimeError("the clock stopped before its time")
    finally:
        query.stop()
    return refresh_history(spark, f"{root}/views", EDITS_OF_VIEW)
