"""Late-row audit: which edits a watermarked stream keeps when fed in arrival order.

A rollup stream that receives one micro-batch per arrival slice (for example per arrival
minute) judges the rows of slice ``i`` against the watermark ``W_i``: the largest event
time of all earlier slices minus the delay. A row whose window ends at or before ``W_i``
is dropped. This module states that rule as one batch plan, so the loss to late data can be
measured over a whole archived topic without replaying it minute by minute:

1. per slice, the largest event time (one small row per slice);
2. per slice, the running maximum over *earlier* slices, minus the delay;
3. each row joined to its slice's watermark and kept only if its window is still open.

The per-slice table has one row per arrival slice, so its size is bounded by the time
span, not by the data volume; Spark chooses the join by its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editflow.functions.time import parse_span

SLICE = "_arrival_slice"
LATE_BEFORE = "_late_before"


def slice_watermarks(edits: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Per arrival slice, the watermark its rows are judged by (null for the first)."""
    per_slice = edits.groupBy(SLICE).agg(F.max("event_time").alias("_slice_max"))
    earlier = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    shift = F.make_interval(secs=F.lit(int(parse_span(delay).total_seconds())))
    return per_slice.select(SLICE, (F.max("_slice_max").over(earlier) - shift).alias(LATE_BEFORE))


def on_time_rows(
    edits: DataFrame, arrival_slice: Column, delay: str = "1 minute", window: str = "1 minute"
) -> DataFrame:
    """Rows of ``edits`` (with ``event_time``) that the stream would count.

    Rows with a null ``event_time`` are dropped, as windowing does.
    """
    sliced = edits.withColumn(SLICE, arrival_slice)
    joined = sliced.where(F.col("event_time").isNotNull()).join(slice_watermarks(sliced, delay), SLICE)
    window_end = F.window("event_time", window).getField("end")
    open_window = F.col(LATE_BEFORE).isNull() | (window_end > F.col(LATE_BEFORE))
    return joined.where(open_window).drop(SLICE, LATE_BEFORE)
