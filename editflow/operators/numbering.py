"""Number rows over all tasks, without one task seeing them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.session import materialize

NUMBER, _PLACE, _TASK, _SHIFT = "number", "_place", "_task", "_shift"

# monotonically_increasing_id holds the task above this bit and the row's place in it below.
_TASK_BIT = 33


def number_rows(
    spark: SparkSession, rows: DataFrame, order: list[Column | str], within: tuple[str, ...] = ()
) -> tuple[DataFrame, dict[tuple, int]]:
    """``rows`` with ``number`` (0, 1, 2 and so on in ``order``, for each value of ``within``), and the counts by value.

    Rows are sorted over the tasks and numbered within each. How many rows the tasks before hold, a few numbers
    a task, gives the rest. Columns of ``within`` must not be null; there are few values, or else few tasks hold each.
    """
    keys = [*within, *order]
    placed = materialize(
        spark,
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(_PLACE, F.monotonically_increasing_id()),
        "numbered",
    )
    task = F.shiftright(_PLACE, _TASK_BIT).alias(_TASK)
    pieces = placed.groupBy(task, *within).agg(F.min(_PLACE).alias("first"), F.count(F.lit(1)).alias("n")).orderBy("first").collect()
    totals: dict[tuple, int] = {}
    shifts = []
    for piece in pieces:
        group = tuple(piece[name] for name in within)
        shifts.append((piece[_TASK], *group, totals.get(group, 0) - piece["first"]))
        totals[group] = totals.get(group, 0) + piece["n"]
    types = dict(placed.dtypes)
    schema = ", ".join([f"{_TASK} long", *[f"{name} {types[name]}" for name in within], f"{_SHIFT} long"])
    numbered = (
        placed.withColumn(_TASK, task).join(F.broadcast(spark.createDataFrame(shifts, schema)), [_TASK, *within])
        .select(*rows.columns, (F.col(_PLACE) + F.col(_SHIFT)).alias(NUMBER))
    )
    return numbered, totals
