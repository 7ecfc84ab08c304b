"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``).

    Each step lets every node join the neighbour (or itself) that comes first in a random
    order drawn anew for the step, then replaces nodes by what they joined and drops links
    within one node. About half of the nodes go each time, so long chains take few steps.
    Tables of every step are written to shared storage; nothing is collected.
    """
    links = materialize(spark, links.where("a <> b").select("a", "b").distinct(), "links")
    labels: DataFrame | None = None
    step = 0
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda node: F.xxhash64(F.lit(step), node)
        joined = materialize(
            spark,
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.struct(order(F.col("b")).alias("o"), F.col("b").alias("node"))).alias("first"))
            .select("node", F.when(order(F.col("node")) < F.col("first.o"), F.col("node")).otherwise(F.col("first.node")).alias("into")),
            "joined",
        )
        if labels is None:
            labels = joined.select("node", F.col("into").alias("component"))
        else:
            labels = (
                labels.join(joined.withColumnRenamed("node", "component"), "component", "left")
                .select("node", F.coalesce("into", "component").alias("component"))
            )
        labels = materialize(spark, labels, "labels")
        into = lambda end: joined.select(F.col("node").alias(end), F.col("into").alias(f"{end}_into"))
        links = materialize(
            spark,
            links.join(into("a"), "a").join(into("b"), "b").where("a_into <> b_into")
            .select(F.col("a_into").alias("a"), F.col("b_into").alias("b")).distinct(),
            "links",
        )
        step += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
