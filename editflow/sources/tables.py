"""Readers for the input tables of a table folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow import schemas

FIXED_SCHEMAS = {
    "feed_lines": schemas.FEED_LINE,
    "edit_messages": schemas.MESSAGE,
    "recent_changes": schemas.RECENT_CHANGE,
    "domain_minutes": schemas.DOMAIN_ROLLUP,
    "page_minutes": schemas.PAGE_ROLLUP,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema; Parquet column pruning and filter pushdown apply."""
    reader = spark.read
    if name in FIXED_SCHEMAS:
        reader = reader.schema(FIXED_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream one table where it lies, from its first row, with its fixed schema.

    A table stored as a folder is streamed as that folder; a single file is streamed from
    its parent folder through a file-name filter (a file stream needs a folder).
    """
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(FIXED_SCHEMAS[name])
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def text_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Lines of plain text captures below ``path`` (any line ending), in the form of feed lines.

    Lines of text files have no position, so ``line_no`` is NULL.
    """
    reader = spark.readStream if stream else spark.read
    return reader.text(path).select(F.lit(None).cast("long").alias("line_no"), "value")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def edit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edit_messages")


def recent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recent_changes")


def domain_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "domain_minutes")


def page_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_minutes")
