"""Session settings the jobs rely on, and where jobs put the tables they write."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: hour keys and displayed times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints below it, so every executor (and a
    restarted driver) sees them. A local session without the setting gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="editflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one job run below :func:`shared_root`."""
    return f"{shared_root(spark)}/editflow/{job}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Temporarily set SQL settings (dots written as ``__``) and restore them after."""
    keys = {name.replace("__", "."): str(value) for name, value in settings.items()}
    previous = {key: spark.conf.get(key, None) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(spark: SparkSession, frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` once as Parquet below the shared root and read it back.

    Used where later steps read the same expensive intermediate twice: the work is done
    once, and the lineage is cut at a table every executor (and a restarted job) can read.
    """
    path = new_workspace(spark, job)
    frame.write.mode("error").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
