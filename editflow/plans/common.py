"""Settings shared by the ready-made jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from editflow.functions.time import parse_instant
from editflow.session import use_utc

# Session setting with the reporting instant of every job of a session ("now" allowed).
AS_OF_SETTING = "editflow.as_of"


def prepare(spark: SparkSession) -> None:
    """Session settings every job needs."""
    use_utc(spark)


def resolve_as_of(spark: SparkSession, as_of: str | datetime | None = None) -> datetime:
    """The reporting instant: argument, else the session setting, else now."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_SETTING, None) or "now"
    if isinstance(as_of, str) and as_of.strip().lower() == "now":
        return parse_instant(None)
    return parse_instant(as_of)
