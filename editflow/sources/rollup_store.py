"""Hour-partitioned storage of minute rollups: layout, pruned lookback reads, merging, repair, expiry.

A rollup table is Parquet partitioned by ``window_hour`` (hour of ``window_start``, UTC,
``yyyy-MM-dd-HH``) and clustered within each hour by site, or by site and page. Every write has a
folder of its own above its hours. It counts from the moment a snapshot lists it (see
``editflow.sources.commits``), so streams and backfills can fill one table, a reader sees a write as a
whole or not at all, and a repeated write adds nothing.
Timestamps are written as microsecond instants (``TIMESTAMP_MICROS``) rather than legacy INT96.

Reads give a fixed schema even when the table is empty or missing, and a lookback opens only the
hour folders that can match.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editflow import schemas
from editflow.functions.time import (
    hour_key,
    hour_key_of,
    hour_start_of_key,
    instant_literal,
    parse_span,
)
from editflow.session import session_conf
from editflow.sources.commits import (
    Snapshot,
    commit,
    delete_own,
    filesystem,
    latest_snapshot,
    made_here,
    remember,
)

HOUR = schemas.HOUR_COLUMN
WRITE = "write"
DOMAIN_CLUSTER = ("server_name",)
PAGE_CLUSTER = ("server_name", "page_title")

# Merged hours are cut into files of about this size.
MERGED_BYTES = 512 * 2**20


def hour_of(folder: str) -> str:
    """The hour key of a folder listed in a snapshot."""
    return folder.rpartition(f"{HOUR}=")[2]


def list_hour_keys(spark: SparkSession, path: str) -> list[str]:
    """Hour keys of a table (no data read)."""
    return sorted({hour_of(folder) for folder in latest_snapshot(spark, path).folders})


def ended_hours(keys: Iterable[str], instant: datetime) -> set[str]:
    """Those hours that end at or before ``instant``; rows without a time have no hour that ends."""
    ended = set()
    for key in keys:
        try:
            if hour_start_of_key(key) + timedelta(hours=1) <= instant:
                ended.add(key)
        except ValueError:
            continue
    return ended


class HourTable:
    """A rollup table partitioned by hour of ``window_start``.

    ``schema`` is the rollup schema without the partition column, its first column the time
    that decides the hour; ``cluster_by`` orders rows within each hour.
    """

    def __init__(self, path: str, schema: T.StructType, cluster_by: tuple[str, ...]):
        self.path = path.rstrip("/")
        self.schema = schema
        self.cluster_by = cluster_by

    @property
    def read_schema(self) -> T.StructType:
        return schemas.with_field(self.schema, HOUR, T.StringType())

    def with_hour(self, rows: DataFrame) -> DataFrame:
        columns = self.schema.fieldNames()
        return rows.select(*columns, hour_key(F.col(columns[0])).alias(HOUR))

    def _store(self, spark: SparkSession, clustered: DataFrame) -> list[str]:
        """Write rows to a folder that nobody reads yet; returns its hour folders."""
        write = f"{WRITE}={uuid.uuid4().hex[:16]}"
        with session_conf(spark, spark__sql__parquet__outputTimestampType="TIMESTAMP_MICROS"):
            clustered.write.mode("error").partitionBy(HOUR).parquet(f"{self.path}/{write}")
        fs, root = filesystem(spark, f"{self.path}/{write}")
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        folders = [f"{write}/{name}" for name in names if name.startswith(f"{HOUR}=")]
        for folder in folders:
            remember(f"{self.path}/{folder}")
        return folders

    def _cluster(self, rows: DataFrame) -> DataFrame:
        """Few rows make one sorted file an hour; a busy hour is split over tasks by site and page."""
        order = [HOUR, *self.cluster_by]
        return rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def write(
        self, spark: SparkSession, rows: DataFrame, writer: str = "backfill", batch: int = 0, supersedes: str | None = None
    ) -> HourTable:
        """Add rows, unless ``writer`` has already stored this or a later ``batch``.

        ``supersedes`` is how the names of writers begin whose windows give way: what they have stored of a
        minute that ``rows`` holds is replaced.
        """
        done = lambda snapshot: snapshot.progress.get(writer, -1) >= batch
        if done(latest_snapshot(spark, self.path)):
            return self
        added = self._store(spark, self._cluster(self.with_hour(rows)))
        hours = {hour_of(folder) for folder in added}

        def change(snapshot: Snapshot) -> Snapshot | None:
            if done(snapshot):
                return None
            folders = dict(snapshot.folders)
            former = [
                folder for folder, name in folders.items()
                if supersedes and name != writer and name.startswith(supersedes) and hour_of(folder) in hours
            ]
            if former:
                minute = self.schema.fieldNames()[0]
                minutes = self._read_folders(spark, added).select(minute).distinct()
                left = self._read_folders(spark, former).join(minutes, minute, "left_anti")
                kept = self._store(spark, self._cluster(left))
                folders = {folder: name for folder, name in folders.items() if folder not in former}
                folders |= dict.fromkeys(kept, folders_writer(snapshot, former))
            folders |= dict.fromkeys(added, writer)
            return Snapshot(folders=folders, progress={**snapshot.progress, writer: batch})

        commit(spark, self.path, change)
        return self

    def write_from(
        self, spark: SparkSession, source: HourTable, folders: set[str], made: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Add what ``made`` makes of the rows in some folders of another table, each folder once.

        Folders that were counted before are left out, whoever asks again.
        """
        writer = "derived"
        new = folders - set(latest_snapshot(spark, self.path).progress.get(writer, []))
        if not new:
            return
        added = self._store(spark, self._cluster(self.with_hour(made(source._read_folders(spark, new)))))

        def change(snapshot: Snapshot) -> Snapshot:
            counted = set(snapshot.progress.get(writer, []))
            if counted & new:
                raise RuntimeError(f"another job has added the same rows to {self.path} meanwhile")
            # Folders that no longer expire are gone; only the present ones are remembered.
            progress = {**snapshot.progress, writer: sorted(folders)}
            return Snapshot(folders=snapshot.folders | dict.fromkeys(added, writer), progress=progress)

        commit(spark, self.path, change)

    def _read_folders(self, spark: SparkSession, folders: Iterable[str]) -> DataFrame:
        full = schemas.with_field(self.read_schema, WRITE, T.StringType())
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return spark.createDataFrame([], full).drop(WRITE)
        return spark.read.schema(full).option("basePath", self.path).parquet(*paths).drop(WRITE)

    def read(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        keep_hour: bool = True,
    ) -> DataFrame:
        """Read the table with its fixed schema, as it is now: later writes don't change the result.

        With ``since``, keeps times from then on and opens only the hours that can hold them.
        """
        folders = latest_snapshot(spark, self.path).folders
        if since is not None:
            folders = [folder for folder in folders if hour_of(folder) >= hour_key_of(since)]
        rows = self._read_folders(spark, folders)
        if since is not None:
            rows = rows.where(F.col(HOUR) >= F.lit(hour_key_of(since))).where(
                F.col(self.schema.fieldNames()[0]) >= instant_literal(since)
            )
        return rows if keep_hour else rows.drop(HOUR)

    def replace_hours(self, spark: SparkSession, rows: DataFrame, hours: set[str], seen: Snapshot) -> None:
        """Put ``rows`` in the place of what ``seen`` has of these ``hours``, in one step.

        Rows that others have added to the hours since then stay. If a folder to be replaced is gone
        by now, nothing changes and an error says so.
        """
        former = {folder for folder in seen.folders if hour_of(folder) in hours}
        added = self._store(spark, self._cluster(self.with_hour(rows)))
        self._swap(spark, former, added, folders_writer(seen, former))

    def _swap(self, spark: SparkSession, former: set[str], added: list[str], writer: str) -> None:
        def change(snapshot: Snapshot) -> Snapshot:
            if gone := former - set(snapshot.folders):
                raise RuntimeError(f"another job has replaced {sorted(gone)[0]} of {self.path} meanwhile")
            left = {folder: name for folder, name in snapshot.folders.items() if folder not in former}
            return Snapshot(folders=left | dict.fromkeys(added, writer), progress=snapshot.progress)

        commit(spark, self.path, change)

    def merge_files(self, spark: SparkSession, as_of: datetime) -> list[str]:
        """Rewrite every hour that has ended by ``as_of`` and lies in several files as one file.

        An hour of more than MERGED_BYTES gets a file for each such part, cut by site and page. The rows stay the
        same, and readers switch over to the new files at once. Returns the merged hours.
        """
        seen, sizes = latest_snapshot(spark, self.path), {}
        ended = ended_hours({hour_of(folder) for folder in seen.folders}, as_of)
        for folder in seen.folders:
            if hour_of(folder) in ended:
                fs, root = filesystem(spark, f"{self.path}/{folder}")
                data = [s.getLen() for s in fs.listStatus(root) if not s.getPath().getName().startswith(("_", "."))]
                sizes.setdefault(hour_of(folder), []).extend(data)
        parts = {hour: 1 + sum(data) // MERGED_BYTES for hour, data in sizes.items()}
        merged = {hour for hour, data in sizes.items() if len(data) > parts[hour]}
        if not merged:
            return []
        former = {folder for folder in seen.folders if hour_of(folder) in merged}
        large = F.lit(1)
        for hour in merged:
            if parts[hour] > 1:
                large = F.when(F.col(HOUR) == hour, parts[hour]).otherwise(large)
        part = F.pmod(F.hash(*self.cluster_by), large)
        rows = self._read_folders(spark, former).repartition(len(merged), HOUR, part)
        added = self._store(spark, rows.sortWithinPartitions(HOUR, *self.cluster_by))
        self._swap(spark, former, added, folders_writer(seen, former))
        return sorted(merged)

    def expire(self, spark: SparkSession, as_of: datetime, keep: str | timedelta = "3 days") -> list[str]:
        """Delete every hour that ends at or before ``as_of - keep``, also what merges and repairs left of it.

        An hour that ends after the cutoff stays whole, even if it starts before it.
        Repeating the call removes nothing more. Returns the removed hour keys.

        Any handle and session can expire a table, but only what this run has stored is deleted: if an
        expiring hour holds files of an earlier run, nothing changes and PermissionError is raised.
        """
        seen = latest_snapshot(spark, self.path)
        expired = ended_hours({hour_of(folder) for folder in seen.folders}, as_of - parse_span(keep))
        former = {folder for folder in seen.folders if hour_of(folder) in expired}
        for folder in former:
            if not made_here(f"{self.path}/{folder}"):
                raise PermissionError(f"{folder} of {self.path} was not made in this run")
        if former:
            self._swap(spark, former, [], "")
        self._delete_unlisted(spark, expired)
        return sorted(expired)

    def _delete_unlisted(self, spark: SparkSession, hours: set[str]) -> None:
        """Delete this run's folders of the given hours that no snapshot lists any more."""
        fs, root = filesystem(spark, self.path)
        writes = [s.getPath().getName() for s in fs.listStatus(root)] if hours else []
        for write in writes:
            for hour in hours:
                folder = f"{self.path}/{write}/{HOUR}={hour}"
                if made_here(folder):
                    delete_own(spark, folder)


def folders_writer(snapshot: Snapshot, folders: Iterable[str]) -> str:
    """The writer under whose name rows of several folders are kept: a stream if there is one."""
    return max((snapshot.folders[folder] for folder in folders), default="")


def read_hour_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    since: datetime | None = None,
    keep_hour: bool = True,
) -> DataFrame:
    """Read an hour-partitioned rollup by its path alone; see :meth:`HourTable.read`."""
    return HourTable(path, schema, ()).read(spark, since, keep_hour)
