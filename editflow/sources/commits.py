"""Which folders belong to a table: one small file per write, and the newest one counts.

A write first stores its data in folders of its own and then adds a snapshot, a file that lists all
folders of the table. Until then nobody reads the data; afterwards everybody reads all of it. A write
can so add, replace and remove folders in one step, and a job that stops halfway leaves the
table as it was.

Snapshots also remember how far each writer has come, so a batch that is repeated after a failure is
recognised, even if its folders have been merged or have expired since.

What this run has stored is kept in a register. Only such files and folders are ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

FOLDER = "_snapshots"

# So many snapshots stay, for those who are about to read one.
KEPT_SNAPSHOTS = 20

_made: set[str] = set()


@dataclass(frozen=True)
class Snapshot:
    """``folders`` maps each folder to who wrote it, ``progress`` each writer to its last batch."""

    number: int = -1
    folders: dict[str, str] = field(default_factory=dict)
    progress: dict[str, object] = field(default_factory=dict)


def filesystem(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as an object of it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Store ``text`` as a whole under a new name; False if the name is taken."""
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext
    folder, _, name = path.rpartition("/")
    fs, draft = filesystem(spark, f"{folder}/.{name}-{uuid.uuid4().hex[:12]}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    never_replace = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(draft, jvm.org.apache.hadoop.fs.Path(path), never_replace)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    remember(path)
    return True


def remember(path: str) -> None:
    """Note that this run has made ``path``."""
    _made.add(path)


def made_here(path: str) -> bool:
    return path in _made


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that this run has made; others are left alone with an error."""
    if path not in _made:
        raise PermissionError(f"{path} was not made in this run")
    fs, hadoop_path = filesystem(spark, path)
    fs.delete(hadoop_path, True)
    _made.discard(path)


def _numbers(spark: SparkSession, table: str) -> list[int]:
    if not path_exists(spark, f"{table}/{FOLDER}"):
        return []
    fs, root = filesystem(spark, f"{table}/{FOLDER}")
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    return sorted(int(name.removesuffix(".json")) for name in names if name[0].isdigit())


def _file(table: str, number: int) -> str:
    return f"{table}/{FOLDER}/{number:010d}.json"


def latest_snapshot(spark: SparkSession, table: str) -> Snapshot:
    """The table as it is now; empty if nothing was ever stored."""
    numbers = _numbers(spark, table)
    if not numbers:
        return Snapshot()
    content = json.loads(read_text(spark, _file(table, numbers[-1])))
    return Snapshot(numbers[-1], content["folders"], content["progress"])


def commit(spark: SparkSession, table: str, change: Callable[[Snapshot], Snapshot | None]) -> bool:
    """Add the snapshot that ``change`` makes of the newest one; False if it gives None.

    If another writer comes first, ``change`` is asked again with what that one has stored.
    """
    while True:
        before = latest_snapshot(spark, table)
        after = change(before)
        if after is None:
            return False
        number = before.number + 1
        text = json.dumps({"folders": after.folders, "progress": after.progress}, indent=0)
        if write_new_text(spark, _file(table, number), text):
            old = _file(table, number - KEPT_SNAPSHOTS)
            if made_here(old):
                delete_own(spark, old)
            return True
