"""Read a message folder as a stream by offsets, as a consumer of a message broker does.

The position of a stream is the next offset of every topic partition. It lies in the stream's
checkpoint, so a restart goes on with the next message, and a first start can skip what is there. Every
segment notes where its offsets end; only segments beyond the position are opened. Messages come as
Arrow batches, straight from the files.

Register the source once for a session, then use it like any other::

    spark.dataSource.register(TopicSource)
    spark.readStream.format("message_folder").option("path", folder).option("startingOffsets", "latest").load()
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from editflow import schemas
from editflow.sources.topic import NEXT_OFFSETS, SEGMENT


class TopicSource(DataSource):
    """Options: ``path``, and ``startingOffsets`` for the first start, ``earliest`` (default) or ``latest``."""

    @classmethod
    def name(cls) -> str:
        return "message_folder"

    def schema(self) -> StructType:
        return schemas.MESSAGE

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        starting = self.options.get("startingOffsets", "earliest")
        if starting not in ("earliest", "latest"):
            raise ValueError(f"unknown starting position {starting!r}")
        return TopicReader(self.options["path"], schema, starting)


@dataclass
class FilePart(InputPartition):
    """A file and, for each topic partition, the first offset wanted and the first not wanted."""

    file: str
    start: dict[str, int]
    end: dict[str, int]


class TopicReader(DataSourceStreamReader):
    def __init__(self, path: str, schema: StructType, starting: str):
        self.path, self.schema, self.starting = path, schema, starting

    def _open(self) -> tuple[pafs.FileSystem, str]:
        return pafs.FileSystem.from_uri(self.path) if ":" in self.path else (pafs.LocalFileSystem(), self.path)

    def _segments(self) -> list[str]:
        files, root = self._open()
        found = files.get_file_info(pafs.FileSelector(root, allow_not_found=True))
        return sorted(info.path for info in found if info.base_name.startswith(f"{SEGMENT}="))

    def _offsets_after(self, segment: str) -> dict[str, int]:
        with self._open()[0].open_input_stream(f"{segment}/{NEXT_OFFSETS}") as stream:
            return json.loads(stream.read())

    def initialOffset(self) -> dict:
        return self.latestOffset() if self.starting == "latest" else {}

    def latestOffset(self) -> dict:
        segments = self._segments()
        return self._offsets_after(segments[-1]) if segments else {}

    def partitions(self, start: dict, end: dict) -> list[FilePart]:
        wanted: list[str] = []
        for segment in reversed(self._segments()):
            if all(offset <= start.get(partition, 0) for partition, offset in self._offsets_after(segment).items()):
                break  # this segment and all before it have been read
            wanted.append(segment)
        files = self._open()[0]
        found = [info.path for segment in reversed(wanted) for info in files.get_file_info(pafs.FileSelector(segment))]
        return [FilePart(path, start, end) for path in found if path.endswith(".parquet")]

    def read(self, partition: FilePart) -> Iterator[pa.RecordBatch]:
        columns = to_arrow_schema(self.schema)
        with self._open()[0].open_input_file(partition.file) as file:
            for batch in pq.ParquetFile(file).iter_batches(columns=columns.names):
                table = pa.Table.from_batches([batch])
                for number in pc.unique(table["partition"]).to_pylist():
                    key = str(number)
                    offsets = table["offset"]
                    new = pc.and_(
                        pc.greater_equal(offsets, partition.start.get(key, 0)), pc.less(offsets, partition.end.get(key, 0))
                    )
                    rows = table.filter(pc.and_(pc.equal(table["partition"], number), new))
                    yield from rows.select(columns.names).cast(columns).to_batches()
