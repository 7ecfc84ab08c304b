"""A message topic kept as Parquet files: the offline stand-in for a Kafka topic.

Records use the layout of Spark's Kafka source (``key, value, topic, partition, offset,
timestamp, timestampType``), so the rollup streams read a folder topic and a Kafka topic
the same way (see :func:`read_kafka_stream`). Each append adds one segment folder
``segment=<n>``; a file stream over the folder picks new segments up as they land.

* Messages get their topic partition from a hash of the key, so one site's messages
  always share a partition. This is a column, not a shuffle: a hot site does not funnel
  through one task.
* Starting position ``latest`` skips the backlog present when a stream first starts. The
  resolved position is stored next to the stream's checkpoint, so a restart resumes from
  the checkpoint instead of skipping again.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editflow import schemas
from editflow.operators.numbering import NUMBER, number_rows
from editflow.sources.commits import filesystem, read_text, write_new_text

log = logging.getLogger(__name__)

SEGMENT = "segment"
DEFAULT_TOPIC = "page_edits"
DEFAULT_PARTITIONS = 16
_START_MARKER = "editflow-starting-segment"
NEXT_OFFSETS = "_next-offsets.json"


def key_partition(key: Column, partitions: int) -> Column:
    """Topic partition of a message key: equal keys always map to the same partition."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")


class MessageFolder:
    """A folder of message segments in Kafka record layout.

    Extra columns (such as ``line_no``, the feed line a message came from) are kept.
    """

    def __init__(
        self,
        path: str,
        topic: str = DEFAULT_TOPIC,
        partitions: int = DEFAULT_PARTITIONS,
        extra: T.StructType | None = None,
    ):
        self.path = path.rstrip("/")
        self.topic = topic
        self.partitions = partitions
        self.extra = extra if extra is not None else T.StructType([T.StructField("line_no", T.LongType())])

    @property
    def record_schema(self) -> T.StructType:
        return T.StructType(list(schemas.MESSAGE.fields) + list(self.extra.fields))

    @property
    def read_schema(self) -> T.StructType:
        return schemas.with_field(self.record_schema, SEGMENT, T.LongType())

    def segments(self, spark: SparkSession) -> list[int]:
        """Numbers of the published segments, ascending (a folder listing, no data read)."""
        fs, root = filesystem(spark, self.path)
        if not fs.exists(root):
            return []
        prefix = f"{SEGMENT}="
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                found.append(int(name[len(prefix) :]))
        return sorted(found)

    def ensure(self, spark: SparkSession) -> MessageFolder:
        """Create the topic folder if needed, so a stream can start before the first segment."""
        fs, root = filesystem(spark, self.path)
        fs.mkdirs(root)
        return self

    def _records(self, rows: DataFrame) -> DataFrame:
        present = set(rows.columns)
        return rows.select(
            *[
                (F.col(field.name) if field.name in present else F.lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in self.record_schema.fields
            ]
        )

    def append(self, spark: SparkSession, records: DataFrame) -> int:
        """Append complete records (Kafka layout) as one new segment; returns its number."""
        existing = self.segments(spark)
        segment = (existing[-1] + 1) if existing else 0
        if not self.write_segment(spark, records, segment):
            raise FileExistsError(f"another job has published segment {segment} of {self.path}")
        return segment

    def write_segment(
        self, spark: SparkSession, records: DataFrame, segment: int, next_offsets: dict[int, int] | None = None
    ) -> bool:
        """Publish records as segment ``segment`` exactly once; returns False if it existed.

        Streams write micro-batch ``n`` as segment ``n``. The files are written to a hidden
        staging folder and renamed into place only when the segment does not exist yet, so
        a batch replayed after a crash neither publishes its messages twice nor replaces
        files a downstream stream may already have read. ``next_offsets`` are stored with the segment; by
        default they follow from the records' own offsets.
        """
        fs, root = filesystem(spark, self.path)
        new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        target = new_path(root, f"{SEGMENT}={segment:010d}")
        if fs.exists(target):
            log.info("segment %d of %s already published; replay skipped", segment, self.path)
            return False
        staging_name = f"_staging-{segment:010d}-{uuid.uuid4().hex[:12]}"
        rows = self._records(records).sortWithinPartitions("partition", "offset")
        rows.write.mode("error").parquet(f"{self.path}/{staging_name}")
        if next_offsets is None:
            next_offsets = self._following_offsets(spark, f"{self.path}/{staging_name}")
        write_new_text(spark, f"{self.path}/{staging_name}/{NEXT_OFFSETS}", json.dumps(next_offsets))
        staging = new_path(root, staging_name)
        if not fs.exists(target) and fs.rename(staging, target):
            return True
        published = fs.exists(target)  # by another attempt
        fs.delete(staging, True)
        if not published:
            raise OSError(f"segment {segment} of {self.path} could not be moved into place")
        return False

    def next_offsets(self, spark: SparkSession) -> dict[int, int]:
        """The offset that the next message of each topic partition gets; partitions without messages are absent."""
        existing = self.segments(spark)
        if not existing:
            return {}
        path = f"{self.path}/{SEGMENT}={existing[-1]:010d}/{NEXT_OFFSETS}"
        return {int(partition): offset for partition, offset in json.loads(read_text(spark, path)).items()}

    def _following_offsets(self, spark: SparkSession, folder: str) -> dict[int, int]:
        """The offsets that follow the records in ``folder`` and all published ones."""
        following = self.next_offsets(spark)
        staged = spark.read.schema(self.record_schema).parquet(folder).where("partition is not null and offset is not null")
        for row in staged.groupBy("partition").agg(F.max("offset").alias("last")).collect():
            following[row["partition"]] = max(following.get(row["partition"], 0), row["last"] + 1)
        return following

    def publish(self, spark: SparkSession, messages: DataFrame, segment: int | None = None) -> int:
        """Publish keyed messages (``key, value`` plus optional ``line_no``) as a segment.

        Assigns the topic partition from the key, the arrival time and the offset: in each partition,
        offsets continue from the segment before without a gap, in order of ``line_no`` if given. Returns the
        number of messages. With a ``segment`` number, a run that is repeated after a failure adds nothing.
        """
        existing = self.segments(spark)
        if segment is None:
            segment = existing[-1] + 1 if existing else 0
        elif segment in existing:
            return 0
        elif existing and segment < existing[-1]:
            raise ValueError(f"segment {segment} of {self.path} would come before messages already published")
        position = F.col("line_no") if "line_no" in messages.columns else F.monotonically_increasing_id()
        keyed = messages.select(
            "*", key_partition(F.col("key"), self.partitions).alias("partition"), position.alias("_position")
        )
        numbered, counts = number_rows(spark, keyed, ["_position"], within=("partition",))
        following = self.next_offsets(spark)
        before = F.lit(0).cast("long")
        for partition, offset in following.items():
            before = F.when(F.col("partition") == partition, F.lit(offset)).otherwise(before)
        records = numbered.select(
            *messages.columns,
            "partition",
            F.lit(self.topic).alias("topic"),
            (F.col(NUMBER) + before).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        for (partition,), count in counts.items():
            following[partition] = following.get(partition, 0) + count
        published = sum(counts.values()) if self.write_segment(spark, records, segment, following) else 0
        log.info("published %d messages to %s segment %d", published, self.path, segment)
        return published

    def read(self, spark: SparkSession) -> DataFrame:
        """All records of the topic as a batch DataFrame."""
        if not self.segments(spark):
            return spark.createDataFrame([], self.read_schema)
        return spark.read.schema(self.read_schema).option("basePath", self.path).parquet(self.path)

    def read_stream(
        self,
        spark: SparkSession,
        starting: str = "earliest",
        checkpoint: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        """The topic as a streaming DataFrame.

        ``starting="latest"`` needs the stream's ``checkpoint``: on first start it records
        the newest existing segment there and only later segments are read.
        """
        self.ensure(spark)
        reader = spark.readStream.schema(self.read_schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        stream = reader.parquet(self.path)
        if starting == "latest":
            if checkpoint is None:
                raise ValueError("starting='latest' needs the stream's checkpoint location")
            stream = stream.where(F.col(SEGMENT) > F.lit(self._starting_segment(spark, checkpoint)))
        elif starting != "earliest":
            raise ValueError(f"unknown starting position {starting!r}")
        return stream

    def _starting_segment(self, spark: SparkSession, checkpoint: str) -> int:
        """Segment after which a 'latest' stream starts, fixed at its first start."""
        fs, root = filesystem(spark, checkpoint)
        jvm = spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(root, _START_MARKER)
        if fs.exists(marker):
            stream_in = fs.open(marker)
            try:
                return int(stream_in.readUTF())
            finally:
                stream_in.close()
        started = fs.exists(jvm.org.apache.hadoop.fs.Path(root, "offsets"))
        existing = self.segments(spark)
        position = -1 if started or not existing else existing[-1]
        fs.mkdirs(root)
        out = fs.create(marker, False)
        try:
            out.writeUTF(str(position))
        finally:
            out.close()
        return position


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, starting: str = "latest", **options: str
) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    for name, value in options.items():
        reader = reader.option(name, value)
    return reader.load()


class LineFolder:
    """A folder of captured feed lines (``line_no, value``), appended in segments.

    A file stream over the folder reads the capture as it grows, in segment order.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    @property
    def read_schema(self) -> T.StructType:
        return schemas.with_field(schemas.FEED_LINE, SEGMENT, T.LongType())

    def append(self, spark: SparkSession, lines: DataFrame) -> int:
        """Append captured lines as the next segment, in line order; returns its number."""
        fs, root = filesystem(spark, self.path)
        existing = []
        if fs.exists(root):
            existing = sorted(
                int(st.getPath().getName().split("=")[1])
                for st in fs.listStatus(root)
                if st.isDirectory() and st.getPath().getName().startswith(f"{SEGMENT}=")
            )
        segment = (existing[-1] + 1) if existing else 0
        rows = lines.select("line_no", "value").sortWithinPartitions("line_no")
        rows.write.mode("error").parquet(f"{self.path}/{SEGMENT}={segment:010d}")
        return segment

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """The capture as a streaming DataFrame of ``line_no, value``."""
        fs, root = filesystem(spark, self.path)
        fs.mkdirs(root)
        reader = spark.readStream.schema(self.read_schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.path).select("line_no", "value")


def write_kafka(messages: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Publish keyed messages (``key, value``) to a Kafka topic.

    Kafka assigns the partition from the key, so one site's messages stay in order within
    one partition. Needs the Kafka connector on the classpath.
    """
    writer = (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
    )
    for name, value in options.items():
        writer = writer.option(name, value)
    writer.save()
