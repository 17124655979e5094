"""Readers and writers for CDC topics backed by Kafka or by directories of Parquet files."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rowtide.operators.numbering import assign_sequence_numbers
from rowtide.storage.folders import Folder
from rowtide.storage.tables import Table
from rowtide.storage.versions import CommitMetadata

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition int, topic string, msg_time timestamp, "
    "msg_key binary, msg_value binary"
)

# Limit micro-batches to a few minutes of work, so an interruption during a backlog loses at most that.
_BATCH_BYTES_PER_CORE = 2**30
_BATCH_MESSAGES_PER_CORE = 20_000_000


def build_kafka_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Build options to subscribe over TLS from the earliest offset, skipping expired offsets."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.security.protocol": "SSL",
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Read a Kafka topic as a stream. Requires Spark's Kafka connector on the classpath."""
    num_cores = spark.sparkContext.defaultParallelism
    # By default Spark runs one task per topic partition, which can leave cores idle.
    batch_options = {
        "minPartitions": num_cores,
        "maxOffsetsPerTrigger": num_cores * _BATCH_MESSAGES_PER_CORE,
    }
    reader_options = (
        build_kafka_options(bootstrap_servers, topic) | batch_options | options
    )
    return from_kafka_records(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match `MESSAGE_SCHEMA`."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        "topic",
        col("timestamp").alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or the files in a directory as they arrive.

    `options` are passed to Spark's file source and can override the default micro-batch size limit.
    """
    if "maxFilesPerTrigger" not in options:
        num_cores = spark.sparkContext.defaultParallelism
        options.setdefault("maxBytesPerTrigger", str(num_cores * _BATCH_BYTES_PER_CORE))
    if Folder(spark, path).is_file():
        # The file source only accepts a directory or a glob, so match the single file with a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Format messages for the Kafka sink. One task sends all messages for a key, in `place` order."""
    return (
        messages.repartition("msg_key")
        .sortWithinPartitions("place")
        .selectExpr(
            "topic",
            "msg_partition AS partition",
            "msg_key AS key",
            "msg_value AS value",
        )
    )


class Topic(Protocol):
    """A message sink that tracks the producer's progress."""

    def marks(self) -> CommitMetadata:
        """Return the merged commit metadata of all deliveries, with later values taking precedence."""

    def deliver(self, messages: DataFrame, marks: CommitMetadata) -> None:
        """Append the output of `plans.capture.build_topic_messages`."""


class KafkaTopic:
    """A Kafka topic whose delivery progress is stored in a directory under `progress_root`.

    Delivery is at-least-once: Spark's connector is not transactional, so a run that fails partway
    resends its messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        progress_root: str,
        topic: str,
    ):
        options = build_kafka_options(bootstrap_servers, topic).items()
        self.connection = {
            name: value for name, value in options if name.startswith("kafka.")
        }
        self.progress = Table(spark, (Folder(spark, progress_root) / topic).path)

    def marks(self) -> CommitMetadata:
        return self.progress.marks()

    def deliver(self, messages: DataFrame, marks: CommitMetadata) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.connection
        ).save()
        self.progress.replace(messages.limit(0), marks={**self.marks(), **marks})


class TopicFolder:
    """A topic stored as Parquet files, for backfills, replays and deployments without a broker."""

    def __init__(self, spark: SparkSession, root: str, topic: str):
        self.spark = spark
        self.folder = Folder(spark, root) / topic
        self._deliveries = Table(spark, self.folder.path)

    def marks(self) -> CommitMetadata:
        return self._deliveries.marks()

    def deliver(self, messages: DataFrame, marks: CommitMetadata) -> None:
        """Assign each partition's next offsets, then commit the messages and `marks` atomically."""
        numbered_df, end_offsets = assign_sequence_numbers(
            messages, "msg_partition", ["place"], "msg_offset", self._ends()
        )
        self._deliveries.append(
            numbered_df.drop("place"),
            marks={**marks, "ends": sorted(end_offsets.items())},
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have offsets. Only use this before the first `deliver` call."""
        columns = StructType.fromDDL(MESSAGE_SCHEMA).names
        messages.select(*columns).write.mode("append").parquet(self.folder.path)

    def read(self) -> DataFrame:
        """Read all messages. `log_pos` is set for those delivered from a binlog."""
        reader = self.spark.read.schema(f"{MESSAGE_SCHEMA}, log_pos bigint")
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def stream(self, **options: str) -> DataFrame:
        options["recursiveFileLookup"] = "true"
        return read_parquet_stream(
            self.spark, self.folder.path, MESSAGE_SCHEMA, **options
        )

    def _ends(self) -> dict[int, int]:
        """Return the end offset (last offset + 1) of each partition."""
        if self._deliveries.exists() or not self.folder.exists():
            return dict(self.marks().get("ends", []))
        return dict(
            self.read().groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
        )
