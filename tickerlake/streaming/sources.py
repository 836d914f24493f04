"""Streaming sources of broker messages and landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerlake import schemas


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None,
                       options: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic as a stream of envelopes (key, value, topic, partition, ...).

    Starts from the earliest retained offset unless told otherwise, so a
    loader started after its producer loses nothing.  Needs the
    ``spark-sql-kafka-0-10`` package on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table ``<data_dir>/<name>.parquet`` read as a file stream.

    The file source needs a directory as its base, so the table file is
    addressed as a one-file glob inside ``data_dir``.
    """
    reader = spark.readStream.schema(schema).option("basePath", data_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    base = data_dir.rstrip("/")
    return reader.parquet(f"{base}/[{name[0]}]{name[1:]}.parquet")


def folder_stream(spark: SparkSession, path: str, schema: StructType | str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream; new files are new input."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def landed_topic_stream(spark: SparkSession, data_dir: str, name: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic landed as a Parquet table of envelopes, read as a stream."""
    return table_stream(spark, data_dir, name, schemas.MESSAGE_ENVELOPE,
                        max_files_per_trigger)
