"""Readers for the landed tables, in batch and as streams.

Each table is a Parquet dataset named `<name>.parquet` under a data folder. Only
the columns a query uses survive column pruning, and filters on envelope columns
reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TICK_LOG = "tick_log"
WS_FRAMES = "ws_frames"
PRODUCER_SESSIONS = "producer_sessions"
MARKET_LISTS = "market_lists"
PROGRESS_EVENTS = "progress_events"

PARSE_TASKS = "spark.tickforge.parseTasks"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ws_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, WS_FRAMES), ["session_id", "frame_no"])


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-distribute a scan over as many tasks as the setting `spark.tickforge.parseTasks` says.

    Unset, which suits tables of many files or row groups, a scan keeps its own splits
    and no payload is shuffled. Set it where a table lands as files that cannot be split
    (one big row group), which one core would otherwise parse alone. The hash on the
    record key also serves the aggregate that drops landing copies.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks), *keys) if tasks else df


def read_tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded read of everything the landed topic holds."""
    return spread(read_table(spark, data_dir, TICK_LOG), ["topic", "partition", "offset"])


def read_tick_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of landed topic files; new files become new micro-batches."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A table landed as one file: watch its folder for that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` names a single file, on any Hadoop file system."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(hpath).isFile())
    except Exception:
        return os.path.isfile(path)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, start: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", start))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def read_kafka_log(spark: SparkSession, servers: str, topic: str,
                   start: str = "earliest", end: str = "latest") -> DataFrame:
    """Bounded read of a Kafka topic between two offset specs."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", start)
            .option("endingOffsets", end)
            .load())
