"""Running streaming queries and keyed, replay-safe micro-batch sinks.

`foreachBatch` is at-least-once: after a failure a batch may run again. Every
sink here writes a batch into its own `batch=<id>` folder with overwrite, so a
replayed batch replaces its earlier attempt instead of adding to it.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.sources.sinks import path_exists

# Folders that the versions of a rewritten table take turns in.
TURNS = 4


def start(stream: DataFrame, checkpoint: str, *, mode: str = "update", trigger: str | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None, path: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query. `trigger=None` drains what is available now and stops;
    otherwise a processing-time interval such as '5 seconds'."""
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    return w.format("parquet").start(path)


def run_available(stream: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """Process everything available, then stop; errors of the query are raised."""
    q = start(stream, checkpoint, trigger=None, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to `path/batch=<id>`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))
    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batches written by `batch_writer`, with the `batch` column."""
    return spark.read.parquet(path)


def resolve_latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Final keyed table from update-mode changes: the row of the latest batch per key."""
    values = [c for c in changes.columns if c not in keys and c != "batch"]
    return (changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
            .select(*keys, "_v.*"))


def write_current(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write a table that every batch rewrites whole. Batches take turns in a few folders, so
    the previous one stays readable and nothing piles up."""
    (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .parquet(os.path.join(path, f"turn={batch_id % TURNS}")))


def read_current(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """The table as `batch_id` left it (default: the latest batch)."""
    if batch_id is None:
        t = spark.read.parquet(path)
        batch_id = t.agg(F.max("batch")).first()[0]
    else:
        t = spark.read.parquet(os.path.join(path, f"turn={batch_id % TURNS}"))
    return t.where(F.col("batch") == F.lit(batch_id)).drop("batch", "turn")


def write_added(batch: DataFrame, path: str, batch_id: int, merge_every: int) -> None:
    """Add a batch to a table that grows, merging every `merge_every` batches into one folder.

    Batches take turns in `merge_every` folders. Before the turns start again, their rows
    are copied to a merged folder, once: a batch that runs again finds the finished copy
    and leaves it. The scan packs the small files into few tasks, so few files result.
    Until its turn is overwritten a row is there twice, so readers take each key once."""
    turns = os.path.join(path, "part=turn-")
    if batch_id and batch_id % merge_every == 0:
        merged = os.path.join(path, f"part=merged-{batch_id}")
        if not path_exists(batch.sparkSession, os.path.join(merged, "_SUCCESS")):
            rows = batch.sparkSession.read.schema(batch.schema).parquet(*[f"{turns}{i}" for i in range(merge_every)])
            rows.write.mode("overwrite").parquet(merged)
    batch.write.mode("overwrite").parquet(f"{turns}{batch_id % merge_every}")


def read_added(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("part")
