"""The live job: every trigger, validate and normalize new ticks and keep the
per-symbol series, the latest snapshot and three leaderboards current.

One streaming query; its `foreachBatch` parses each record once and writes

* series points (last arrival per code and millisecond within the batch, with
  the arrival key so readers resolve across batches);
* quarantined records with their first failing reason;
* the snapshot: the previous batch's snapshot merged with this batch's last tick
  per code by arrival key. It has one row per symbol, so every batch rewrites it
  whole and ranks all of it, quiet symbols included;
* the three leaderboards over that snapshot.

Outputs live under one folder: `series/`, `quarantine/`, `snapshot/`, `boards/`.
A batch that runs again rewrites its own folders and reads only the snapshot its
predecessor committed, so a restart from the checkpoint neither loses nor doubles
anything. Old folders are reused or merged, so their number stays small.

With a `store`, each batch also writes what it changed to a key-value store; if that
fails, so does the batch, and it runs again after a restart.
"""

from __future__ import annotations

import math
import os
import time
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tickforge.operators import series as S
from tickforge.operators import snapshot as N
from tickforge.operators.ticks import arrival_key, checked_records, dedupe_records, normalize, rejected_records
from tickforge.plans.live import export_serving_records, serving_records
from tickforge.sources.tables import spread
from tickforge.streaming import runner


class ProgressGauges(StreamingQueryListener):
    """Publishes input rate, processed rate and batch latency after every batch.

    Latency is `durationMs["triggerExecution"]`; missing figures publish as 0.
    `publish(query_id, run_id, batch_id, input_rate, processed_rate, latency_ms)`
    is caller-supplied (for example a metrics-gauge setter)."""

    def __init__(self, publish: Callable[..., None] | None = None):
        super().__init__()
        self.publish = publish
        self.reports: list[tuple] = []

    @staticmethod
    def _num(x) -> float:
        return 0.0 if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        row = (str(p.id), str(p.runId), int(p.batchId), self._num(p.inputRowsPerSecond),
               self._num(p.processedRowsPerSecond), int((p.durationMs or {}).get("triggerExecution", 0) or 0))
        self.reports.append(row)
        if self.publish:
            self.publish(*row)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


@dataclass
class LivePipeline:
    out_dir: str
    queries: list[StreamingQuery] = field(default_factory=list)
    gauges: ProgressGauges | None = None

    def stop(self) -> None:
        """Stop each query once the batch it is working on is done and committed.

        A batch that starts in that very moment is cancelled; it runs again, whole, after a restart."""
        for q in self.queries:
            done = q.lastProgress and q.lastProgress["batchId"]
            while q.isActive and q.status["isTriggerActive"] and (
                    q.lastProgress and q.lastProgress["batchId"]) == done:
                time.sleep(0.05)
            q.stop()

    def await_all(self) -> None:
        for q in self.queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError(str(q.exception()))


SNAPSHOT_KEY = ["_arrival_time", "_partition", "_offset"]


def _merge_snapshot(spark: SparkSession, out_dir: str, batch_id: int, ticks: DataFrame) -> DataFrame:
    """Previous snapshot plus this batch's ticks, last arrival per code wins; `changed` tells which codes had ticks."""
    fields = [F.col(c) for c in N.SNAPSHOT_SOURCE[1:]]
    arrival = F.struct(F.col("timestamp").alias("_arrival_time"), F.col("partition").alias("_partition"),
                       F.col("offset").alias("_offset"))
    cand = ticks.select("code", F.struct(*fields).alias("_s"), arrival.alias("_k"), F.lit(True).alias("_new"))
    if batch_id > 0:
        prev = runner.read_current(spark, os.path.join(out_dir, "snapshot"), batch_id - 1).select(
            "code", F.struct(F.col("trade_price"), F.col("timestamp").alias("trade_timestamp"),
                             "acc_trade_volume_24h", F.col("change_rate").alias("signed_change_rate"),
                             "high_price", "low_price", "trade_volume").alias("_s"),
            F.struct(*SNAPSHOT_KEY).alias("_k"), F.lit(False).alias("_new"))
        cand = cand.unionByName(prev)
    last = cand.groupBy("code").agg(F.max_by(F.struct("_s", "_k"), "_k").alias("_l"), F.max("_new").alias("changed"))
    return last.select("code", F.col("_l._s.trade_price"), F.col("_l._s.trade_timestamp").alias("timestamp"),
                       F.col("_l._s.acc_trade_volume_24h"), F.col("_l._s.signed_change_rate").alias("change_rate"),
                       F.col("_l._s.high_price"), F.col("_l._s.low_price"), F.col("_l._s.trade_volume"),
                       *[F.col(f"_l._k.{k}") for k in SNAPSHOT_KEY], "changed")


def _current_points(series: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """This batch's points, with the value of an earlier batch where that one arrived later.

    Only a tick that arrived before its symbol's last one can be outdated. Those are rare, so the series
    table is seldom read."""
    if batch_id == 0:
        return series
    spark, point = series.sparkSession, ["code", "metric", "ts_ms"]
    arrival = lambda *names: F.struct(*[F.col(n).alias(k) for n, k in zip(names, SNAPSHOT_KEY)])
    last = runner.read_current(spark, os.path.join(out_dir, "snapshot"), batch_id - 1).select(
        "code", arrival(*SNAPSHOT_KEY).alias("_last"))
    behind = series.join(last, "code").where(arrival("arrival_time", "partition", "offset") < F.col("_last")).select(*point)
    if behind.isEmpty():
        return series
    resolved = live_series(spark, out_dir).join(behind, point, "left_semi")
    return series.select(*point, "value").join(behind, point, "left_anti").unionByName(resolved)


def _live_batch(out_dir: str, store: Callable[[int], object] | None, merge_every: int):
    def write(raw: DataFrame, batch_id: int) -> None:
        batch = checked_records(spread(raw, ["topic", "partition", "offset"]), dedupe=False)
        valid = normalize(batch.where(F.col("reason").isNull()).drop("value"))
        per_ms = (valid.groupBy("code", F.col("trade_timestamp").alias("ts_ms"))
                  .agg(F.max_by(F.struct(*[F.col(c) for c in dict.fromkeys(S.METRICS.values())],
                                         F.col("timestamp").alias("arrival_time"), "partition", "offset"),
                                arrival_key()).alias("_t"))
                  .select("code", "ts_ms", "_t.*"))
        pts = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(src).alias("value"))
                        for m, src in S.METRICS.items()])
        series = per_ms.select("code", "ts_ms", "arrival_time", "partition", "offset", F.inline(pts))
        snapshot = _merge_snapshot(raw.sparkSession, out_dir, batch_id, valid)
        boards = N.rank_boards(snapshot.select(*N.SNAPSHOT_COLUMNS))
        # With a store, ticks and boards are needed twice: for their tables and for the store.
        reused = [batch, snapshot, per_ms, boards] if store else [batch, snapshot]
        try:
            for table in reused:
                table.persist()
            runner.write_added(series, os.path.join(out_dir, "series"), batch_id, merge_every)
            runner.write_added(dedupe_records(rejected_records(batch)), os.path.join(out_dir, "quarantine"), batch_id,
                               merge_every)
            runner.write_current(snapshot.drop("changed"), os.path.join(out_dir, "snapshot"), batch_id)
            runner.write_current(boards, os.path.join(out_dir, "boards"), batch_id)
            if store:
                points = _current_points(series, out_dir, batch_id)
                export_serving_records(serving_records(points, snapshot.where("changed"), boards), lambda: store(batch_id))
        finally:
            for table in reversed(reused):
                table.unpersist()
    return write


def run_live_pipeline(raw: DataFrame, out_dir: str, checkpoint_dir: str, trigger: str | None = "5 seconds",
                      publish: Callable[..., None] | None = None, store: Callable[[int], object] | None = None,
                      merge_every: int = 720) -> LivePipeline:
    """Start the live job on a stream of landed topic rows.

    `trigger=None` processes what is available and stops (replay/backfill).
    `store(batch_id)` runs on the executors and returns a client with `write(rows)`. The
    store keeps what was written last; the last tick to arrive wins even where the stream
    delivers a symbol's records in another order.
    `merge_every` batches of series and quarantine become one folder (720: one an hour)."""
    spark = raw.sparkSession
    gauges = ProgressGauges(publish)
    spark.streams.addListener(gauges)
    q = runner.start(raw, os.path.join(checkpoint_dir, "live"), mode="append", trigger=trigger,
                     foreach_batch=_live_batch(out_dir, store, merge_every))
    return LivePipeline(out_dir=out_dir, queries=[q], gauges=gauges)


def live_series(spark: SparkSession, out_dir: str) -> DataFrame:
    """The series table as of the last batch: last-arriving value per key."""
    t = runner.read_added(spark, os.path.join(out_dir, "series"))
    return (t.groupBy("code", "metric", "ts_ms")
            .agg(F.max_by("value", F.struct("arrival_time", "partition", "offset")).alias("value")))


def live_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    return runner.read_current(spark, os.path.join(out_dir, "snapshot")).select(*N.SNAPSHOT_COLUMNS)


def live_boards(spark: SparkSession, out_dir: str) -> DataFrame:
    return runner.read_current(spark, os.path.join(out_dir, "boards"))


def live_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rejected record once, with its reason; landing copies may come in different batches."""
    return dedupe_records(runner.read_added(spark, os.path.join(out_dir, "quarantine")))
