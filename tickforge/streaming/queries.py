"""Streaming queries over the landed topic, each a function of (spark, data_dir).

Each one reads the topic as a stream, drains it with an `availableNow` trigger
into a checkpointed sink under the shared checkpoint folder, and returns the
final table. The same operators run with a processing-time trigger on a live
source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions import timecols as tc
from tickforge.operators.markets import krw_markets
from tickforge.operators.sequence import segmented_lag, segmented_running_max
from tickforge.sources import tables as TB
from tickforge.sources.store import FolderStore, stored_entries
from tickforge.sources.workdir import fresh_dir
from tickforge.streaming import live, runner
from tickforge.streaming import ticks as ST


def _source(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return TB.read_tick_stream(spark, TB.table_path(data_dir, TB.TICK_LOG), max_files)


def _run_update(spark, stream, keys, purpose):
    root = fresh_dir(spark, purpose)
    runner.run_available(stream, os.path.join(root, "checkpoint"), mode="update",
                         foreach_batch=runner.batch_writer(os.path.join(root, "out")))
    return runner.resolve_latest(runner.read_batches(spark, os.path.join(root, "out")), keys)


def _run_append(spark, stream, purpose):
    root = fresh_dir(spark, purpose)
    runner.run_available(stream, os.path.join(root, "checkpoint"), mode="append",
                         foreach_batch=runner.batch_writer(os.path.join(root, "out")))
    return runner.read_batches(spark, os.path.join(root, "out")).drop("batch")


def stream_candle_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_update(spark, ST.candle_updates(_source(spark, data_dir)), ST.CANDLE_KEYS, "stream-candles")
    return ST.candle_columns(out)


def stream_candles_watermark(spark: SparkSession, data_dir: str, delay: str = "2 minutes") -> DataFrame:
    return _run_append(spark, ST.watermarked_candles(_source(spark, data_dir), delay), "stream-candles-wm")


def stream_tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_update(spark, ST.tick_counts(_source(spark, data_dir)), ["code"], "stream-counts")


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_update(spark, ST.first_copies(_source(spark, data_dir)), ["h"], "stream-dedup")
    return out.select("_f.partition", "_f.offset", "_f.code", "_f.trade_timestamp")


def stream_price_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.03) -> DataFrame:
    out = _run_update(spark, ST.minute_ranges(_source(spark, data_dir)), ["code", "_ws"], "stream-alerts")
    r = out.withColumn("range_pct", (F.col("high") - F.col("low")) / F.col("low"))
    return r.where(F.col("range_pct") > threshold).select(
        "code", tc.ms_to_ts(F.col("_ws")).alias("window_start"), "low", "high", "range_pct")


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_update(spark, ST.sliding_volume(_source(spark, data_dir)), ["code", "window_start", "window_end"],
                       "stream-sliding").select("code", "window_start", "window_end", "volume", "ticks")


def activity_sessions(per_ms: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Cut sessions from per-(code, trade ms) activity: a gap of `gap_minutes` or
    more starts a new session.

    The previous tick time and the running session start are computed per
    (code, hour) with stitched hour boundaries, so a hot symbol's history is
    spread over many tasks."""
    gap = gap_minutes * tc.MINUTE_MS
    seg = tc.floor_to(F.col("trade_timestamp"), tc.HOUR_MS)
    lagged = segmented_lag(per_ms, ["code"], ["trade_timestamp"], seg, ["trade_timestamp"])
    prev = F.col("prev_trade_timestamp")
    starts = lagged.withColumn("_brk", F.when(prev.isNull() | (F.col("trade_timestamp") - prev >= gap),
                                              F.col("trade_timestamp")))
    s = segmented_running_max(starts, ["code"], ["trade_timestamp"], seg, "_brk", "_start")
    g = s.groupBy("code", "_start").agg(F.max("trade_timestamp").alias("_hi"), F.sum("ticks").alias("ticks"),
                                        F.sum("volume").alias("volume"))
    return g.select("code", tc.ms_to_ts(F.col("_start")).alias("session_start"),
                    tc.ms_to_ts(F.col("_hi") + gap).alias("session_end"), "ticks", "volume")


def stream_activity_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 5) -> DataFrame:
    """Session windows cut on read from the streamed per-millisecond activity.

    The stream keeps (code, trade ms) counts and volumes; a late tick merges
    into its millisecond, and sessions are recut from the whole state, so late
    ticks that bridge two sessions merge them."""
    per = _run_update(spark, ST.per_ms_activity(_source(spark, data_dir)), ["code", "trade_timestamp"],
                      "stream-sessions")
    return activity_sessions(per, gap_minutes)


def stream_subscribed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    markets = krw_markets(TB.read_table(spark, data_dir, TB.MARKET_LISTS))
    return _run_append(spark, ST.subscribed_ticks(_source(spark, data_dir), markets), "stream-subscribed")


def _run_live(spark: SparkSession, data_dir: str, root: str, **options) -> None:
    pipe = live.run_live_pipeline(_source(spark, data_dir), os.path.join(root, "out"),
                                  os.path.join(root, "checkpoint"), trigger=None, **options)
    try:
        pipe.await_all()
    finally:
        spark.streams.removeListener(pipe.gauges)


def live_market_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job over the whole topic and return the final snapshot."""
    root = fresh_dir(spark, "live")
    _run_live(spark, data_dir, root)
    return live.live_snapshot(spark, os.path.join(root, "out"))


def live_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job over the whole topic with a key-value store; return the store's content."""
    root = fresh_dir(spark, "live-store")
    folder = os.path.join(root, "store")
    _run_live(spark, data_dir, root, store=lambda batch_id: FolderStore(folder, batch_id))
    return stored_entries(spark, folder)
