"""Candle archive jobs: one KST trading day, or every day in the topic.

Each job is one Spark action over the topic: parse, filter, aggregate, write.
Stage counts ride along on the same scan through `observe`, instead of separate
counting passes over the log.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickforge.functions import timecols as tc
from tickforge.functions.schemas import TRADE_FIELDS
from tickforge.operators import candles as C
from tickforge.operators.ticks import arrival_key, dedupe_records, parse_records
from tickforge.sources import sinks
from tickforge.sources.tables import read_tick_log
from tickforge.sources.workdir import fresh_dir


@dataclass
class ArchiveReport:
    path: str
    day: dt.date | None
    stage_counts: dict[str, int] = field(default_factory=dict)
    sample: list = field(default_factory=list)


def archive_candles(log: DataFrame, path: str, day: dt.date | str | None = None, *,
                    all_days: bool = False, mode: str = "overwrite", sample_rows: int = 5) -> ArchiveReport:
    """Write 1-minute candles of one KST day (or of every day) to a partitioned archive.

    A rerun replaces the days it covers: symbols that no longer have candles on such a
    day lose those of the earlier run. The `raw` count includes landing copies, the
    later counts do not."""
    raw_obs, parsed_obs, day_obs = Observation("raw"), Observation("parsed"), Observation("in_day")
    counted = log.observe(raw_obs, F.count(F.lit(1)).alias("raw"))
    recs = parse_records(counted, TRADE_FIELDS).observe(parsed_obs, F.count(F.lit(1)).alias("parsed"))
    if all_days:
        d = None
        kept = recs.where(F.col("trade_timestamp").isNotNull())
    else:
        d = tc.yesterday() if day is None else tc.as_date(day)
        kept = C.filter_trading_day(recs, d)
    kept = kept.observe(day_obs, F.count(F.lit(1)).alias("in_day"))
    candle_obs = Observation("candles")
    candles = C.with_partition_date(C.ohlcv_candles(kept, "1 minute")).observe(
        candle_obs, F.count(F.lit(1)).alias("candles"))
    rerun = mode == "overwrite" and sinks.path_exists(log.sparkSession, path)
    replaced = None
    if rerun and all_days:
        # The days covered are known from the candles only; keep them for the write.
        candles = candles.persist()
        replaced = candles.select("date").distinct()
    elif rerun:
        replaced = log.sparkSession.range(1).select(F.lit(d.isoformat()).cast("date").alias("date"))
    sinks.write_candles(candles, path, mode, replaced)
    report = ArchiveReport(path=path, day=d)
    for obs in (raw_obs, parsed_obs, day_obs, candle_obs):
        report.stage_counts.update(obs.get)
    candles.unpersist()
    if sample_rows:
        report.sample = sample_ticks(log, sample_rows).collect()
    return report


def sample_ticks(log: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest-arriving records with code, trade time and the trade time formatted (UTC).

    The log times of the first n records bound the scan, so only these records are parsed. A few rows more are
    read first, as some may be copies; if too few records are among them, four times as many."""
    keys = log.select(F.unix_micros("timestamp").alias("at"), "partition", "offset", "topic")
    size = 4 * n
    while True:
        rows = keys.orderBy("at", "partition", "offset").limit(size).collect()
        first = list(dict.fromkeys(rows))[:n]
        if len(first) == n or len(rows) < size:
            break
        size *= 4
    until = first[-1].at if first else None
    early = dedupe_records(log.where(F.col("timestamp") <= F.timestamp_micros(F.lit(until).cast("long"))))
    recs = parse_records(early.orderBy(arrival_key()).limit(n), ["code", "trade_timestamp"], dedupe=False)
    return recs.orderBy(arrival_key()).select(
        "code", "trade_timestamp",
        F.date_format(tc.ms_to_ts(F.col("trade_timestamp")), "yyyy-MM-dd HH:mm:ss.SSS").alias("trade_time"))


def daily_candle_archive(spark: SparkSession, data_dir: str, day: str | None = "2025-11-05",
                         out_path: str | None = None) -> DataFrame:
    """Archive one KST trading day and return that day's archived candles."""
    path = out_path or fresh_dir(spark, "candles")
    rep = archive_candles(read_tick_log(spark, data_dir), path, day)
    return sinks.read_candles(spark, path).where(F.col("date") == F.lit(rep.day.isoformat()).cast("date"))


def candle_backfill(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Archive every KST day present in the topic and return the archive."""
    path = out_path or fresh_dir(spark, "candles")
    archive_candles(read_tick_log(spark, data_dir), path, all_days=True, sample_rows=0)
    return sinks.read_candles(spark, path)


def candle_archive_read(spark: SparkSession, data_dir: str, code: str = "KRW-BTC",
                        first_date: str = "2025-11-05", last_date: str = "2025-11-07") -> DataFrame:
    """Backfill a fresh archive, then read one symbol's candles for a date range."""
    path = fresh_dir(spark, "candles")
    archive_candles(read_tick_log(spark, data_dir), path, all_days=True, sample_rows=0)
    return sinks.read_candle_range(spark, path, code, first_date, last_date)


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-hour candles per symbol over the whole topic."""
    recs = parse_records(read_tick_log(spark, data_dir), TRADE_FIELDS)
    return C.ohlcv_candles(recs, "1 hour")


def candles_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 1-minute candles of the topic (the backfill rows) without writing them."""
    recs = parse_records(read_tick_log(spark, data_dir), TRADE_FIELDS)
    return C.with_partition_date(C.ohlcv_candles(recs, "1 minute"))
