"""Live-store views rebuilt in batch from the whole topic: series, snapshots,
leaderboards and the dashboard queries that read them.

Snapshots and series keep the last-arriving value, which landing copies cannot
change, so these plans skip the landing-dedup shuffle and aggregate straight
from the parsed scan (partial aggregation first, then one shuffle by key).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions import timecols as tc
from tickforge.operators import series as S
from tickforge.operators import snapshot as N
from tickforge.operators import candles as C
from tickforge.operators.candles import filter_trading_day
from tickforge.functions.schemas import TRADE_FIELDS
from tickforge.operators.ticks import arrival_key, normalize, parse_records, valid_ticks
from tickforge.sources.store import FolderStore, stored_entries
from tickforge.sources.tables import read_tick_log
from tickforge.sources.workdir import fresh_dir


def _snapshot_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ticks(read_tick_log(spark, data_dir), N.SNAPSHOT_SOURCE, dedupe=False)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-arriving valid tick per code, normalized as the live store holds it."""
    return N.latest_snapshot(_snapshot_ticks(spark, data_dir), "arrival")


def snapshot_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tick with the greatest trade time per code (ties: last arrival)."""
    return N.latest_snapshot(_snapshot_ticks(spark, data_dir), "event")


def snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = "2025-11-10") -> DataFrame:
    """The snapshot as it stood at KST midnight of `as_of` (log time cut)."""
    cut = tc.local_midnight_ms(as_of)
    log = read_tick_log(spark, data_dir).where(F.col("timestamp") < tc.ms_to_ts(F.lit(cut)))
    return N.latest_snapshot(valid_ticks(log, N.SNAPSHOT_SOURCE, dedupe=False), "arrival")


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.rank_boards(latest_snapshot(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return N.top_n(leaderboards(spark, data_dir), n)


def symbol_card(spark: SparkSession, data_dir: str, code: str = "KRW-BTC") -> DataFrame:
    return N.symbol_card(latest_snapshot(spark, data_dir), code)


def compare_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.compare_volumes(latest_snapshot(spark, data_dir))


def turnover_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.turnover_share(latest_snapshot(spark, data_dir))


def series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated series of the whole topic (not written)."""
    return S.series_from_ticks(valid_ticks(read_tick_log(spark, data_dir), S.SERIES_FIELDS, dedupe=False))


def write_series(series: DataFrame, path: str) -> None:
    """Series table partitioned by metric, range-partitioned on (metric, code, time)
    and sorted within files: a hot symbol's series splits across tasks by time,
    and range reads skip row groups by their code and ts_ms statistics.
    Overwrite makes reruns and replays idempotent."""
    (series.repartitionByRange("metric", "code", "ts_ms").sortWithinPartitions("metric", "code", "ts_ms")
     .write.mode("overwrite").partitionBy("metric").parquet(path))


def series_backfill(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    path = out_path or fresh_dir(spark, "series")
    write_series(series_frame(spark, data_dir), path)
    return spark.read.parquet(path).select("code", "metric", "ts_ms", "value")


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_catalog(series_frame(spark, data_dir))


def series_range(spark: SparkSession, data_dir: str, codes: tuple[str, ...] = ("KRW-BTC", "KRW-USDT"),
                 metrics: tuple[str, ...] = ("price", "trade_volume"),
                 start: str = "2025-11-05", end: str = "2025-11-06") -> DataFrame:
    return S.series_range(series_frame(spark, data_dir), list(codes), list(metrics),
                          tc.local_midnight_ms(start), tc.local_midnight_ms(end))


def compare_change_rates(spark: SparkSession, data_dir: str,
                         codes: tuple[str, ...] = ("KRW-BTC", "KRW-USDT")) -> DataFrame:
    return S.compare_metric(series_frame(spark, data_dir), list(codes), "change_rate", "1 minute")


def live_candles(spark: SparkSession, data_dir: str, code: str = "KRW-BTC") -> DataFrame:
    return S.live_candles(series_frame(spark, data_dir), code)


def candle_source_diff(spark: SparkSession, data_dir: str, day: str = "2025-11-05") -> DataFrame:
    """Minutes where archive candles (every message) and live-series candles differ."""
    return C.candle_differences(filter_trading_day(parse_records(read_tick_log(spark, data_dir), TRADE_FIELDS), day))


def leaderboard_history(spark: SparkSession, data_dir: str, board_size: int = 10) -> DataFrame:
    """Top codes by 24-hour volume as the live board stood at every UTC hour end.

    Each code's last-arriving tick per log hour is carried forward over the hour
    ends that follow it; the grid is codes x hours, bounded by the symbol count
    and the time span, never by the tick volume.
    """
    log = read_tick_log(spark, data_dir)
    bounds = log.agg(F.min(tc.ts_to_ms(F.col("timestamp"))).alias("lo"),
                     F.max(tc.ts_to_ms(F.col("timestamp"))).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "hour_end timestamp, rank bigint, code string, score double")
    lo_ms, hi_ms = int(bounds["lo"]), int(bounds["hi"])
    first_h = lo_ms - lo_ms % tc.HOUR_MS + tc.HOUR_MS
    last_h = hi_ms if hi_ms % tc.HOUR_MS == 0 else hi_ms - hi_ms % tc.HOUR_MS + tc.HOUR_MS
    ticks = normalize(valid_ticks(log, ["code", "acc_trade_volume_24h"], dedupe=False))
    per_hour = (ticks.withColumn("_h", tc.floor_to(tc.ts_to_ms(F.col("timestamp")), tc.HOUR_MS) + tc.HOUR_MS)
                .groupBy("code", "_h").agg(F.max_by("acc_trade_volume_24h", arrival_key()).alias("score"))
                .where(F.col("_h") <= last_h))
    # A code's score stands from its hour until the code's next one.
    following = F.lead("_h").over(Window.partitionBy("code").orderBy("_h"))
    spans = per_hour.select("code", "score", F.greatest(F.col("_h"), F.lit(first_h)).alias("_from"),
                            F.coalesce(following - tc.HOUR_MS, F.lit(last_h)).alias("_to"))
    filled = spans.where(F.col("_from") <= F.col("_to")).select(
        "code", "score", F.explode(F.sequence("_from", "_to", F.lit(tc.HOUR_MS))).alias("_h"))
    w = Window.partitionBy("_h").orderBy(*N.score_order())
    ranked = filled.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= board_size)
    return ranked.select(tc.ms_to_ts(F.col("_h")).alias("hour_end"), "rank", "code", "score")


SERIES_KIND, HASH_KIND, ZSET_KIND = "series", "hash", "zset"


def serving_records(series: DataFrame, snapshot: DataFrame, boards: DataFrame) -> DataFrame:
    """Key-value store records: series points, snapshot hash fields and board scores."""
    s = series.select(F.lit(SERIES_KIND).alias("kind"),
                      F.concat(F.lit("ts:"), "code", F.lit(":"), "metric").alias("key"),
                      F.col("ts_ms").cast("string").alias("field"), F.col("value"),
                      F.lit(None).cast("string").alias("text"))
    num_fields = ["trade_price", "timestamp", "acc_trade_volume_24h", "change_rate", "high_price", "low_price",
                  "trade_volume"]
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value"),
                               F.lit(None).cast("string").alias("text")) for f in num_fields],
                    F.struct(F.lit("code").alias("field"), F.lit(None).cast("double").alias("value"),
                             F.col("code").alias("text")))
    h = snapshot.select(F.lit(HASH_KIND).alias("kind"), F.concat(F.lit("coin:"), "code").alias("key"),
                        F.inline(pairs))
    z = boards.select(F.lit(ZSET_KIND).alias("kind"), F.concat(F.lit("rank:"), "board").alias("key"),
                      F.col("code").alias("field"), F.col("score").alias("value"),
                      F.lit(None).cast("string").alias("text"))
    return s.unionByName(h).unionByName(z)


def serving_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store records of the whole topic to a store in the shared folder; return its content."""
    folder = fresh_dir(spark, "store")
    snap = latest_snapshot(spark, data_dir)
    records = serving_records(series_frame(spark, data_dir), snap, N.rank_boards(snap))
    export_serving_records(records, lambda: FolderStore(folder), chunk=100_000)
    return stored_entries(spark, folder)


def export_serving_records(records: DataFrame, client_factory: Callable[[], object], chunk: int = 500) -> None:
    """Write records to a key-value store from the executors, in chunks per partition.

    `client_factory()` runs on each executor and returns an object with
    `write(rows)`; each call receives up to `chunk` (kind, key, field, value,
    text) tuples. Every record is an absolute set of one (kind, key, field), so
    replaying a batch leaves the store in the same state.
    """
    def _write(rows):
        client = client_factory()
        buf = []
        for r in rows:
            buf.append((r["kind"], r["key"], r["field"], r["value"], r["text"]))
            if len(buf) >= chunk:
                client.write(buf)
                buf = []
        if buf:
            client.write(buf)
        close = getattr(client, "close", None)
        if close:
            close()

    records.foreachPartition(_write)
