"""Batch queries over the landed tables, each a function of (spark, data_dir).

Every function reads the whole tables it names and returns a lazy DataFrame;
nothing is collected to the driver except scalar bounds where noted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions import timecols as tc
from tickforge.functions.schemas import FULL_FIELDS
from tickforge.operators import analytics as A
from tickforge.operators import frames as FR
from tickforge.operators import markets as M
from tickforge.operators import progress as P
from tickforge.operators import quality as Q
from tickforge.operators.backtest import ma_crossover
from tickforge.operators.downtime import downtime_losses
from tickforge.operators.forecast import forecast_ranges
from tickforge.operators.fields import message_fields
from tickforge.operators.ticks import checked_records, clean_ticks_frame, rejected_records, valid_ticks
from tickforge.operators.valuation import krw_trade_values as trade_values
from tickforge.plans.archive import candles_frame, hourly_candles
from tickforge.sources import tables as TB
from tickforge.sources.sinks import publish_ticks, write_partitioned
from tickforge.sources.workdir import fresh_dir


def _log(spark, data_dir):
    return TB.read_tick_log(spark, data_dir)


def _ticks(spark, data_dir, fields):
    return valid_ticks(_log(spark, data_dir), fields)


# ------------------------------------------------------------------ typed ticks

def clean_ticks(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the typed tick table (by trade_date) and the quarantine; return the ticks.

    The topic is parsed once; its typed records wait on the executors' disks for both writes."""
    root = out_path or fresh_dir(spark, "clean_ticks")
    checked = checked_records(_log(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    write_partitioned(clean_ticks_frame(checked), f"{root}/ticks", ["trade_date"], ["partition", "offset"])
    rejected = rejected_records(checked).withColumn("log_date", tc.local_date(tc.ts_to_ms(F.col("log_time"))))
    write_partitioned(rejected, f"{root}/quarantine", ["log_date"], ["partition", "offset"])
    checked.unpersist()
    cols = ["partition", "offset", "log_time", *FULL_FIELDS, "trade_date"]
    return spark.read.parquet(f"{root}/ticks").select(*cols)


# ------------------------------------------------------------------ tick analytics

_SUMMARY = ["code", "trade_price", "trade_volume", "trade_timestamp"]


def daily_symbol_summary(spark, data_dir):
    return A.daily_symbol_summary(_ticks(spark, data_dir, _SUMMARY))


def daily_turnover_ranking(spark, data_dir):
    return A.daily_turnover_ranking(daily_symbol_summary(spark, data_dir))


def vwap_by_minute(spark, data_dir):
    return A.vwap_by_minute(_ticks(spark, data_dir, _SUMMARY))


def tick_rate_per_minute(spark, data_dir):
    return A.tick_rate_per_minute(_ticks(spark, data_dir, ["code", "trade_price", "trade_timestamp"]))


def intraday_volume_profile(spark, data_dir):
    return A.intraday_volume_profile(_ticks(spark, data_dir, _SUMMARY))


def stale_symbols(spark, data_dir):
    t = valid_ticks(_log(spark, data_dir), ["code", "trade_price", "trade_timestamp"], dedupe=False)
    return A.stale_symbols(t)


def price_jumps(spark, data_dir):
    return A.price_jumps(_ticks(spark, data_dir, ["code", "trade_price", "trade_timestamp"]))


def max_drawdown(spark, data_dir):
    t = valid_ticks(_log(spark, data_dir), ["code", "trade_price", "trade_timestamp"], dedupe=False)
    return A.max_drawdown(t)


def empty_minute_gaps(spark, data_dir):
    t = valid_ticks(_log(spark, data_dir), ["code", "trade_price", "trade_timestamp"], dedupe=False)
    return A.empty_minute_gaps(t)


def minute_price_grid(spark, data_dir):
    t = valid_ticks(_log(spark, data_dir), ["code", "trade_price", "trade_timestamp"], dedupe=False)
    return A.minute_price_grid(t)


def market_breadth(spark, data_dir):
    t = valid_ticks(_log(spark, data_dir), ["code", "trade_price", "trade_timestamp", "signed_change_rate"],
                    dedupe=False)
    return A.market_breadth(t)


def price_band_violations(spark, data_dir):
    return A.price_band_violations(
        _ticks(spark, data_dir, ["code", "trade_price", "trade_timestamp", "high_price", "low_price"]))


def approx_trade_size_quantiles(spark, data_dir, accuracy: int = 10000):
    v = F.col("trade_volume")
    t = _ticks(spark, data_dir, _SUMMARY).where(v.isNotNull() & ~F.isnan(v))
    q = t.groupBy("code").agg(F.count(F.lit(1)).alias("n"),
                              F.percentile_approx("trade_volume", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def heavy_hitter_symbols(spark, data_dir, share: float = 0.01):
    """Codes carrying at least `share` of valid ticks.

    The key space (listed symbols) is small, so a partially aggregated count per
    code is both cheaper and tighter than a sketch; the threshold is applied on
    the exact counts."""
    per = _ticks(spark, data_dir, ["code", "trade_price", "trade_timestamp"]).groupBy("code").agg(
        F.count(F.lit(1)).alias("est_ticks"))
    total = F.sum("est_ticks").over(Window.partitionBy())
    return (per.select("code", "est_ticks", (total * F.lit(share)).alias("_min"))
            .where(F.col("est_ticks") >= F.col("_min")).select("code", "est_ticks"))


def krw_trade_values(spark, data_dir):
    """Trades of BTC- and USDT-quoted markets in KRW, so that all markets compare."""
    t = valid_ticks(_log(spark, data_dir), _SUMMARY, dedupe=False)
    return trade_values(t)


# ------------------------------------------------------------------ candle analytics

def ma_crossover_backtest(spark, data_dir):
    """A moving-average crossover on every symbol, compared with holding it."""
    return ma_crossover(candles_frame(spark, data_dir))


def hourly_range_forecast(spark, data_dir, split: str = "2025-11-14"):
    """How widely each symbol's price moves in an hour, forecast by a model of the hours before `split` (KST)."""
    return forecast_ranges(hourly_candles(spark, data_dir), tc.local_midnight_ms(split))


def moving_averages(spark, data_dir):
    return A.moving_averages(candles_frame(spark, data_dir))


def ema_price(spark, data_dir):
    return A.ema_price(candles_frame(spark, data_dir))


def realized_volatility(spark, data_dir):
    return A.realized_volatility(candles_frame(spark, data_dir))


def volume_spikes(spark, data_dir):
    return A.volume_spikes(candles_frame(spark, data_dir))


def return_correlation(spark, data_dir):
    return A.return_correlation(candles_frame(spark, data_dir))


def lead_lag_pairs(spark, data_dir):
    return A.lead_lag_pairs(candles_frame(spark, data_dir))


def implied_cross_rates(spark, data_dir):
    return A.implied_cross_rates(candles_frame(spark, data_dir))


def price_regime_segments(spark, data_dir):
    from tickforge.operators.models import price_regime_segments as fit_segments
    return fit_segments(candles_frame(spark, data_dir))


def symbol_clusters(spark, data_dir):
    from tickforge.operators.models import symbol_clusters as fit_clusters
    return fit_clusters(candles_frame(spark, data_dir))


# ------------------------------------------------------------------ data quality

def reject_reasons_report(spark, data_dir):
    return Q.reject_reasons(_log(spark, data_dir))


def malformed_payload_audit(spark, data_dir):
    return Q.malformed_payload_audit(_log(spark, data_dir))


def duplicate_messages_report(spark, data_dir):
    return Q.duplicate_messages(_log(spark, data_dir))


def late_tick_report(spark, data_dir):
    return Q.late_ticks(_log(spark, data_dir))


def broker_lag_percentiles(spark, data_dir):
    return Q.broker_lag_percentiles(_log(spark, data_dir))


def approx_broker_lag_quantiles(spark, data_dir):
    return Q.approx_broker_lag_quantiles(_log(spark, data_dir))


def approx_distinct_messages(spark, data_dir):
    return Q.approx_distinct_messages(_log(spark, data_dir))


def offset_gaps(spark, data_dir):
    return Q.offset_gaps(_log(spark, data_dir))


def replay_offset_range(spark, data_dir, stop: str = "2025-11-10"):
    return Q.replay_offset_range(_log(spark, data_dir), tc.local_midnight_ms(stop))


def unlisted_symbol_ticks(spark, data_dir):
    listed = M.listed_markets(TB.read_table(spark, data_dir, TB.MARKET_LISTS))
    return Q.unlisted_symbol_ticks(_ticks(spark, data_dir, ["code", "trade_price", "trade_timestamp"]), listed)


def message_field_profile(spark, data_dir):
    """Fields and JSON types of all messages, to notice when the exchange changes its format."""
    return message_fields(_log(spark, data_dir))


def live_downtime_losses(spark, data_dir):
    """Records that arrived while the live job was down, which its outputs may lack."""
    return downtime_losses(_log(spark, data_dir), TB.read_table(spark, data_dir, TB.PROGRESS_EVENTS))


# ------------------------------------------------------------------ market lists

def krw_markets(spark, data_dir):
    return M.krw_markets(TB.read_table(spark, data_dir, TB.MARKET_LISTS))


def market_list_changes(spark, data_dir):
    return M.market_list_changes(TB.read_table(spark, data_dir, TB.MARKET_LISTS))


# ------------------------------------------------------------------ producer frames

def _frames(spark, data_dir):
    return TB.read_ws_frames(spark, data_dir)


def _sessions(spark, data_dir):
    return TB.read_table(spark, data_dir, TB.PRODUCER_SESSIONS)


def session_uptime(spark, data_dir):
    return FR.session_uptime(_sessions(spark, data_dir), _frames(spark, data_dir))


def frame_quality_report(spark, data_dir):
    return FR.frame_quality(_frames(spark, data_dir))


def subscription_mismatch(spark, data_dir):
    return FR.subscription_mismatch(_frames(spark, data_dir), _sessions(spark, data_dir))


def ingest_latency(spark, data_dir):
    return FR.ingest_latency(_frames(spark, data_dir))


def ticker_ingest(spark, data_dir, topic_path: str | None = None):
    """Publish subscribed ticker frames to a topic folder keyed by code; return what was published."""
    path = topic_path or fresh_dir(spark, "topic")
    published = FR.published_frames(_frames(spark, data_dir), _sessions(spark, data_dir))
    publish_ticks(published, path)
    return spark.read.parquet(path).select("session_id", "frame_no", F.col("key").cast("string").alias("code"),
                                           "value")


def ingest_drop_counts(spark, data_dir):
    return FR.dropped_frame_counts(_frames(spark, data_dir), _sessions(spark, data_dir))


# ------------------------------------------------------------------ stream progress

def _progress(spark, data_dir):
    return P.progress_metrics(TB.read_table(spark, data_dir, TB.PROGRESS_EVENTS))


def stream_progress_metrics(spark, data_dir):
    return _progress(spark, data_dir).select(*P.METRIC_COLUMNS)


def lagging_batches(spark, data_dir):
    return P.lagging_batches(_progress(spark, data_dir))


def progress_rollup(spark, data_dir):
    return P.progress_rollup(_progress(spark, data_dir))


def stream_restarts(spark, data_dir):
    return P.stream_restarts(TB.read_table(spark, data_dir, TB.PROGRESS_EVENTS))
