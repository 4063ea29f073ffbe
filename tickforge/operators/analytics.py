"""Market analytics over valid ticks and 1-minute candles."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions import timecols as tc
from tickforge.operators.sequence import segmented_lag
from tickforge.operators.ticks import TICK_RECORDS_SQL, event_key

EVENT_ORDER = ["trade_timestamp", "timestamp", "partition", "offset"]


def _minute(col: str = "trade_timestamp"):
    return tc.floor_to(F.col(col), tc.MINUTE_MS)


def _hour_segment():
    return tc.floor_to(F.col("trade_timestamp"), tc.HOUR_MS)


# ---------------------------------------------------------------- reference SQL (DuckDB, table `tick_log`)

_EVENT_ORDER_SQL = 'trade_timestamp, log_us, "partition", "offset"'
_KST_DATE_SQL = "CAST(make_timestamp((trade_timestamp + 32400000) * 1000) AS DATE)"

# Daily OHLCV, tick count and turnover per code and KST trade date.
DAILY_SYMBOL_SUMMARY_SQL = f"""
SELECT code, {_KST_DATE_SQL} AS trade_date,
       first(trade_price ORDER BY {_EVENT_ORDER_SQL}) AS open, max(trade_price) AS high, min(trade_price) AS low,
       last(trade_price ORDER BY {_EVENT_ORDER_SQL}) AS close, sum(trade_volume) AS volume, count(*) AS ticks,
       sum(CASE WHEN trade_volume IS NOT NULL THEN trade_price * trade_volume END) AS turnover
FROM ({TICK_RECORDS_SQL}) r
WHERE reason IS NULL
GROUP BY 1, 2
"""

# Volume-weighted average price per code and minute.
VWAP_BY_MINUTE_SQL = f"""
SELECT code, make_timestamp((trade_timestamp // 60000) * 60000 * 1000) AS window_start,
       sum(trade_price * trade_volume) / sum(trade_volume) AS vwap, sum(trade_volume) AS volume, count(*) AS ticks
FROM ({TICK_RECORDS_SQL}) r
WHERE reason IS NULL AND trade_volume IS NOT NULL AND NOT isnan(trade_volume) AND trade_volume > 0
GROUP BY 1, 2
"""

# Ticks and distinct trade milliseconds per code and minute.
TICK_RATE_PER_MINUTE_SQL = f"""
SELECT code, make_timestamp((trade_timestamp // 60000) * 60000 * 1000) AS window_start,
       count(*) AS ticks, count(DISTINCT trade_timestamp) AS distinct_trade_ms
FROM ({TICK_RECORDS_SQL}) r
WHERE reason IS NULL
GROUP BY 1, 2
"""

# 1-hour candles of every record with a trade time (code verbatim, null its own group).
HOURLY_CANDLES_SQL = f"""
SELECT code, make_timestamp((trade_timestamp // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp(((trade_timestamp // 3600000) * 3600000 + 3600000) * 1000) AS window_end,
       first(trade_price ORDER BY {_EVENT_ORDER_SQL}) AS open, max(trade_price) AS high, min(trade_price) AS low,
       last(trade_price ORDER BY {_EVENT_ORDER_SQL}) AS close, sum(trade_volume) AS volume
FROM ({TICK_RECORDS_SQL}) r
WHERE trade_timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""

_CANDLE_SQL = """
SELECT code, make_timestamp(m * 1000) AS window_start, make_timestamp((m + 60000) * 1000) AS window_end,
       first(trade_price ORDER BY {order}) AS open, max(trade_price) AS high, min(trade_price) AS low,
       last(trade_price ORDER BY {order}) AS close, sum(trade_volume) AS volume,
       CAST(make_timestamp((m + 32400000) * 1000) AS DATE) AS date
FROM (SELECT *, (trade_timestamp // 60000) * 60000 AS m FROM ({records}) r WHERE {where}) x
GROUP BY code, m
"""

# Every 1-minute candle of the topic, dated by the KST day of its start.
CANDLE_BACKFILL_SQL = _CANDLE_SQL.format(order=_EVENT_ORDER_SQL, records=TICK_RECORDS_SQL,
                                         where="trade_timestamp IS NOT NULL")

# The candles of the KST trading day 2025-11-05.
DAILY_CANDLE_ARCHIVE_SQL = _CANDLE_SQL.format(
    order=_EVENT_ORDER_SQL, records=TICK_RECORDS_SQL,
    where="trade_timestamp >= 1762268400000 AND trade_timestamp < 1762354800000")

# Ticks per KST trade day that reached the log after the day ended.
LATE_TICK_REPORT_SQL = f"""
SELECT trade_date, count(*) AS ticks, count(*) FILTER (WHERE late >= 0) AS late_ticks,
       max(late) FILTER (WHERE late >= 0) AS max_late_ms,
       count(*) FILTER (WHERE stream_type = 'SNAPSHOT') AS snapshot_ticks
FROM (SELECT {_KST_DATE_SQL} AS trade_date, stream_type,
             log_ms - (((trade_timestamp + 32400000) // 86400000 + 1) * 86400000 - 32400000) AS late
      FROM ({TICK_RECORDS_SQL}) r WHERE trade_timestamp IS NOT NULL) x
GROUP BY 1
"""

# Valid ticks priced outside the high/low band of their own message.
PRICE_BAND_VIOLATIONS_SQL = f"""
SELECT "partition", "offset", code, trade_price, low_price, high_price,
       CASE WHEN trade_price > high_price THEN 'above_high' WHEN trade_price < low_price THEN 'below_low'
            ELSE 'inverted_band' END AS issue
FROM ({TICK_RECORDS_SQL}) r
WHERE reason IS NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
  AND (trade_price > high_price OR trade_price < low_price OR low_price > high_price)
"""

# Symbols whose last trade is more than an hour behind the market's.
STALE_SYMBOLS_SQL = f"""
WITH per AS (SELECT code, max(trade_timestamp) AS last_trade_ms FROM ({TICK_RECORDS_SQL}) r
             WHERE reason IS NULL GROUP BY code)
SELECT code, last_trade_ms, CAST((SELECT max(last_trade_ms) FROM per) - last_trade_ms AS DOUBLE) / 60000 AS minutes_behind
FROM per
WHERE (SELECT max(last_trade_ms) FROM per) - last_trade_ms > 3600000
"""

# Each symbol's traded volume by KST hour of day, with its share of the symbol's total.
INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH per AS (
  SELECT code, CAST(((trade_timestamp + 32400000) % 86400000) // 3600000 AS INTEGER) AS hour_of_day,
         sum(trade_volume) AS volume
  FROM ({TICK_RECORDS_SQL}) r
  WHERE reason IS NULL AND trade_volume IS NOT NULL AND NOT isnan(trade_volume)
  GROUP BY 1, 2)
SELECT code, hour_of_day, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY code) = 0 THEN NULL
            ELSE volume / sum(volume) OVER (PARTITION BY code) END AS share
FROM per
"""

# The typed table of valid ticks.
CLEAN_TICKS_SQL = f"""
SELECT "partition", "offset", make_timestamp(log_us) AS log_time, type, code, trade_price, acc_trade_volume_24h,
       change_rate, signed_change_rate, acc_trade_price_24h, high_price, low_price, msg_timestamp AS timestamp,
       trade_timestamp, trade_volume, {_KST_DATE_SQL} AS trade_date
FROM ({TICK_RECORDS_SQL}) r
WHERE reason IS NULL
"""

# Top 10 codes per KST day by turnover.
DAILY_TURNOVER_RANKING_SQL = f"""
SELECT trade_date, rank, code, turnover FROM (
  SELECT trade_date, code, turnover,
         row_number() OVER (PARTITION BY trade_date ORDER BY turnover DESC NULLS LAST, code) AS rank
  FROM ({DAILY_SYMBOL_SUMMARY_SQL}) s) x
WHERE rank <= 10
"""

# Consecutive ticks of a code whose price moves by more than 5 percent.
PRICE_JUMPS_SQL = f"""
SELECT "partition", "offset", code, trade_timestamp, previous_price, trade_price,
       trade_price / previous_price - 1 AS change
FROM (SELECT *, lag(trade_price) OVER (PARTITION BY code ORDER BY {_EVENT_ORDER_SQL}) AS previous_price
      FROM ({TICK_RECORDS_SQL}) r WHERE reason IS NULL AND trade_price > 0) x
WHERE previous_price IS NOT NULL AND abs(trade_price / previous_price - 1) > 0.05
"""

# Exact trade-to-log delay distribution per log partition.
BROKER_LAG_PERCENTILES_SQL = f"""
SELECT "partition", count(*) AS records, min(lag_ms) AS min_lag_ms,
       list_sort(list(lag_ms))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50_lag_ms,
       list_sort(list(lag_ms))[CAST(ceil(0.99 * count(*)) AS BIGINT)] AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM (SELECT "partition", log_ms - trade_timestamp AS lag_ms FROM ({TICK_RECORDS_SQL}) r
      WHERE trade_timestamp IS NOT NULL) x
GROUP BY 1
"""

# Largest peak-to-trough fall per code and KST day.
MAX_DRAWDOWN_SQL = f"""
WITH t AS (
  SELECT code, {_KST_DATE_SQL} AS trade_date, trade_price, trade_timestamp, log_us, "partition", "offset",
         max(trade_price) OVER (PARTITION BY code, {_KST_DATE_SQL} ORDER BY {_EVENT_ORDER_SQL}
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM ({TICK_RECORDS_SQL}) r WHERE reason IS NULL AND trade_price > 0)
SELECT code, trade_date, b.d AS max_drawdown, b.pk AS peak_price, b.tp AS trough_price
FROM (SELECT code, trade_date,
             arg_min(struct_pack(d := 1 - trade_price / peak, pk := peak, tp := trade_price),
                     struct_pack(n := -(1 - trade_price / peak), t := trade_timestamp, a := log_us,
                                 b := "partition", c := "offset")) AS b
      FROM t GROUP BY 1, 2) x
"""

# Runs of tick-free minutes between a code's first and last tick.
EMPTY_MINUTE_GAPS_SQL = f"""
WITH m AS (SELECT DISTINCT code, (trade_timestamp // 60000) * 60000 AS m FROM ({TICK_RECORDS_SQL}) r
           WHERE reason IS NULL),
l AS (SELECT code, m, lag(m) OVER (PARTITION BY code ORDER BY m) AS prev FROM m)
SELECT code, make_timestamp((prev + 60000) * 1000) AS gap_start, make_timestamp(m * 1000) AS gap_end,
       CAST((m - prev) // 60000 - 1 AS BIGINT) AS minutes
FROM l WHERE m - prev > 60000
"""

# Rising, falling, flat and unknown codes per minute from each code's last tick in it.
MARKET_BREADTH_SQL = f"""
WITH last AS (
  SELECT (trade_timestamp // 60000) * 60000 AS m, code,
         last(signed_change_rate ORDER BY {_EVENT_ORDER_SQL}) AS r
  FROM ({TICK_RECORDS_SQL}) x WHERE reason IS NULL GROUP BY 1, 2)
SELECT make_timestamp(m * 1000) AS window_start,
       count(*) FILTER (WHERE r > 0 AND NOT isnan(r)) AS rising,
       count(*) FILTER (WHERE r < 0) AS falling,
       count(*) FILTER (WHERE r = 0) AS flat,
       count(*) FILTER (WHERE r IS NULL OR isnan(r)) AS unknown
FROM last GROUP BY m
"""

# Codes carrying at least 1 percent of valid ticks (exact counts).
HEAVY_HITTER_SYMBOLS_SQL = f"""
WITH c AS (SELECT code, count(*) AS est_ticks FROM ({TICK_RECORDS_SQL}) r WHERE reason IS NULL GROUP BY code)
SELECT code, est_ticks FROM c WHERE est_ticks >= 0.01 * (SELECT sum(est_ticks) FROM c)
"""

_CANDLES_WITH_CLOSE = "(SELECT * FROM ({candles}) c WHERE close IS NOT NULL)"

# Simple moving averages of 1-minute closes over 5 and 20 candles.
MOVING_AVERAGES_SQL = """
SELECT code, window_start, close,
       CASE WHEN count(*) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
       CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20
FROM {src} c
WINDOW w5 AS (PARTITION BY code ORDER BY window_start ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY code ORDER BY window_start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

# Daily realized volatility from consecutive 1-minute closes within each KST day.
REALIZED_VOLATILITY_SQL = """
WITH r AS (SELECT code, date, ln(close / lag(close) OVER (PARTITION BY code, date ORDER BY window_start)) AS r
           FROM {src} c WHERE close > 0)
SELECT code, date, count(r) AS returns, sqrt(sum(r * r)) AS realized_vol
FROM r WHERE r IS NOT NULL GROUP BY 1, 2
"""

# Minutes whose volume is more than 5 times the trailing hourly average.
VOLUME_SPIKES_SQL = """
WITH c AS (SELECT code, window_start, volume, epoch_us(window_start) // 1000 AS ms FROM ({candles}) x
           WHERE volume IS NOT NULL AND NOT isnan(volume)),
b AS (SELECT *, sum(volume) OVER (PARTITION BY code ORDER BY ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING)
                / 60.0 AS baseline FROM c)
SELECT code, window_start, volume, baseline, volume / baseline AS ratio
FROM b WHERE baseline > 0 AND volume > 5 * baseline
"""

# KRW price against the price implied through the BTC market, per base asset and minute.
IMPLIED_CROSS_RATES_SQL = """
WITH c AS {src},
k AS (SELECT substr(code, 5) AS base, window_start, close AS krw_close FROM c WHERE starts_with(code, 'KRW-')),
b AS (SELECT substr(code, 5) AS base, window_start, close AS btc FROM c WHERE starts_with(code, 'BTC-')),
kb AS (SELECT window_start, close AS kb FROM c WHERE code = 'KRW-BTC')
SELECT k.base, k.window_start, krw_close, btc * kb AS implied_krw, krw_close / (btc * kb) - 1 AS premium
FROM k JOIN b USING (base, window_start) JOIN kb USING (window_start)
"""

# ---------------------------------------------------------------- tick aggregates

def daily_symbol_summary(ticks: DataFrame) -> DataFrame:
    k = event_key()
    vol = F.col("trade_volume")
    return (ticks.withColumn("trade_date", tc.local_date(F.col("trade_timestamp")))
            .groupBy("code", "trade_date").agg(
                F.min_by("trade_price", k).alias("open"), F.max("trade_price").alias("high"),
                F.min("trade_price").alias("low"), F.max_by("trade_price", k).alias("close"),
                F.sum(vol).alias("volume"), F.count(F.lit(1)).alias("ticks"),
                F.sum(F.when(vol.isNotNull(), F.col("trade_price") * vol)).alias("turnover")))


def top_per_group(df: DataFrame, group: str, score: str, n: int) -> DataFrame:
    """Top n rows per group by score desc (NaN first, null last), then code asc."""
    w = Window.partitionBy(group).orderBy(F.col(score).desc_nulls_last(), F.col("code").asc_nulls_last())
    return df.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= n)


def daily_turnover_ranking(summary: DataFrame, n: int = 10) -> DataFrame:
    return top_per_group(summary, "trade_date", "turnover", n).select("trade_date", "rank", "code", "turnover")


def vwap_by_minute(ticks: DataFrame) -> DataFrame:
    v = F.col("trade_volume")
    t = ticks.where(v.isNotNull() & ~F.isnan(v) & (v > 0))
    agg = t.groupBy("code", _minute().alias("_m")).agg(
        F.sum(v).alias("volume"), F.sum(F.col("trade_price") * v).alias("_pv"), F.count(F.lit(1)).alias("ticks"))
    return agg.select("code", tc.ms_to_ts(F.col("_m")).alias("window_start"),
                      (F.col("_pv") / F.col("volume")).alias("vwap"), "volume", "ticks")


def tick_rate_per_minute(ticks: DataFrame) -> DataFrame:
    """Ticks and distinct trade milliseconds per code and minute.

    Counting per (code, minute, ms) first keeps both aggregations hash-based and
    partial, rather than a distinct aggregate that expands every row."""
    per_ms = ticks.groupBy("code", _minute().alias("_m"), "trade_timestamp").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_ms.groupBy("code", "_m").agg(F.sum("_n").alias("ticks"), F.count(F.lit(1)).alias("distinct_trade_ms"))
    return agg.select("code", tc.ms_to_ts(F.col("_m")).alias("window_start"), "ticks", "distinct_trade_ms")


def intraday_volume_profile(ticks: DataFrame) -> DataFrame:
    v = F.col("trade_volume")
    t = ticks.where(v.isNotNull() & ~F.isnan(v))
    per = t.groupBy("code", tc.local_hour(F.col("trade_timestamp")).alias("hour_of_day")).agg(F.sum(v).alias("volume"))
    total = F.sum("volume").over(Window.partitionBy("code"))
    return per.select("code", "hour_of_day", "volume",
                      F.when(total == 0, F.lit(None)).otherwise(F.col("volume") / total).alias("share"))


def stale_symbols(ticks: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    per = ticks.groupBy("code").agg(F.max("trade_timestamp").alias("last_trade_ms"))
    market = F.max("last_trade_ms").over(Window.partitionBy())
    behind = market - F.col("last_trade_ms")
    return (per.select("code", "last_trade_ms", behind.alias("_b"))
            .where(F.col("_b") > threshold_minutes * tc.MINUTE_MS)
            .select("code", "last_trade_ms", (F.col("_b") / F.lit(60000.0)).alias("minutes_behind")))


def price_jumps(ticks: DataFrame, threshold: float = 0.05) -> DataFrame:
    t = ticks.where(F.col("trade_price") > 0).select("partition", "offset", "timestamp", "code", "trade_timestamp",
                                                     "trade_price")
    lagged = segmented_lag(t, ["code"], EVENT_ORDER, _hour_segment(), ["trade_price"])
    ch = F.col("trade_price") / F.col("prev_trade_price") - 1
    return (lagged.where(F.col("prev_trade_price").isNotNull()).withColumn("change", ch)
            .where(F.abs(F.col("change")) > threshold)
            .select("partition", "offset", "code", "trade_timestamp",
                    F.col("prev_trade_price").alias("previous_price"), "trade_price", "change"))


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Largest 1 - price / running peak per code and KST day, with the first tick attaining it.

    Each hour is reduced to its highest price, its first lowest price and its largest
    fall from a peak of the same hour. A fall from an earlier hour's peak is largest at
    the hour's lowest price, so these few figures give the day's without its ticks."""
    t = (ticks.where(F.col("trade_price") > 0)
         .select("code", "trade_price", F.struct(*EVENT_ORDER).alias("at"), _hour_segment().alias("_seg"),
                 tc.local_date(F.col("trade_timestamp")).alias("trade_date")))
    hour = ["code", "trade_date", "_seg"]
    so_far = Window.partitionBy(*hour).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)

    def fall(peak: Column, price: Column, at: Column) -> Column:
        # Sorts the largest fall first, then the earliest tick.
        return F.struct((price / peak - 1).alias("change"), at.alias("at"), peak.alias("peak"), price.alias("price"))

    t = t.withColumn("_peak", F.max("trade_price").over(so_far))
    hours = t.groupBy(*hour).agg(
        F.max("trade_price").alias("_top"), F.min(F.struct("trade_price", "at")).alias("_low"),
        F.min(fall(F.col("_peak"), F.col("trade_price"), F.col("at"))).alias("_own"))
    before = Window.partitionBy("code", "trade_date").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_before", F.max("_top").over(before))
    carried = F.when(F.col("_before").isNotNull(), fall(F.col("_before"), F.col("_low.trade_price"), F.col("_low.at")))
    # After a NaN price the peak is NaN for the rest of the day.
    worst = F.when(F.isnan("_before"), carried).otherwise(F.least("_own", carried))
    best = hours.groupBy("code", "trade_date").agg(F.min(worst).alias("_b"))
    return best.select("code", "trade_date", (1 - F.col("_b.price") / F.col("_b.peak")).alias("max_drawdown"),
                       F.col("_b.peak").alias("peak_price"), F.col("_b.price").alias("trough_price"))


def empty_minute_gaps(ticks: DataFrame) -> DataFrame:
    """Maximal runs of tick-free minutes between a code's first and last tick."""
    minutes = ticks.select("code", _minute().alias("_m")).distinct()
    w = Window.partitionBy("code").orderBy("_m")
    g = minutes.withColumn("_prev", F.lag("_m").over(w))
    g = g.where(F.col("_m") - F.col("_prev") > tc.MINUTE_MS)
    return g.select("code", tc.ms_to_ts(F.col("_prev") + tc.MINUTE_MS).alias("gap_start"),
                    tc.ms_to_ts(F.col("_m")).alias("gap_end"),
                    ((F.col("_m") - F.col("_prev")) / tc.MINUTE_MS - 1).cast("long").alias("minutes"))


def minute_price_grid(ticks: DataFrame) -> DataFrame:
    """Last known price at each minute end from a code's first to last minute, filled forward.

    A minute with ticks also yields the quiet minutes up to the next one, day by day, so
    that a long gap is never one array."""
    per = ticks.groupBy("code", _minute().alias("_m")).agg(F.max_by("trade_price", event_key()).alias("price"))
    following = F.lead("_m").over(Window.partitionBy("code").orderBy("_m"))
    last = F.coalesce(following - tc.MINUTE_MS, F.col("_m"))
    days = per.withColumn("_last", last).select(
        "*", F.explode(F.sequence("_m", "_last", F.lit(tc.DAY_MS))).alias("_day"))
    day_end = F.least(F.col("_day") + tc.DAY_MS - tc.MINUTE_MS, F.col("_last"))
    grid = days.select("code", "price", "_m", F.explode(F.sequence("_day", day_end, F.lit(tc.MINUTE_MS))).alias("_g"))
    return grid.select("code", tc.ms_to_ts(F.col("_g")).alias("window_start"), "price",
                       (F.col("_g") != F.col("_m")).alias("filled"))


def market_breadth(ticks: DataFrame) -> DataFrame:
    last = (ticks.groupBy(_minute().alias("_m"), "code")
            .agg(F.max_by("signed_change_rate", event_key()).alias("r")))
    r = F.col("r")
    unknown = r.isNull() | F.isnan(r)
    return last.groupBy("_m").agg(
        F.count(F.when(~unknown & (r > 0), 1)).alias("rising"),
        F.count(F.when(~unknown & (r < 0), 1)).alias("falling"),
        F.count(F.when(~unknown & (r == 0), 1)).alias("flat"),
        F.count(F.when(unknown, 1)).alias("unknown"),
    ).select(tc.ms_to_ts(F.col("_m")).alias("window_start"), "rising", "falling", "flat", "unknown")


def price_band_violations(ticks: DataFrame) -> DataFrame:
    p, lo, hi = F.col("trade_price"), F.col("low_price"), F.col("high_price")
    issue = F.when(p > hi, "above_high").when(p < lo, "below_low").when(lo > hi, "inverted_band")
    return (ticks.where(lo.isNotNull() & hi.isNotNull()).withColumn("issue", issue)
            .where(F.col("issue").isNotNull())
            .select("partition", "offset", "code", "trade_price", "low_price", "high_price", "issue"))


# ---------------------------------------------------------------- candle analytics

def _candle_ms(c: DataFrame) -> DataFrame:
    return c.withColumn("_ms", tc.ts_to_ms(F.col("window_start")))


def moving_averages(candles: DataFrame) -> DataFrame:
    c = _candle_ms(candles.where(F.col("close").isNotNull()))
    w = Window.partitionBy("code").orderBy("_ms")

    def sma(n):
        frame = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count(F.lit(1)).over(frame) == n, F.avg("close").over(frame))

    return c.select("code", "window_start", "close", sma(5).alias("sma_5"), sma(20).alias("sma_20"))


def ema_price(candles: DataFrame, span: int = 20) -> DataFrame:
    """Exponential average of closes per code with a = 2 / (span + 1) for a span above 1, starting at the first close.

    Written out, an average is the sum of all earlier closes weighted by a * (1 - a)^age.
    Each block of candles sums its own closes by these weights, and takes over the
    previous blocks' averages at its start as one value. After a NaN or infinite close the
    average stays NaN or infinite, as in the step-by-step rule."""
    a = 2.0 / (span + 1)
    # Over one block a weight fades to e^-50, so what lies two blocks back vanishes in a double.
    block = math.ceil(50 / -math.log(1 - a))
    keep = F.lit(1.0 - a)
    close = F.col("close")
    finite = ~F.isnan(close) & (F.abs(close) != float("inf"))
    by_code = Window.partitionBy("code").orderBy("_ms")
    c = _candle_ms(candles.where(close.isNotNull()).select("code", "window_start", "close"))
    c = c.withColumn("_n", F.row_number().over(by_code) - 1).withColumn("_odd", F.sum(
        F.when(finite, 0.0).otherwise(close)).over(by_code.rowsBetween(Window.unboundedPreceding, 0)))
    c = c.withColumn("_block", F.floor(F.col("_n") / block)).withColumn("_k", F.col("_n") % block)
    weighted = F.when(finite, close).otherwise(0.0) * F.when(F.col("_n") == 0, 1.0).otherwise(a) / F.pow(keep, "_k")
    in_block = Window.partitionBy("code", "_block").orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("_own", F.sum(weighted).over(in_block) * F.pow(keep, "_k"))
    previous = Window.partitionBy("code").orderBy("_block").rangeBetween(-1, -1)
    carried = F.coalesce(F.max_by("_own", "_n").over(previous), F.lit(0.0)) * F.pow(keep, F.col("_k") + 1)
    return c.select("code", "window_start", "close", (F.col("_own") + carried + F.col("_odd")).alias("ema"))


def realized_volatility(candles: DataFrame) -> DataFrame:
    c = _candle_ms(candles.where(F.col("close").isNotNull() & (F.col("close") > 0)))
    c = c.withColumn("date", tc.local_date(F.col("_ms")))
    w = Window.partitionBy("code", "date").orderBy("_ms")
    r = c.withColumn("r", F.log(F.col("close") / F.lag("close").over(w))).where(F.col("r").isNotNull())
    return r.groupBy("code", "date").agg(F.count(F.lit(1)).alias("returns"),
                                         F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("realized_vol"))


def volume_spikes(candles: DataFrame, factor: float = 5.0, lookback_minutes: int = 60) -> DataFrame:
    v = F.col("volume")
    c = _candle_ms(candles.where(v.isNotNull() & ~F.isnan(v)))
    w = Window.partitionBy("code").orderBy("_ms").rangeBetween(-lookback_minutes * tc.MINUTE_MS, -1)
    b = c.withColumn("baseline", F.sum("volume").over(w) / F.lit(float(lookback_minutes)))
    return (b.where((F.col("baseline") > 0) & (v > factor * F.col("baseline")))
            .select("code", "window_start", "volume", "baseline", (v / F.col("baseline")).alias("ratio")))


def minute_returns(candles: DataFrame) -> DataFrame:
    """(code, _m, r): log return where a code has candles at m and m - 1 minute."""
    c = _candle_ms(candles.where(F.col("close").isNotNull() & (F.col("close") > 0))).select(
        "code", F.col("_ms").alias("_m"), "close")
    prev = c.select("code", (F.col("_m") + tc.MINUTE_MS).alias("_m"), F.col("close").alias("_prev"))
    return c.join(prev, ["code", "_m"]).select("code", "_m", F.log(F.col("close") / F.col("_prev")).alias("r"))


PAIR_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("code_a", T.StringType()), ("code_b", T.StringType()), ("n", T.LongType()), ("sx", T.DoubleType()),
    ("sy", T.DoubleType()), ("sxx", T.DoubleType()), ("syy", T.DoubleType()), ("sxy", T.DoubleType())]])


def _pearson(n, sx, sy, sxx, syy, sxy):
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    tol = 1e-12
    const = (vx <= tol * F.greatest(n * sxx, F.lit(1e-300))) | (vy <= tol * F.greatest(n * syy, F.lit(1e-300)))
    return F.when(~const, (n * sxy - sx * sy) / F.sqrt(vx * vy))


def return_correlation(candles: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Pearson correlation of 1-minute log returns for every pair of codes.

    Returns are clustered by minute and each partition contributes partial
    sums for all its pairs (a Gram-matrix product), so no per-minute pair rows
    are ever materialized; one aggregation sums the partials per pair.
    """
    def _pair_sums(batches):
        """Partial pairwise sums for the minutes of one partition.

        The minutes x codes block is dense in memory only for this partition; the
        products give every pair's sums at once, and only pairs with shared minutes
        are emitted."""
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames)
        wide = pdf.pivot_table(index="_m", columns="code", values="r", aggfunc="first")
        codes = np.array(wide.columns, dtype=object)
        order = np.argsort(np.array([str(c) for c in codes]), kind="stable")
        codes = codes[order]
        x = wide.to_numpy(dtype="float64")[:, order]
        p = ~np.isnan(x)
        xz = np.where(p, x, 0.0)
        pf = p.astype("float64")
        n = pf.T @ pf
        sx = xz.T @ pf          # sx[a, b] = sum of a's returns over minutes shared with b
        sxx = (xz * xz).T @ pf
        sxy = xz.T @ xz
        ia, ib = np.nonzero(np.triu(n > 0, k=1))
        yield pd.DataFrame({
            "code_a": codes[ia], "code_b": codes[ib], "n": n[ia, ib].astype("int64"),
            "sx": sx[ia, ib], "sy": sx[ib, ia], "sxx": sxx[ia, ib], "syy": sxx[ib, ia], "sxy": sxy[ia, ib]})

    r = minute_returns(candles).repartition("_m")
    partial = r.mapInPandas(_pair_sums, PAIR_SCHEMA)
    s = partial.groupBy("code_a", "code_b").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]])
    s = s.where(F.col("n") >= min_minutes)
    n = F.col("n").cast("double")
    return s.select("code_a", "code_b", "n",
                    _pearson(n, F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("corr"))


def lead_lag_pairs(candles: DataFrame, leader: str = "KRW-BTC", max_lag: int = 5, min_minutes: int = 30) -> DataFrame:
    """Per code, the minute lag whose returns correlate most with the leader's returns.

    A side that never changes has no correlation, which `corr` reports as a division by zero."""
    r = minute_returns(candles)
    lead = r.where(F.col("code") == leader).select("_m", F.col("r").alias("_x"))
    other = r.where(F.col("code") != leader)
    lags = other.select("code", "r", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag"), "_m")
    lags = lags.withColumn("_m", F.col("_m") - F.col("lag") * tc.MINUTE_MS)
    j = lags.join(lead, "_m")
    per = j.groupBy("code", "lag").agg(F.count(F.lit(1)).alias("n"), F.covar_pop("_x", "r").alias("_sxy"),
                                       F.stddev_pop("_x").alias("_sx"), F.stddev_pop("r").alias("_sy"))
    per = per.withColumn("c", F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_sxy") / F.col("_sx") / F.col("_sy")))
    per = per.where((F.col("n") >= min_minutes) & F.col("c").isNotNull())
    pick = F.struct(F.abs(F.col("c")).alias("a"), (-F.abs(F.col("lag"))).alias("b"), (-F.col("lag")).alias("l"))
    best = per.groupBy("code").agg(F.max_by(F.struct("lag", "c", "n"), pick).alias("_b"))
    return best.select("code", F.col("_b.lag").cast("int").alias("best_lag"), F.col("_b.c").alias("best_corr"),
                       F.col("_b.n").alias("n"))


def implied_cross_rates(candles: DataFrame) -> DataFrame:
    c = candles.where(F.col("close").isNotNull()).select("code", "window_start", "close")
    krw = c.where(F.col("code").startswith("KRW-")).select(
        F.expr("substring(code, 5)").alias("base"), "window_start", F.col("close").alias("krw_close"))
    btc = c.where(F.col("code").startswith("BTC-")).select(
        F.expr("substring(code, 5)").alias("base"), "window_start", F.col("close").alias("_btc"))
    krw_btc = c.where(F.col("code") == "KRW-BTC").select("window_start", F.col("close").alias("_kb"))
    j = krw.join(btc, ["base", "window_start"]).join(krw_btc, "window_start")
    implied = F.col("_btc") * F.col("_kb")
    return j.select("base", "window_start", "krw_close", implied.alias("implied_krw"),
                    (F.col("krw_close") / implied - 1).alias("premium"))


_CANDLE_SRC = _CANDLES_WITH_CLOSE.format(candles=CANDLE_BACKFILL_SQL)
MOVING_AVERAGES_SQL = MOVING_AVERAGES_SQL.format(src=_CANDLE_SRC)
REALIZED_VOLATILITY_SQL = REALIZED_VOLATILITY_SQL.format(src=_CANDLE_SRC)
VOLUME_SPIKES_SQL = VOLUME_SPIKES_SQL.format(candles=CANDLE_BACKFILL_SQL)
IMPLIED_CROSS_RATES_SQL = IMPLIED_CROSS_RATES_SQL.format(src=_CANDLE_SRC)
# One symbol's archived candles for a range of KST dates.
CANDLE_ARCHIVE_READ_SQL = f"""
SELECT * FROM ({CANDLE_BACKFILL_SQL}) c
WHERE code = 'KRW-BTC' AND date BETWEEN DATE '2025-11-05' AND DATE '2025-11-07'
"""
