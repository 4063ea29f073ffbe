"""Stateful operators over the tick stream.

Each function takes a streaming DataFrame of landed topic rows and returns the
streaming result; the `*_query` functions in `tickforge.streaming.queries` run
them against the landed topic and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions import timecols as tc
from tickforge.functions.schemas import TRADE_FIELDS
from tickforge.operators.ticks import TICK_RECORDS_SQL, arrival_key, event_key, is_valid, parse_records

CANDLE_KEYS = ["code", "_ws"]

_REC = TICK_RECORDS_SQL
_EVENT = 'trade_timestamp, log_us, "partition", "offset"'

# Reference SQL (DuckDB, table `tick_log`) for the final result of each stream over the whole topic.
STREAM_CANDLE_UPDATES_SQL = f"""
SELECT code, make_timestamp(m * 1000) AS window_start, make_timestamp((m + 60000) * 1000) AS window_end,
       first(trade_price ORDER BY {_EVENT}) AS open, max(trade_price) AS high, min(trade_price) AS low,
       last(trade_price ORDER BY {_EVENT}) AS close, sum(trade_volume) AS volume
FROM (SELECT *, (trade_timestamp // 60000) * 60000 AS m FROM ({_REC}) r WHERE trade_timestamp IS NOT NULL) x
GROUP BY code, m
"""

STREAM_TICK_COUNTS_SQL = f"""
SELECT code, count(*) AS ticks, make_timestamp(max(log_us)) AS last_arrival, max(trade_timestamp) AS last_trade_ms
FROM ({_REC}) r WHERE reason IS NULL GROUP BY code
"""

STREAM_PRICE_ALERTS_SQL = f"""
SELECT code, make_timestamp(m * 1000) AS window_start, low, high, (high - low) / low AS range_pct
FROM (SELECT code, (trade_timestamp // 60000) * 60000 AS m, min(trade_price) AS low, max(trade_price) AS high
      FROM ({_REC}) r WHERE reason IS NULL AND trade_price > 0 GROUP BY 1, 2) x
WHERE (high - low) / low > 0.03
"""

STREAM_SLIDING_VOLUME_SQL = f"""
SELECT code, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 300000) * 1000) AS window_end,
       sum(trade_volume) AS volume, count(*) AS ticks
FROM (SELECT code, trade_volume, (trade_timestamp // 60000) * 60000 - k * 60000 AS s
      FROM ({_REC}) r, range(0, 5) t(k) WHERE reason IS NULL) x
GROUP BY 1, 2, 3
"""

STREAM_DEDUP_TICKS_SQL = f"""
SELECT f.p AS "partition", f.o AS "offset", f.c AS code, f.t AS trade_timestamp
FROM (SELECT arg_min(struct_pack(p := "partition", o := "offset", c := code, t := trade_timestamp),
                     struct_pack(a := log_us, b := "partition", c := "offset")) AS f
      FROM ({_REC}) r WHERE value IS NOT NULL AND octet_length(value) > 0 GROUP BY value) x
"""

STREAM_ACTIVITY_SESSIONS_SQL = f"""
WITH t AS (SELECT code, trade_timestamp, trade_volume,
                  CASE WHEN trade_timestamp - lag(trade_timestamp) OVER w < 300000 THEN 0 ELSE 1 END AS brk
           FROM ({_REC}) r WHERE reason IS NULL
           WINDOW w AS (PARTITION BY code ORDER BY trade_timestamp)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY code ORDER BY trade_timestamp
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM t)
SELECT code, make_timestamp(min(trade_timestamp) * 1000) AS session_start,
       make_timestamp((max(trade_timestamp) + 300000) * 1000) AS session_end, count(*) AS ticks,
       sum(trade_volume) AS volume
FROM s GROUP BY code, sid
"""


def stream_records(raw: DataFrame, fields: list[str], dedupe: bool = True) -> DataFrame:
    """Parsed records; landing copies are dropped with keyed state when `dedupe`."""
    r = parse_records(raw, fields, dedupe=False)
    return r.dropDuplicates(["topic", "partition", "offset"]) if dedupe else r


def candle_updates(raw: DataFrame) -> DataFrame:
    """Running 1-minute candles, no watermark: late ticks update their window."""
    r = stream_records(raw, TRADE_FIELDS).where(F.col("trade_timestamp").isNotNull())
    r = r.select("code", "trade_price", "trade_volume", tc.floor_to(F.col("trade_timestamp"), tc.MINUTE_MS).alias("_ws"),
                 event_key().alias("_k"))
    return r.groupBy(*CANDLE_KEYS).agg(
        F.min_by("trade_price", "_k").alias("open"), F.max("trade_price").alias("high"),
        F.min("trade_price").alias("low"), F.max_by("trade_price", "_k").alias("close"),
        F.sum("trade_volume").alias("volume"))


def candle_columns(df: DataFrame, width_ms: int = tc.MINUTE_MS) -> DataFrame:
    return df.select("code", tc.ms_to_ts(F.col("_ws")).alias("window_start"),
                     tc.ms_to_ts(F.col("_ws") + width_ms).alias("window_end"),
                     "open", "high", "low", "close", "volume")


def watermarked_candles(raw: DataFrame, delay: str = "2 minutes") -> DataFrame:
    """1-minute candles emitted once the watermark passes the window end (append mode).

    Ticks older than the watermark are dropped by the aggregation."""
    r = parse_records(raw, TRADE_FIELDS, dedupe=False).where(F.col("trade_timestamp").isNotNull())
    r = r.withColumn("trade_time", tc.ms_to_ts(F.col("trade_timestamp"))).withWatermark("trade_time", delay)
    r = r.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    g = r.groupBy("code", F.window("trade_time", "1 minute").alias("w")).agg(
        F.min_by("trade_price", event_key()).alias("open"), F.max("trade_price").alias("high"),
        F.min("trade_price").alias("low"), F.max_by("trade_price", event_key()).alias("close"),
        F.sum("trade_volume").alias("volume"))
    return g.select("code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "open", "high", "low", "close", "volume")


def tick_counts(raw: DataFrame) -> DataFrame:
    t = stream_records(raw, ["code", "trade_price", "trade_timestamp"]).where(is_valid())
    return t.groupBy("code").agg(F.count(F.lit(1)).alias("ticks"), F.max("timestamp").alias("last_arrival"),
                                 F.max("trade_timestamp").alias("last_trade_ms"))


def first_copies(raw: DataFrame) -> DataFrame:
    """Earliest-arriving record of each distinct payload, keyed by its SHA-256."""
    v = F.col("value")
    r = parse_records(raw.where(v.isNotNull() & (F.length(v) > 0)), ["code", "trade_timestamp"], dedupe=False,
                      keep_value=True)
    r = r.select("partition", "offset", "timestamp", "code", "trade_timestamp", F.sha2("value", 256).alias("h"))
    return r.groupBy("h").agg(
        F.min_by(F.struct("partition", "offset", "code", "trade_timestamp"), arrival_key()).alias("_f"))


def minute_ranges(raw: DataFrame) -> DataFrame:
    t = parse_records(raw, ["code", "trade_price", "trade_timestamp"], dedupe=False).where(
        is_valid() & (F.col("trade_price") > 0))
    return t.groupBy("code", tc.floor_to(F.col("trade_timestamp"), tc.MINUTE_MS).alias("_ws")).agg(
        F.min("trade_price").alias("low"), F.max("trade_price").alias("high"))


def sliding_volume(raw: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    t = stream_records(raw, ["code", "trade_price", "trade_timestamp", "trade_volume"]).where(is_valid())
    t = t.withColumn("trade_time", tc.ms_to_ts(F.col("trade_timestamp")))
    g = t.groupBy("code", F.window("trade_time", length, slide).alias("w")).agg(
        F.sum("trade_volume").alias("volume"), F.count(F.lit(1)).alias("ticks"))
    return g.select("code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "volume", "ticks")


def per_ms_activity(raw: DataFrame) -> DataFrame:
    """Ticks and volume per (code, trade ms): the state sessions are cut from."""
    t = stream_records(raw, ["code", "trade_price", "trade_timestamp", "trade_volume"]).where(is_valid())
    return t.groupBy("code", "trade_timestamp").agg(F.count(F.lit(1)).alias("ticks"),
                                                     F.sum("trade_volume").alias("volume"))


def subscribed_ticks(raw: DataFrame, markets: DataFrame) -> DataFrame:
    """Valid ticker ticks for listed markets; the static list is broadcast (it is
    bounded by the exchange's listing) and fixed when the query starts."""
    t = stream_records(raw, ["type", "code", "trade_price", "trade_timestamp"]).where(
        is_valid() & (F.col("type") == "ticker"))
    m = F.broadcast(markets.select(F.col("market").alias("code")).distinct())
    return t.join(m, "code", "left_semi").select("partition", "offset", "code", "trade_timestamp", "trade_price")
