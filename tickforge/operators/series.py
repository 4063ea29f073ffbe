"""Per-symbol metric series: four points per tick, one value per millisecond."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions import timecols as tc
from tickforge.operators.ticks import TICK_RECORDS_SQL, arrival_key, normalize

METRICS = {
    "price": "trade_price",
    "change_rate": "signed_change_rate",
    "trade_volume": "trade_volume",
    "acc_trade_volume_24h": "acc_trade_volume_24h",
}
SERIES_FIELDS = ["code", "trade_price", "signed_change_rate", "trade_volume", "acc_trade_volume_24h", "trade_timestamp"]


# Reference SQL (DuckDB, table `tick_log`): the series, last-arriving value per code, metric and ms.
SERIES_BACKFILL_SQL = f"""
WITH last AS (
  SELECT code, trade_timestamp AS ts_ms,
         arg_max(struct_pack(p := trade_price, r := coalesce(signed_change_rate, 0.0) + 0.0,
                             v := coalesce(trade_volume, 0.0) + 0.0, a := coalesce(acc_trade_volume_24h, 0.0) + 0.0),
                 struct_pack(x := log_us, y := "partition", z := "offset")) AS t
  FROM ({TICK_RECORDS_SQL}) r
  WHERE reason IS NULL
  GROUP BY 1, 2)
SELECT code, 'price' AS metric, ts_ms, t.p AS value FROM last
UNION ALL SELECT code, 'change_rate', ts_ms, t.r FROM last
UNION ALL SELECT code, 'trade_volume', ts_ms, t.v FROM last
UNION ALL SELECT code, 'acc_trade_volume_24h', ts_ms, t.a FROM last
"""

# Reference SQL: every series key with its points and time range.
SERIES_CATALOG_SQL = f"""
SELECT code, metric, 'ts:' || code || ':' || metric AS series_key, count(*) AS points,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM ({SERIES_BACKFILL_SQL}) s
GROUP BY 1, 2
"""


# Reference SQL: KRW-BTC and KRW-USDT price and volume points on 2025-11-05 KST.
SERIES_RANGE_SQL = f"""
SELECT * FROM ({SERIES_BACKFILL_SQL}) s
WHERE code IN ('KRW-BTC', 'KRW-USDT') AND metric IN ('price', 'trade_volume')
  AND ts_ms >= 1762268400000 AND ts_ms < 1762354800000
ORDER BY code, metric, ts_ms
"""

# Reference SQL: KRW-BTC candles from the deduplicated series.
LIVE_CANDLES_SQL = f"""
SELECT make_timestamp(m * 1000) AS window_start,
       arg_min(value, ts_ms) FILTER (WHERE metric = 'price') AS open,
       max(value) FILTER (WHERE metric = 'price') AS high,
       min(value) FILTER (WHERE metric = 'price') AS low,
       arg_max(value, ts_ms) FILTER (WHERE metric = 'price') AS close,
       sum(value) FILTER (WHERE metric = 'trade_volume') AS volume
FROM (SELECT *, (ts_ms // 60000) * 60000 AS m FROM ({SERIES_BACKFILL_SQL}) s
      WHERE code = 'KRW-BTC' AND metric IN ('price', 'trade_volume')) x
GROUP BY m
HAVING count(*) FILTER (WHERE metric = 'price') > 0
"""


def to_metric_series(ticks: DataFrame) -> DataFrame:
    """Normalized valid ticks -> long points (code, metric, ts_ms, value, arrival key)."""
    n = normalize(ticks)
    pts = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(src).cast("double").alias("value"))
                    for m, src in METRICS.items()])
    return n.select("code", F.col("trade_timestamp").alias("ts_ms"), arrival_key().alias("_arrival"),
                    F.inline(pts))


def dedupe_series(points: DataFrame) -> DataFrame:
    """One value per (code, metric, ts_ms): the last-arriving point wins."""
    return (points.groupBy("code", "metric", "ts_ms")
            .agg(F.max_by("value", "_arrival").alias("value"))
            .select("code", "metric", "ts_ms", "value"))


def dedupe_ticks_per_ms(ticks: DataFrame) -> DataFrame:
    """Last-arriving normalized tick per (code, trade ms); the four metrics of the
    series come from this one tick, so reducing ticks first is equivalent to
    reducing each metric and shuffles a quarter of the rows."""
    n = normalize(ticks)
    last = F.max_by(F.struct(*[F.col(src) for src in dict.fromkeys(METRICS.values())]), arrival_key())
    return (n.groupBy("code", F.col("trade_timestamp").alias("ts_ms")).agg(last.alias("_t"))
            .select("code", "ts_ms", "_t.*"))


def series_from_ticks(ticks: DataFrame) -> DataFrame:
    """The deduplicated series table: code, metric, ts_ms, value."""
    per_ms = dedupe_ticks_per_ms(ticks)
    pts = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(src).alias("value")) for m, src in METRICS.items()])
    return per_ms.select("code", "ts_ms", F.inline(pts)).select("code", "metric", "ts_ms", "value")


def series_catalog(series: DataFrame) -> DataFrame:
    return (series.groupBy("code", "metric").agg(
        F.count(F.lit(1)).alias("points"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))
        .select("code", "metric", F.concat(F.lit("ts:"), "code", F.lit(":"), "metric").alias("series_key"),
                "points", "first_ts_ms", "last_ts_ms"))


def series_range(series: DataFrame, codes: list[str], metrics: list[str], start_ms: int, end_ms: int) -> DataFrame:
    return (series.where(F.col("code").isin(codes) & F.col("metric").isin(metrics)
                         & (F.col("ts_ms") >= start_ms) & (F.col("ts_ms") < end_ms))
            .orderBy("code", "metric", "ts_ms"))


def compare_metric(series: DataFrame, codes: list[str], metric: str = "change_rate",
                   bucket: str = "1 minute", names: list[str] | None = None) -> DataFrame:
    """One column per code: the value at the greatest ts_ms of each bucket, null in gaps."""
    w = tc.width_ms(bucket)
    names = names or [c.lower().replace("-", "_") for c in codes]
    s = series.where((F.col("metric") == metric) & F.col("code").isin(codes)).select(
        "code", "ts_ms", "value", tc.floor_to(F.col("ts_ms"), w).alias("_b"))
    per = s.groupBy("_b").pivot("code", codes).agg(F.max_by("value", "ts_ms"))
    return per.select(tc.ms_to_ts(F.col("_b")).alias("bucket_start"),
                      *[F.col(f"`{c}`").alias(n) for c, n in zip(codes, names)])


def live_candles(series: DataFrame, code: str | None = None, width: str = "1 minute") -> DataFrame:
    """Candles from the deduplicated series: price points give OHLC, volume points sum.

    With `code=None`, candles for every code (keyed by code)."""
    w = tc.width_ms(width)
    s = series.where(F.col("metric").isin("price", "trade_volume"))
    if code is not None:
        s = s.where(F.col("code") == code)
    s = s.withColumn("_b", tc.floor_to(F.col("ts_ms"), w))
    is_p = F.col("metric") == "price"
    price = F.when(is_p, F.col("value"))
    ts_p = F.when(is_p, F.col("ts_ms"))
    agg = s.groupBy("code", "_b").agg(
        F.min_by(price, ts_p).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.max_by(price, ts_p).alias("close"),
        F.sum(F.when(~is_p, F.col("value"))).alias("volume"),
        F.count(price).alias("_n"))
    out = agg.where(F.col("_n") > 0).select(
        "code", tc.ms_to_ts(F.col("_b")).alias("window_start"), "open", "high", "low", "close", "volume")
    return out if code is None else out.drop("code")
