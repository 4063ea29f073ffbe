"""OHLCV candles over epoch-aligned tumbling windows of trade time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions import timecols as tc
from tickforge.operators.ticks import arrival_key, event_key

CANDLE_COLUMNS = ["code", "window_start", "window_end", "open", "high", "low", "close", "volume"]

CANDLE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("code", T.StringType()),
    T.StructField("date", T.DateType()),
])


def filter_trading_day(ticks: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Keep ticks with start <= trade_timestamp < end of one KST day (default: yesterday).

    The bounds are literals, so the predicate is constant-folded and can be pushed
    into any source that stores the trade time as a column.
    """
    d = tc.yesterday() if day is None else tc.as_date(day)
    start, end = tc.day_bounds_ms(d)
    return ticks.where((F.col("trade_timestamp") >= start) & (F.col("trade_timestamp") < end))


def ohlcv_candles(ticks: DataFrame, width: str | int = "1 minute", order: str = "event", **measures: Column) -> DataFrame:
    """One row per code and window [start, end) holding at least one tick.

    open/close are the trade_price of the first/last tick by trade time then
    arrival (`order="arrival"`: arrival only), even when that price is null;
    high/low ignore nulls; volume sums non-null volumes (NaN propagates).
    `measures` are further aggregates of the ticks, by name.
    Grouping is on the long bucket so the aggregation keys stay primitive; the
    partial aggregation collapses a hot symbol's ticks before the shuffle.
    """
    w = tc.width_ms(width)
    key = event_key() if order == "event" else arrival_key()
    t = ticks.where(F.col("trade_timestamp").isNotNull()).select(
        "*", tc.floor_to(F.col("trade_timestamp"), w).alias("_ws"), key.alias("_k"))
    agg = t.groupBy("code", "_ws").agg(
        F.min_by("trade_price", "_k").alias("open"),
        F.max("trade_price").alias("high"),
        F.min("trade_price").alias("low"),
        F.max_by("trade_price", "_k").alias("close"),
        F.sum("trade_volume").alias("volume"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return agg.select(
        "code", tc.ms_to_ts(F.col("_ws")).alias("window_start"),
        tc.ms_to_ts(F.col("_ws") + F.lit(w)).alias("window_end"),
        "open", "high", "low", "close", "volume", *measures)


def candle_differences(ticks: DataFrame) -> DataFrame:
    """Minutes whose candle from every record differs from the one of the live series.

    The live series holds one tick per code and millisecond, the last to arrive, and only
    ticks with a code and a price. Both candles come from the same records, reduced to one
    row per code and millisecond. Volumes are added as decimals where these hold every
    value exactly, so that the order of adding never shows up as a difference."""
    price, volume = F.col("trade_price"), F.col("trade_volume")
    valid = F.col("code").isNotNull() & price.isNotNull()
    per_ms = ticks.groupBy("code", "trade_timestamp").agg(
        F.min_by("trade_price", arrival_key()).alias("_first"), F.max_by("trade_price", arrival_key()).alias("_last"),
        F.max("trade_price").alias("_high"), F.min("trade_price").alias("_low"), *_sum_parts(volume),
        F.max_by(F.struct(price.alias("price"), (F.coalesce(volume, F.lit(0.0)) + 0.0).alias("volume")),
                 F.when(valid, arrival_key())).alias("_live"))
    live, at = F.col("_live.price"), F.col("trade_timestamp")
    live_at = F.when(live.isNotNull(), at)
    minutes = per_ms.groupBy("code", tc.floor_to(at, tc.MINUTE_MS).alias("_ws")).agg(
        F.min_by("_first", at).alias("archive_open"), F.max("_high").alias("archive_high"),
        F.min("_low").alias("archive_low"), F.max_by("_last", at).alias("archive_close"),
        _sum_of_parts(F.col("_exact"), F.col("_is_exact"), F.col("_sum")).alias("archive_volume"),
        F.min_by(live, live_at).alias("live_open"), F.max(live).alias("live_high"), F.min(live).alias("live_low"),
        F.max_by(live, live_at).alias("live_close"),
        _sum_of_parts(_decimal(F.col("_live.volume")), _is_exact(F.col("_live.volume")), F.col("_live.volume")
                      ).alias("live_volume"))
    values = ["open", "high", "low", "close", "volume"]
    same = F.col("live_open").isNotNull()
    for v in values:
        same = same & F.col(f"archive_{v}").eqNullSafe(F.col(f"live_{v}"))
    return minutes.where(~same).select("code", tc.ms_to_ts(F.col("_ws")).alias("window_start"),
                                       *[f"archive_{v}" for v in values], *[f"live_{v}" for v in values])


def _decimal(value: Column) -> Column:
    return value.try_cast("decimal(38,18)")


def _is_exact(value: Column) -> Column:
    return F.when(value.isNotNull(), F.coalesce(_decimal(value).cast("double") == value, F.lit(False)))


def _sum_parts(value: Column) -> list[Column]:
    return [F.try_sum(_decimal(value)).alias("_exact"), F.bool_and(_is_exact(value)).alias("_is_exact"),
            F.sum(value).alias("_sum")]


def _sum_of_parts(exact: Column, is_exact: Column, plain: Column) -> Column:
    """Sum of decimals if all are exact and the total fits, else of doubles."""
    return F.coalesce(F.when(F.bool_and(is_exact), F.try_sum(exact).cast("double")), F.sum(plain))


def with_event_time(ticks: DataFrame, precision: str = "second") -> DataFrame:
    """Add `event_time`: the trade time as a timestamp truncated to `precision`.

    For display and coarse bucketing only; ordering uses the exact
    `trade_timestamp`, since truncation loses the milliseconds."""
    return ticks.withColumn("event_time", F.date_trunc(precision, tc.ms_to_ts(F.col("trade_timestamp"))))


def with_partition_date(candles: DataFrame, offset_ms: int = tc.KST_OFFSET_MS) -> DataFrame:
    """Add `date`, the calendar date of the window start in a fixed-offset zone.

    The default is KST, the zone of the trading-day filter; archive days and
    partition dates then coincide, so overwriting a day never touches its
    neighbours. `offset_ms=0` dates windows in UTC."""
    return candles.withColumn("date", tc.local_date(tc.ts_to_ms(F.col("window_start")), offset_ms))
