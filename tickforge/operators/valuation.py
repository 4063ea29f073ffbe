"""KRW values of trades that are quoted in another currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions import timecols as tc
from tickforge.operators.sequence import segmented_last
from tickforge.operators.ticks import TICK_RECORDS_SQL, dedupe_records

QUOTES = ["BTC", "USDT"]

# Reference SQL (DuckDB, table `tick_log`): each trade with the rate of its quote currency at its trade time.
KRW_TRADE_VALUES_SQL = f"""
WITH t AS (SELECT * FROM ({TICK_RECORDS_SQL}) r WHERE reason IS NULL),
rates AS (SELECT code AS rate_code, trade_timestamp AS rate_timestamp,
                 arg_max(trade_price, struct_pack(a := log_us, b := "partition", c := "offset")) AS rate
          FROM t WHERE code IN ('KRW-BTC', 'KRW-USDT') GROUP BY 1, 2),
trades AS (SELECT *, 'KRW-' || split_part(code, '-', 1) AS quote_code FROM t WHERE code LIKE 'BTC-%' OR code LIKE 'USDT-%')
SELECT "partition", "offset", code, trade_timestamp, trade_price, rate, rate_timestamp, trade_price * rate AS krw_price,
       trade_price * rate * trade_volume AS krw_value
FROM trades ASOF LEFT JOIN rates ON quote_code = rate_code AND trade_timestamp >= rate_timestamp
"""


def krw_trade_values(ticks: DataFrame) -> DataFrame:
    """Each tick of a BTC- or USDT-quoted market, with its price and value in KRW at its trade time.

    The rate is the last trade of the quote currency's KRW market up to that time, of any age; of several in
    one millisecond, the last to arrive. Trades and rates are ordered within each hour, and an hour begins with
    the rate that earlier ones left, so a busy KRW-BTC market is spread over many tasks. Without a rate, the
    KRW columns are null.
    """
    code, at = F.col("code"), F.col("trade_timestamp")
    is_rate = code.isin([f"KRW-{q}" for q in QUOTES])
    quote = F.when(is_rate, F.substring(code, 5, 4)).otherwise(F.substring_index(code, "-", 1))
    is_trade = code.startswith("BTC-") | code.startswith("USDT-")
    both = dedupe_records(ticks.where(is_rate | is_trade)).withColumn("quote", quote).withColumn("is_trade", is_trade)
    rate = F.when(~F.col("is_trade"), F.struct(F.col("trade_price").alias("price"), at.alias("at")))
    rated = segmented_last(both, ["quote"], ["trade_timestamp", "is_trade", "timestamp", "partition", "offset"],
                           tc.floor_to(at, tc.HOUR_MS), rate, "rate")
    krw_price = F.col("trade_price") * F.col("rate.price")
    return rated.where("is_trade").select(
        "partition", "offset", "code", "trade_timestamp", "trade_price", F.col("rate.price").alias("rate"),
        F.col("rate.at").alias("rate_timestamp"), krw_price.alias("krw_price"), (krw_price * F.col("trade_volume")).alias("krw_value"))
