"""Backtest of a moving-average crossover on 1-minute candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.analytics import CANDLE_BACKFILL_SQL

EQUAL = 1e-9  # means closer than this share of their size are the same

# Reference SQL (DuckDB, table `tick_log`): trades and growth of the 5 over 20 candle crossover.
MA_CROSSOVER_SQL = f"""
WITH c AS (SELECT code, window_start, close, row_number() OVER w AS n, lead(close) OVER w AS following,
                  avg(close) OVER (w ROWS 4 PRECEDING) AS fast, avg(close) OVER (w ROWS 19 PRECEDING) AS slow
           FROM ({CANDLE_BACKFILL_SQL}) b WHERE close > 0 AND isfinite(close)
           WINDOW w AS (PARTITION BY code ORDER BY window_start)),
s AS (SELECT *, n >= 20 AND fast - slow > 1e-9 * slow AS long FROM c),
p AS (SELECT *, coalesce(lag(long) OVER (PARTITION BY code ORDER BY window_start), false) AS was_long FROM s)
SELECT code, count(*) AS candles, count(*) FILTER (WHERE long AND NOT was_long AND following IS NOT NULL) AS trades,
       CASE WHEN count(*) > 20 THEN coalesce(product(following / close) FILTER (WHERE long AND following IS NOT NULL), 1) END AS strategy_growth,
       CASE WHEN count(*) > 20 THEN arg_max(close, window_start) / max(close) FILTER (WHERE n = 20) END AS hold_growth
FROM p GROUP BY code
"""


def ma_crossover(candles: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """(code, candles, trades, strategy_growth, hold_growth) for holding a symbol while its fast mean exceeds its slow one.

    A candle's signal, known at its close, holds until the next candle's close. Growth counts from the `slow`-th
    candle and is null for codes with no candle after it. Candles without a positive, finite close are skipped. A code
    has one candle a minute at most, so one task can order them.
    """
    close, in_order = F.col("close"), Window.partitionBy("code").orderBy("window_start")
    mean = lambda n: F.avg("close").over(in_order.rowsBetween(1 - n, 0))
    c = candles.where((close > 0) & (close < float("inf"))).select(
        "code", "window_start", "close", F.row_number().over(in_order).alias("n"), F.lead("close").over(in_order).alias("following"),
        mean(fast).alias("fast"), mean(slow).alias("slow"))
    long = (F.col("n") >= slow) & (F.col("fast") - F.col("slow") > F.col("slow") * EQUAL)
    s = c.withColumn("long", long & F.col("following").isNotNull())
    s = s.withColumn("enters", F.col("long") & ~F.lag("long", 1, False).over(in_order))
    enough = F.count(F.lit(1)) > slow
    return s.groupBy("code").agg(
        F.count(F.lit(1)).alias("candles"), F.count_if("enters").alias("trades"),
        F.when(enough, F.coalesce(F.product(F.when(F.col("long"), F.col("following") / close)), F.lit(1.0))).alias("strategy_growth"),
        F.when(enough, F.max_by("close", "window_start") / F.max(F.when(F.col("n") == slow, close))).alias("hold_growth"))
