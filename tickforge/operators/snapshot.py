"""Latest figures per symbol and the leaderboards ranked over them.

A snapshot has one row per code, so everything ranked here is bounded by the
number of listed symbols, not by the tick volume; the global rank windows below
run over that small table only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.ticks import TICK_RECORDS_SQL, arrival_key, event_key, normalize

SNAPSHOT_SOURCE = ["code", "trade_price", "trade_timestamp", "acc_trade_volume_24h", "signed_change_rate",
                   "high_price", "low_price", "trade_volume"]
SNAPSHOT_COLUMNS = ["code", "trade_price", "timestamp", "acc_trade_volume_24h", "change_rate", "high_price",
                    "low_price", "trade_volume"]
BOARDS = ["volume_24h", "change_rate", "trade_value_24h"]


_SNAPSHOT_SQL = """
SELECT code, s.p AS trade_price, s.ts AS timestamp,
       coalesce(s.acc, 0.0) + 0.0 AS acc_trade_volume_24h, coalesce(s.rate, 0.0) + 0.0 AS change_rate,
       coalesce(s.hi, 0.0) + 0.0 AS high_price, coalesce(s.lo, 0.0) + 0.0 AS low_price,
       coalesce(s.vol, 0.0) + 0.0 AS trade_volume
FROM (
  SELECT code,
         arg_max(struct_pack(p := trade_price, ts := trade_timestamp, acc := acc_trade_volume_24h,
                             rate := signed_change_rate, hi := high_price, lo := low_price, vol := trade_volume),
                 {order}) AS s
  FROM ({records}) r
  WHERE reason IS NULL {where}
  GROUP BY code) x
"""
_ARRIVAL_SQL = 'struct_pack(a := log_us, b := "partition", c := "offset")'

# Reference SQL (DuckDB, table `tick_log`): the valid tick with the greatest trade time per code.
SNAPSHOT_BY_EVENT_TIME_SQL = _SNAPSHOT_SQL.format(
    order='struct_pack(t := trade_timestamp, a := log_us, b := "partition", c := "offset")',
    records=TICK_RECORDS_SQL, where="")

# Reference SQL: the snapshot from records logged before 2025-11-10 00:00 KST.
SNAPSHOT_AS_OF_SQL = _SNAPSHOT_SQL.format(order=_ARRIVAL_SQL, records=TICK_RECORDS_SQL,
                                          where="AND log_us < 1762700400000000")

# Reference SQL: the three boards over the whole snapshot.
LEADERBOARDS_SQL = """
WITH s AS ({snapshot}),
b AS (SELECT 'volume_24h' AS board, code, acc_trade_volume_24h AS score FROM s
      UNION ALL SELECT 'change_rate', code, change_rate FROM s
      UNION ALL SELECT 'trade_value_24h', code, acc_trade_volume_24h * trade_price FROM s)
SELECT board, code, score, row_number() OVER (PARTITION BY board ORDER BY score DESC NULLS LAST, code) AS rank
FROM b
"""

# Reference SQL: the top three of each board.
TOP_MOVERS_SQL = """
SELECT board, rank, code, score FROM ({boards}) x WHERE rank <= 3
"""

# Reference SQL: 24-hour volume of the KRW markets side by side.
COMPARE_VOLUMES_SQL = """
SELECT code, acc_trade_volume_24h,
       row_number() OVER (ORDER BY acc_trade_volume_24h DESC NULLS LAST, code) AS position
FROM ({snapshot}) s WHERE starts_with(code, 'KRW-')
"""

# Reference SQL: each KRW market's share of the total 24-hour trade value.
TURNOVER_SHARE_SQL = """
WITH s AS (SELECT code, acc_trade_volume_24h * trade_price AS trade_value FROM ({snapshot}) x
           WHERE starts_with(code, 'KRW-'))
SELECT code, trade_value,
       CASE WHEN sum(trade_value) OVER () = 0 THEN NULL ELSE trade_value / sum(trade_value) OVER () END AS share
FROM s
"""

# Reference SQL (DuckDB, table `tick_log`) for the last-arriving valid tick per code, normalized.
LATEST_SNAPSHOT_SQL = f"""
SELECT code, s.p AS trade_price, s.ts AS timestamp,
       coalesce(s.acc, 0.0) + 0.0 AS acc_trade_volume_24h, coalesce(s.rate, 0.0) + 0.0 AS change_rate,
       coalesce(s.hi, 0.0) + 0.0 AS high_price, coalesce(s.lo, 0.0) + 0.0 AS low_price,
       coalesce(s.vol, 0.0) + 0.0 AS trade_volume
FROM (
  SELECT code,
         arg_max(struct_pack(p := trade_price, ts := trade_timestamp, acc := acc_trade_volume_24h,
                             rate := signed_change_rate, hi := high_price, lo := low_price, vol := trade_volume),
                 struct_pack(a := log_us, b := "partition", c := "offset")) AS s
  FROM ({TICK_RECORDS_SQL}) r
  WHERE reason IS NULL
  GROUP BY code) x
"""


def latest_snapshot(ticks: DataFrame, order: str = "arrival") -> DataFrame:
    """One row per code from its last tick (by arrival, or by trade time then arrival)."""
    key = arrival_key() if order == "arrival" else event_key()
    n = normalize(ticks)
    last = F.max_by(F.struct(*[F.col(c) for c in SNAPSHOT_SOURCE[1:]]), key)
    return (n.groupBy("code").agg(last.alias("_s"))
            .select("code", F.col("_s.trade_price"), F.col("_s.trade_timestamp").alias("timestamp"),
                    F.col("_s.acc_trade_volume_24h"), F.col("_s.signed_change_rate").alias("change_rate"),
                    F.col("_s.high_price"), F.col("_s.low_price"), F.col("_s.trade_volume")))


def trade_value(df: DataFrame | None = None) -> Column:
    return F.col("acc_trade_volume_24h") * F.col("trade_price")


def board_scores(snapshot: DataFrame) -> DataFrame:
    """(board, code, score) for the three boards."""
    pairs = F.array(
        F.struct(F.lit("volume_24h").alias("board"), F.col("acc_trade_volume_24h").alias("score")),
        F.struct(F.lit("change_rate").alias("board"), F.col("change_rate").alias("score")),
        F.struct(F.lit("trade_value_24h").alias("board"), trade_value().alias("score")),
    )
    return snapshot.select("code", F.inline(pairs))


def score_order(score: str = "score") -> list[Column]:
    """Score descending with NaN above every number, then code ascending (binary)."""
    return [F.col(score).desc_nulls_last(), F.col("code").asc_nulls_last()]


def rank_boards(snapshot: DataFrame) -> DataFrame:
    """Every code on every board with gap-free ranks."""
    w = Window.partitionBy("board").orderBy(*score_order())
    return board_scores(snapshot).withColumn("rank", F.row_number().over(w).cast("long")).select(
        "board", "code", "score", "rank")


def top_n(boards: DataFrame, n: int = 3) -> DataFrame:
    return boards.where(F.col("rank") <= n).select("board", "rank", "code", "score")


def symbol_card(snapshot: DataFrame, code: str) -> DataFrame:
    """One symbol's figures with its rank among all symbols on each board."""
    def rank(score: str) -> Column:
        return F.row_number().over(Window.orderBy(*score_order(score))).cast("long")

    ranked = snapshot.withColumn("trade_value", trade_value()).select(
        *SNAPSHOT_COLUMNS, "trade_value", rank("acc_trade_volume_24h").alias("volume_rank"),
        rank("change_rate").alias("change_rate_rank"), rank("trade_value").alias("trade_value_rank"))
    return ranked.where(F.col("code") == code)


def compare_volumes(snapshot: DataFrame, prefix: str = "KRW-") -> DataFrame:
    s = snapshot.where(F.col("code").startswith(prefix))
    w = Window.orderBy(*score_order("acc_trade_volume_24h"))
    return s.select("code", "acc_trade_volume_24h", F.row_number().over(w).cast("long").alias("position"))


def turnover_share(snapshot: DataFrame, prefix: str = "KRW-") -> DataFrame:
    s = snapshot.where(F.col("code").startswith(prefix)).select("code", trade_value().alias("trade_value"))
    total = F.sum("trade_value").over(Window.partitionBy())
    return s.select("code", "trade_value",
                    F.when(total == 0, F.lit(None)).otherwise(F.col("trade_value") / total).alias("share"))


LEADERBOARDS_SQL = LEADERBOARDS_SQL.format(snapshot=LATEST_SNAPSHOT_SQL)
TOP_MOVERS_SQL = TOP_MOVERS_SQL.format(boards=LEADERBOARDS_SQL)
COMPARE_VOLUMES_SQL = COMPARE_VOLUMES_SQL.format(snapshot=LATEST_SNAPSHOT_SQL)
TURNOVER_SHARE_SQL = TURNOVER_SHARE_SQL.format(snapshot=LATEST_SNAPSHOT_SQL)
