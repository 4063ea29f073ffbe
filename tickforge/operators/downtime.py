"""Periods without a running live job, and the records that arrived in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions import timecols as tc
from tickforge.operators.progress import run_times
from tickforge.operators.ticks import ENVELOPE, is_valid, parse_records

PERIOD = ["down_from", "up_at", "resumed"]


def down_periods(events: DataFrame) -> DataFrame:
    """(down_from, up_at, resumed): every period in which no run was up; its ends belong to runs.

    The first has no `down_from`, the last no `up_at`. `resumed` tells whether a run that ended the period
    continued a query that had run before. Without any run, one period covers all time. The windows hold one
    row per run, not per report.
    """
    runs = run_times(events)
    before = Window.partitionBy("query_id").orderBy("started_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = runs.withColumn("resumed", F.col("query_id").isNotNull() & (F.min("started_at").over(before) < F.col("started_at")))
    starts = known.groupBy("started_at").agg(F.max("ended_at").alias("ended_at"), F.max("resumed").alias("resumed"))
    in_order = Window.orderBy("started_at")
    gaps = (starts.withColumn("down_from", F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
            .where(F.col("down_from").isNull() | (F.col("down_from") < F.col("started_at")))
            .select("down_from", F.col("started_at").alias("up_at"), "resumed"))
    last = runs.agg(F.max("ended_at").alias("down_from")).select(
        "down_from", F.lit(None).cast("timestamp").alias("up_at"), F.lit(None).cast("boolean").alias("resumed"))
    return gaps.union(last)


def downtime_losses(log: DataFrame, events: DataFrame) -> DataFrame:
    """(down_from, up_at, records, valid_ticks, codes, resumed) for each down period in which a record arrived.

    Periods are listed by the hours they touch, between the first and the last record, so records meet them by hour
    and only those that arrived in a period are parsed.
    """
    hour = lambda at: F.floor(tc.ts_to_ms(at) / tc.HOUR_MS)
    ends = [F.lit(ms).cast("long") for ms in log.agg(*(f(tc.ts_to_ms(F.col("timestamp"))) for f in (F.min, F.max))).first()]
    first = F.greatest(hour(F.col("down_from")), F.floor(ends[0] / tc.HOUR_MS))
    last = F.least(hour(F.col("up_at")), F.floor(ends[1] / tc.HOUR_MS))
    hours = down_periods(events).where(first <= last).select(*PERIOD, F.explode(F.sequence(first, last)).alias("hour"))
    at = F.col("timestamp")
    inside = F.coalesce(at > F.col("down_from"), F.lit(True)) & F.coalesce(at < F.col("up_at"), F.lit(True))
    missed = log.withColumn("hour", hour(at)).join(hours, "hour").where(inside)
    ticks = parse_records(missed, ["code", "trade_price", "trade_timestamp"], envelope=[*ENVELOPE, *PERIOD])
    return ticks.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_valid()).alias("valid_ticks"),
        F.count_distinct(F.when(is_valid(), F.col("code"))).alias("codes")).select(
        "down_from", "up_at", "records", "valid_ticks", "codes", "resumed")
