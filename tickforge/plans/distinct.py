"""Distinct messages over any range of days, from a small stored summary of each day.

A summary is a day's number of records and a HyperLogLog sketch of its payloads. Sketches
of several days unite to the sketch of them all, in which a payload counts once, so no
range needs the topic again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions import timecols as tc
from tickforge.operators.ticks import dedupe_records
from tickforge.sources.sinks import path_exists, write_partitioned
from tickforge.sources.tables import read_tick_log
from tickforge.sources.workdir import fresh_dir

LOG_SIZE = 14  # sketches of 2^14 registers: a standard error of 0.8 percent
SUMMARIES = "records long, sketch binary, date date"


def summarise_days(log: DataFrame, path: str) -> None:
    """Store a summary of every KST day of arrival that has none yet, or that has got more records since."""
    spark = log.sparkSession
    dated = log.withColumn("date", tc.local_date(tc.ts_to_ms(F.col("timestamp"))))
    counts = dedupe_records(dated.select("topic", "partition", "offset", "date")).groupBy("date").agg(F.count(F.lit(1)).alias("records"))
    if path_exists(spark, path):
        counts = counts.join(_summaries(spark, path).select("date", "records"), ["date", "records"], "left_anti")
    message = F.when(F.length("value") > 0, F.col("value"))
    sketches = dated.groupBy("date").agg(F.hll_sketch_agg(message, F.lit(LOG_SIZE)).alias("sketch"))
    write_partitioned(counts.join(sketches, "date").select("records", "sketch", "date"), path, ["date"], [])


def _summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def distinct_in_ranges(spark: SparkSession, path: str) -> DataFrame:
    """(from_date, to_date, records, distinct_estimate) for every range between two summarised days, both included.

    Null and empty messages count as records only. Ranges with the same first day grow by a day at a time, so
    there is one step for each range."""
    days = _summaries(spark, path)
    starts = days.agg(F.collect_set("date").alias("starts"))  # one row
    from_date = F.explode(F.filter("starts", lambda start: start <= F.col("date")))
    growing = Window.partitionBy("from_date").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(F.broadcast(starts)).select(from_date.alias("from_date"), "date", "records", "sketch").select(
        "from_date", F.col("date").alias("to_date"), F.sum("records").over(growing).alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(growing)).alias("distinct_estimate"))


def distinct_messages_any_range(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Summarise the days of the topic, then answer every range of days from the summaries."""
    path = out_path or fresh_dir(spark, "distinct")
    summarise_days(read_tick_log(spark, data_dir), path)
    return distinct_in_ranges(spark, path)
