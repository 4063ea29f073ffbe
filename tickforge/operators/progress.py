"""Streaming progress reports of the live job, landed as JSON events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions import timecols as tc

PROGRESS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("runId", T.StringType()),
    T.StructField("timestamp", T.StringType()), T.StructField("batchId", T.LongType()),
    T.StructField("numInputRows", T.LongType()), T.StructField("inputRowsPerSecond", T.DoubleType()),
    T.StructField("processedRowsPerSecond", T.DoubleType()),
    T.StructField("durationMs", T.MapType(T.StringType(), T.LongType())),
])


def parse_progress(events: DataFrame) -> DataFrame:
    p = events.select("logged_at", F.from_json("event", PROGRESS_SCHEMA).alias("e")).select("logged_at", "e.*")
    return p.where(F.col("runId").isNotNull() & F.col("batchId").isNotNull())


def progress_metrics(events: DataFrame) -> DataFrame:
    """One row per (run, batch); the latest-landed copy of a report wins.

    Latency is `durationMs.triggerExecution` (0 when absent)."""
    p = parse_progress(events)
    last = F.max_by(F.struct("id", "inputRowsPerSecond", "processedRowsPerSecond", "durationMs", "numInputRows",
                             "timestamp"), "logged_at")
    r = p.groupBy("runId", "batchId").agg(last.alias("_r"))
    return r.select(
        F.col("runId").alias("run_id"), F.col("batchId").alias("batch_id"), F.col("_r.id").alias("query_id"),
        F.coalesce("_r.inputRowsPerSecond", F.lit(0.0)).alias("input_rows_per_s"),
        F.coalesce("_r.processedRowsPerSecond", F.lit(0.0)).alias("processed_rows_per_s"),
        F.coalesce(F.try_element_at("_r.durationMs", F.lit("triggerExecution")), F.lit(0)).cast("long").alias(
            "batch_latency_ms"),
        F.coalesce("_r.numInputRows", F.lit(0)).cast("long").alias("num_input_rows"),
        F.col("_r.timestamp").alias("report_time"))


# Reference SQL (DuckDB, table `progress_events`): the latest-landed copy of each (run, batch) report.
PROGRESS_REPORTS_SQL = """
WITH e AS (
  SELECT logged_at,
         json_extract_string(event, '$.runId') AS run_id,
         CAST(json_extract(event, '$.batchId') AS BIGINT) AS batch_id,
         json_extract_string(event, '$.id') AS query_id,
         CAST(json_extract(event, '$.inputRowsPerSecond') AS DOUBLE) AS input_rate,
         CAST(json_extract(event, '$.processedRowsPerSecond') AS DOUBLE) AS processed_rate,
         CAST(json_extract(event, '$.durationMs.triggerExecution') AS BIGINT) AS latency,
         CAST(json_extract(event, '$.numInputRows') AS BIGINT) AS input_rows,
         CAST(json_extract_string(event, '$.timestamp') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS report_time
  FROM progress_events),
latest AS (
  SELECT run_id, batch_id,
         arg_max(struct_pack(q := query_id, i := input_rate, p := processed_rate, l := latency,
                             n := input_rows, t := report_time), logged_at) AS r
  FROM e
  WHERE run_id IS NOT NULL AND batch_id IS NOT NULL
  GROUP BY run_id, batch_id)
SELECT run_id, batch_id, r.q AS query_id,
       coalesce(r.i, 0.0) AS input_rows_per_s,
       coalesce(r.p, 0.0) AS processed_rows_per_s,
       coalesce(r.l, 0) AS batch_latency_ms,
       coalesce(r.n, 0) AS num_input_rows,
       r.t AS report_time
FROM latest
"""

# Reference SQL for the per-batch progress figures.
PROGRESS_METRICS_SQL = f"""
SELECT run_id, batch_id, query_id, input_rows_per_s, processed_rows_per_s, batch_latency_ms
FROM ({PROGRESS_REPORTS_SQL}) m
"""

# Reference SQL for micro-batches slower than the 5-second trigger.
LAGGING_BATCHES_SQL = f"""
SELECT run_id, batch_id, query_id, batch_latency_ms, batch_latency_ms - 5000 AS over_ms
FROM ({PROGRESS_REPORTS_SQL}) m
WHERE batch_latency_ms > 5000
"""

# Reference SQL for hourly throughput and latency per query.
PROGRESS_ROLLUP_SQL = f"""
SELECT query_id, date_trunc('hour', report_time) AS hour_start, count(*) AS batches,
       CAST(sum(num_input_rows) AS BIGINT) AS input_rows,
       avg(CAST(batch_latency_ms AS DOUBLE)) AS avg_latency_ms, max(batch_latency_ms) AS max_latency_ms
FROM ({PROGRESS_REPORTS_SQL}) m
GROUP BY 1, 2
"""

# Reference SQL for the runs of each streaming query and how each one started.
STREAM_RESTARTS_SQL = f"""
WITH runs AS (
  SELECT run_id, min(query_id) AS query_id, min(report_time) AS started, min(batch_id) AS first_batch,
         max(batch_id) AS last_batch, count(DISTINCT batch_id) AS batches
  FROM ({PROGRESS_REPORTS_SQL}) m
  GROUP BY run_id),
ordered AS (
  SELECT *, lag(last_batch) OVER (PARTITION BY query_id ORDER BY started, run_id) AS previous_last_batch
  FROM runs)
SELECT run_id, query_id, started, first_batch, last_batch, batches, previous_last_batch,
       CASE WHEN previous_last_batch IS NULL THEN 'first'
            WHEN first_batch = 0 THEN 'reset'
            WHEN first_batch <= previous_last_batch THEN 'repeat'
            ELSE 'resume' END AS status
FROM ordered
"""

METRIC_COLUMNS = ["run_id", "batch_id", "query_id", "input_rows_per_s", "processed_rows_per_s", "batch_latency_ms"]


def lagging_batches(metrics: DataFrame, trigger_ms: int = 5000) -> DataFrame:
    return metrics.where(F.col("batch_latency_ms") > trigger_ms).select(
        "run_id", "batch_id", "query_id", "batch_latency_ms", (F.col("batch_latency_ms") - trigger_ms).alias("over_ms"))


def _iso_ts(col):
    return F.to_timestamp(col)


def progress_rollup(metrics: DataFrame) -> DataFrame:
    hour_ms = tc.floor_to(tc.ts_to_ms(_iso_ts(F.col("report_time"))), tc.HOUR_MS)
    m = metrics.withColumn("hour_start", tc.ms_to_ts(hour_ms))
    return m.groupBy("query_id", "hour_start").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("num_input_rows").alias("input_rows"),
        F.avg(F.col("batch_latency_ms").cast("double")).alias("avg_latency_ms"),
        F.max("batch_latency_ms").alias("max_latency_ms"))


def run_times(events: DataFrame) -> DataFrame:
    """(run_id, query_id, started_at, ended_at) of every run, by its first and last report."""
    fields = "id string, runId string, timestamp string"
    reports = events.select(F.inline(F.array(F.from_json("event", fields)))).withColumn("at", F.try_to_timestamp("timestamp"))
    return reports.where(F.col("runId").isNotNull() & F.col("at").isNotNull()).groupBy(F.col("runId").alias("run_id")).agg(
        F.first("id", ignorenulls=True).alias("query_id"), F.min("at").alias("started_at"), F.max("at").alias("ended_at"))


def stream_restarts(events: DataFrame) -> DataFrame:
    p = parse_progress(events)
    runs = p.groupBy("runId").agg(
        F.first("id", ignorenulls=True).alias("query_id"), F.min(_iso_ts(F.col("timestamp"))).alias("started"),
        F.min("batchId").alias("first_batch"), F.max("batchId").alias("last_batch"),
        F.countDistinct("batchId").alias("batches"))
    w = Window.partitionBy("query_id").orderBy("started", "runId")
    r = runs.withColumn("previous_last_batch", F.lag("last_batch").over(w))
    status = (F.when(F.col("previous_last_batch").isNull(), "first")
              .when(F.col("first_batch") == 0, "reset")
              .when(F.col("first_batch") <= F.col("previous_last_batch"), "repeat")
              .otherwise("resume"))
    return r.select(F.col("runId").alias("run_id"), "query_id", "started", "first_batch", "last_batch", "batches",
                    "previous_last_batch", status.alias("status"))
