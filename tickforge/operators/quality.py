"""Data-quality reports over the landed topic: rejects, damage, copies, lateness,
broker lag, offset gaps and replay ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions import jsonparse as J
from tickforge.functions import timecols as tc
from tickforge.functions.schemas import FULL_FIELDS, FIELD_TYPES, struct_of
from tickforge.operators.sequence import segmented_lag
from tickforge.operators.ticks import ENVELOPE, arrival_key, dedupe_records, is_valid, parse_records

OFFSET_SEGMENT = 1 << 20
# Every full-schema key read as text: non-null exactly when present with a non-null value.
_RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FULL_FIELDS])


def log_ms() -> Column:
    return tc.ts_to_ms(F.col("timestamp"))


def reject_reasons(log: DataFrame) -> DataFrame:
    r = parse_records(log, ["code", "trade_price", "trade_timestamp"], with_reason=True)
    return (r.where(F.col("reason").isNotNull())
            .groupBy(tc.local_date(log_ms()).alias("log_date"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def _json_kind(t: Column) -> Column:
    """First character class of a JSON value's text."""
    return F.regexp_extract(t, r"^[ \t\r\n]*([\s\S])", 1)


MALFORMED_FLAGS = ["null_value", "empty_value", "not_json", "not_object", "no_ticker_keys", "type_mismatch",
                   "nan_number", "case_variant_key", "padded_or_lower_code"]


def malformed_flags(log: DataFrame) -> DataFrame:
    """Every record with the array of damage flags that apply to it."""
    schema = struct_of(FULL_FIELDS)
    text = J.as_text(F.col("value"))
    step = log.select("topic", "partition", "offset", "timestamp", "value", text.alias("_t"))
    step = step.select("*", J.object_array(F.col("_t"), schema).alias("_arr"))
    obj = J.object_from_array(F.col("_arr"), F.col("_t"))
    step = step.select("*", obj.alias("_obj"), F.json_object_keys(F.col("_t")).alias("_keys"),
                       J.object_array(F.col("_t"), _RAW_SCHEMA).alias("_raw"))
    t = F.col("_t")
    is_obj = F.col("_obj").isNotNull()
    null_v = F.col("value").isNull()
    empty_v = ~null_v & (F.length("value") == 0)
    utf8 = t.isNotNull()
    not_json = ~null_v & ~empty_v & (~utf8 | (~is_obj & ~J.one_json_value(t)))
    not_object = ~null_v & ~empty_v & utf8 & ~is_obj & J.one_json_value(t)
    keys = F.col("_keys")
    no_ticker = is_obj & ~F.exists(keys, lambda k: k.isin("code", "trade_price", "trade_timestamp"))
    # A full-schema key whose raw value is present and non-null but whose strict parse is null.
    raw = F.col("_raw").getItem(0)
    mism = F.lit(False)
    for f in FULL_FIELDS:
        strict = J.strict_field(F.col("_obj"), t, f, FIELD_TYPES[f])
        present = raw.getField(f).isNotNull()
        mism = mism | (present & strict.isNull())
    mism = is_obj & F.coalesce(mism, F.lit(False))
    nan = is_obj & t.rlike(r"[:\[,][ \t\r\n]*[-+]?NaN[ \t\r\n]*[,}\]]")
    lower_keys = [k.lower() for k in FULL_FIELDS]
    case_var = is_obj & F.exists(keys, lambda k: F.lower(k).isin(*lower_keys) & ~k.isin(*FULL_FIELDS))
    code = J.strict_field(F.col("_obj"), t, "code", FIELD_TYPES["code"])
    padded = is_obj & code.isNotNull() & (code != F.upper(F.trim(code)))
    flags = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in zip(
        MALFORMED_FLAGS, [null_v, empty_v, not_json, not_object, no_ticker, mism, nan, case_var, padded])]))
    # Landing copies are dropped after classification, so only narrow rows are shuffled.
    return dedupe_records(step.select("topic", "partition", "offset", "timestamp", flags.alias("flags"))).drop(
        "topic")


def malformed_payload_audit(log: DataFrame) -> DataFrame:
    f = malformed_flags(log).select("partition", "offset", "timestamp", F.explode("flags").alias("flag"))
    return f.groupBy("flag").agg(
        F.count(F.lit(1)).alias("records"),
        F.min_by(F.struct("partition", "offset"), arrival_key()).alias("_ex")
    ).select("flag", "records", F.col("_ex.partition").alias("example_partition"),
             F.col("_ex.offset").alias("example_offset"))


def duplicate_messages(log: DataFrame) -> DataFrame:
    """Payloads published more than once, keyed by the SHA-256 of their bytes.

    Grouping on the 64-character digest keeps kilobyte payloads out of the
    aggregation keys and the shuffle."""
    r = parse_records(log.where(F.col("value").isNotNull() & (F.length("value") > 0)),
                      ["code", "trade_timestamp"], keep_value=True, dedupe=False)
    r = dedupe_records(r.select("topic", "partition", "offset", "timestamp", "code", "trade_timestamp",
                                F.sha2("value", 256).alias("h")))
    agg = r.groupBy("h").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("partition", "offset", "code", "trade_timestamp"), arrival_key()).alias("_f"),
        F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
    return agg.where(F.col("copies") >= 2).select(
        F.col("h").alias("value_sha256"), "copies", F.col("_f.code").alias("code"),
        F.col("_f.trade_timestamp").alias("trade_timestamp"), F.col("_f.partition").alias("first_partition"),
        F.col("_f.offset").alias("first_offset"),
        (tc.ts_to_ms(F.col("_hi")) - tc.ts_to_ms(F.col("_lo"))).alias("spread_ms"))


def late_ticks(log: DataFrame) -> DataFrame:
    r = parse_records(log, ["trade_timestamp", "stream_type"]).where(F.col("trade_timestamp").isNotNull())
    day = tc.local_date(F.col("trade_timestamp"))
    day_end = tc.floor_to(F.col("trade_timestamp") + tc.KST_OFFSET_MS, tc.DAY_MS) - tc.KST_OFFSET_MS + tc.DAY_MS
    late_by = log_ms() - day_end
    return (r.select(day.alias("trade_date"), late_by.alias("_late"), F.col("stream_type"))
            .groupBy("trade_date").agg(
                F.count(F.lit(1)).alias("ticks"),
                F.count(F.when(F.col("_late") >= 0, 1)).alias("late_ticks"),
                F.max(F.when(F.col("_late") >= 0, F.col("_late"))).alias("max_late_ms"),
                F.count(F.when(F.col("stream_type") == "SNAPSHOT", 1)).alias("snapshot_ticks")))


def broker_lags(log: DataFrame) -> DataFrame:
    r = parse_records(log, ["trade_timestamp"]).where(F.col("trade_timestamp").isNotNull())
    return r.select("partition", (log_ms() - F.col("trade_timestamp")).alias("lag_ms"))


def exact_percentiles(values: DataFrame, group: str, value: str, ps: dict[str, float],
                      block: int = 1 << 16) -> DataFrame:
    """Exact p-th percentiles (smallest v with at least p% of values <= v) per group.

    Two levels keep every ordered pass small: values are counted per (group,
    value), the counts are summed per block of `block` consecutive values, a
    running sum over blocks finds the block holding each target rank, and only
    the values of those blocks are ordered. No group's rows, nor all its
    distinct values, are ever ordered in one task.
    Returns group, _total, _min, _max and one column per entry of `ps`.
    """
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    hist = hist.withColumn("_blk", F.floor(F.col(value) / F.lit(block)))
    blocks = hist.groupBy(group, "_blk").agg(F.sum("_c").alias("_bc"), F.min(value).alias("_bmin"),
                                             F.max(value).alias("_bmax"))
    wb = Window.partitionBy(group).orderBy("_blk")
    blocks = (blocks.withColumn("_before", F.coalesce(F.sum("_bc").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                                                      F.lit(0)))
              .withColumn("_n", F.sum("_bc").over(Window.partitionBy(group))))
    targets = None
    for name, p in ps.items():
        t = blocks.withColumn("_t", F.ceil(F.col("_n") * F.lit(p) / F.lit(100.0)).cast("long")).where(
            (F.col("_before") < F.col("_t")) & (F.col("_t") <= F.col("_before") + F.col("_bc")))
        t = t.select(group, "_blk", "_before", "_t", F.lit(name).alias("_p"))
        targets = t if targets is None else targets.unionByName(t)
    within = hist.join(targets, [group, "_blk"])
    w = Window.partitionBy(group, "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    within = within.withColumn("_cum", F.col("_before") + F.sum("_c").over(w))
    picked = within.groupBy(group, "_p").agg(F.min(F.when(F.col("_cum") >= F.col("_t"), F.col(value))).alias("_v"))
    wide = picked.groupBy(group).pivot("_p", list(ps)).agg(F.first("_v"))
    totals = blocks.groupBy(group).agg(F.first("_n").alias("_total"), F.min("_bmin").alias("_min"),
                                       F.max("_bmax").alias("_max"))
    return totals.join(wide, group, "left")


def broker_lag_percentiles(log: DataFrame) -> DataFrame:
    p = exact_percentiles(broker_lags(log), "partition", "lag_ms", {"p50_lag_ms": 50, "p99_lag_ms": 99})
    return p.select("partition", F.col("_total").alias("records"), F.col("_min").alias("min_lag_ms"),
                    "p50_lag_ms", "p99_lag_ms", F.col("_max").alias("max_lag_ms"))


def approx_broker_lag_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = broker_lags(log).groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag_ms", [0.5, 0.99], accuracy).alias("_q"))
    return q.select("partition", "records", F.col("_q")[0].cast("long").alias("p50_lag_ms"),
                    F.col("_q")[1].cast("long").alias("p99_lag_ms"))


def approx_distinct_messages(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    v = F.col("value")
    # A 64-bit digest stands in for the payload: only it crosses the dedup shuffle.
    digest = F.when(v.isNotNull() & (F.length(v) > 0), F.xxhash64(v))
    r = dedupe_records(log.select("topic", "partition", "offset", "timestamp", digest.alias("_h")))
    return r.groupBy(tc.local_date(log_ms()).alias("log_date")).agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("_h", rsd).alias("distinct_estimate"))


# Reference SQL (DuckDB, table `tick_log`) for the runs of missing offsets per partition.
OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT "partition", "offset" FROM tick_log),
l AS (SELECT "partition", "offset",
             lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev
      FROM o)
SELECT "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - prev - 1 AS missing
FROM l
WHERE "offset" - prev > 1
"""


def offset_gaps(log: DataFrame) -> DataFrame:
    """Runs of offsets missing between each partition's smallest and largest offset.

    Offsets are deduplicated, then ordered within (partition, offset block) so a
    large partition spreads over many tasks; block edges are stitched."""
    offs = log.select("partition", "offset").distinct()
    lagged = segmented_lag(offs, ["partition"], ["offset"], F.floor(F.col("offset") / OFFSET_SEGMENT), ["offset"])
    g = lagged.where(F.col("offset") - F.col("prev_offset") > 1)
    return g.select("partition", (F.col("prev_offset") + 1).alias("first_missing"),
                    (F.col("offset") - 1).alias("last_missing"),
                    (F.col("offset") - F.col("prev_offset") - 1).alias("missing"))


def replay_offset_range(log: DataFrame, stop_ms: int) -> DataFrame:
    """Per partition, what a restart would re-read after the last offset logged before `stop_ms`."""
    stop = tc.ms_to_ts(F.lit(stop_ms))
    committed = (log.where(F.col("timestamp") < stop).groupBy("partition")
                 .agg(F.max("offset").alias("committed_offset")))
    # One row per topic partition: a proven bound, and a broadcast keeps a hot partition
    # from landing in one join task. Only what a restart reads is parsed.
    tail = log.join(F.broadcast(committed), "partition", "left").where(
        F.col("committed_offset").isNull() | (F.col("offset") > F.col("committed_offset")))
    j = parse_records(tail, ["code", "trade_price", "trade_timestamp"], envelope=[*ENVELOPE, "committed_offset"])
    return j.groupBy("partition").agg(
        F.first("committed_offset").alias("committed_offset"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_valid(), 1)).alias("valid_ticks"))


def _unlisted_sql() -> str:
    from tickforge.operators.markets import MARKET_ITEMS_SQL
    from tickforge.operators.ticks import TICK_RECORDS_SQL
    return f"""
WITH listed AS (SELECT DISTINCT json_extract_string(item, '$.market') AS market FROM ({MARKET_ITEMS_SQL}) i
                WHERE json_type(item, '$.market') = 'VARCHAR')
SELECT code, count(*) AS ticks, min(trade_timestamp) AS first_trade_ms, max(trade_timestamp) AS last_trade_ms
FROM ({TICK_RECORDS_SQL}) r
WHERE reason IS NULL AND code NOT IN (SELECT market FROM listed)
GROUP BY code
"""


def unlisted_symbol_ticks(ticks: DataFrame, listed: DataFrame) -> DataFrame:
    """Codes never listed. Ticks are reduced per code before the anti join, so both
    join sides are bounded by the number of symbols."""
    per = ticks.groupBy("code").agg(F.count(F.lit(1)).alias("ticks"), F.min("trade_timestamp").alias("first_trade_ms"),
                                    F.max("trade_timestamp").alias("last_trade_ms"))
    return per.join(listed.select(F.col("market").alias("code")).distinct(), "code", "left_anti")


# Reference SQL (DuckDB, tables `tick_log` and `market_lists`) for ticks of never-listed codes.
UNLISTED_SYMBOL_TICKS_SQL = _unlisted_sql()
