"""From landed topic records to typed, validated ticks.

Definitions shared by every tick query:

* record: a landed row; rows sharing (topic, partition, offset) are copies of one
  landing and count once;
* arrival order: (log timestamp, partition, offset);
* parse: strict JSON (see `tickforge.functions.jsonparse`);
* valid tick: code, trade_price and trade_timestamp all non-null.

Landing copies are exact, so they change nothing under max/min/last-by-arrival;
only counts and sums need the deduplicating shuffle, and callers that need none
pass `dedupe=False` to skip it. Parsing happens before the shuffle so only the
narrow typed columns cross the network, never the raw payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions import jsonparse as J
from tickforge.functions import timecols as tc
from tickforge.functions.schemas import FULL_FIELDS, struct_of

ENVELOPE = ["topic", "partition", "offset", "timestamp"]
RECORD_KEY = ["topic", "partition", "offset"]
NORMALIZED_TO_ZERO = ["acc_trade_volume_24h", "signed_change_rate", "high_price", "low_price", "trade_volume"]
MSG_TS = "msg_timestamp"
REASONS = ["null_value", "empty_value", "not_json", "not_object", "missing_code", "missing_price", "missing_time"]


def _sql_field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "string":
        return f"CASE WHEN is_obj AND json_type(t, {path}) = 'VARCHAR' THEN json_extract_string(t, {path}) END"
    if kind == "long":
        return (f"CASE WHEN is_obj AND json_type(t, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract(t, {path}) AS BIGINT) END")
    return (f"CASE WHEN is_obj AND json_type(t, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract(t, {path}) AS DOUBLE) END")


_SQL_KINDS = {"type": "string", "code": "string", "timestamp": "long", "trade_timestamp": "long"}

# Reference SQL (DuckDB, table `tick_log`): one row per landed record (copies once) with its arrival
# key, the twelve parsed fields (message time as msg_timestamp) and the first failing reason.
TICK_RECORDS_SQL = """
WITH rec AS (
  SELECT "partition", "offset", epoch_us("timestamp") AS log_us, epoch_us("timestamp") // 1000 AS log_ms, value
  FROM tick_log
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1),
txt AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS t FROM rec),
obj AS (
  SELECT *, coalesce(json_valid(t), false) AS is_json,
         coalesce(json_valid(t) AND json_type(t) = 'OBJECT', false) AS is_obj FROM txt),
f AS (
  SELECT "partition", "offset", log_us, log_ms, value, is_json, is_obj,
""" + ",\n".join(
    "         " + _sql_field(f, _SQL_KINDS.get(f, "double")) + (" AS msg_timestamp" if f == "timestamp" else f" AS {f}")
    for f in FULL_FIELDS) + ",\n         " + _sql_field("stream_type", "string") + " AS stream_type,\n         " + _sql_field(
    "acc_trade_volume", "double") + """ AS acc_trade_volume
  FROM obj)
SELECT *,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN octet_length(value) = 0 THEN 'empty_value'
       WHEN NOT is_json THEN 'not_json'
       WHEN NOT is_obj THEN 'not_object'
       WHEN code IS NULL THEN 'missing_code'
       WHEN trade_price IS NULL THEN 'missing_price'
       WHEN trade_timestamp IS NULL THEN 'missing_time' END AS reason
FROM f
"""

# Reference SQL for the per-day reject counts by reason.
REJECT_REASONS_SQL = f"""
SELECT CAST(make_timestamp((log_ms + 32400000) * 1000) AS DATE) AS log_date, reason, count(*) AS records
FROM ({TICK_RECORDS_SQL}) r
WHERE reason IS NOT NULL
GROUP BY 1, 2
"""


def arrival_key(df: DataFrame | None = None) -> Column:
    """Sort key of arrival order: log time, then partition, then offset."""
    return F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))


def event_key() -> Column:
    """Sort key of trade order: trade time, then arrival."""
    return F.struct(F.col("trade_timestamp"), F.col("timestamp"), F.col("partition"), F.col("offset"))


def dedupe_records(df: DataFrame) -> DataFrame:
    """Count each landing once (copies share topic, partition and offset)."""
    return df.dropDuplicates(RECORD_KEY)


def parse_records(log: DataFrame, fields: list[str] = FULL_FIELDS, *, dedupe: bool = True,
                  with_reason: bool = False, keep_value: bool = False,
                  envelope: list[str] = ENVELOPE) -> DataFrame:
    """Envelope columns plus the parsed `fields` of every record.

    With `with_reason`, adds `reason`: the first validation failure in the order
    null_value, empty_value, not_json, not_object, missing_code, missing_price,
    missing_time, or null for a valid tick.

    The parsed columns leave through a generator (`inline` of a one-element
    array). Predicates are never pushed below a generator, so a later filter on
    a parsed field cannot inline `from_json` into the filter and parse the
    payload once per referenced field.
    """
    schema = struct_of(fields)
    keep = list(envelope) + (["value"] if keep_value or with_reason else [])
    kept = [c for c in keep if c not in envelope]
    step = log.select(*keep, J.as_text(F.col("value")).alias("_text"))
    step = step.select("*", J.object_array(F.col("_text"), schema).alias("_arr"))
    # The single parsed object (null unless the payload is exactly one object), computed once per row.
    step = step.select(*keep, "_text", J.object_from_array(F.col("_arr"), F.col("_text")).alias("_o"))
    # The message's own `timestamp` would collide with the log time of the envelope.
    parsed = [J.strict_field(F.col("_o"), F.col("_text"), f.name, f.dataType).alias(
        MSG_TS if f.name == "timestamp" else f.name) for f in schema.fields]
    extra = []
    if with_reason:
        extra = [F.col("value").isNull().alias("_null"), (F.length(F.col("value")) == 0).alias("_empty"),
                 F.col("_text").isNotNull().alias("_utf8"), F.col("_o").isNotNull().alias("_obj")]
    # Build the output struct in a projection (code-generated, shared subexpressions),
    # then only unpack it in the generator.
    step = step.select(*envelope, *kept, *(["_text"] if with_reason else []), F.struct(*parsed, *extra).alias("_p"))
    out = step.select(*envelope, *kept, *(["_text"] if with_reason else []), F.inline(F.array(F.col("_p"))))
    if with_reason:
        t = F.col("_text")
        reason = (
            F.when(F.col("_null"), "null_value")
            .when(F.col("_empty"), "empty_value")
            .when(~F.col("_utf8"), "not_json")
            .when(~F.col("_obj"), F.when(J.one_json_value(t), "not_object").otherwise("not_json"))
        )
        if "code" in fields:
            reason = reason.when(F.col("code").isNull(), "missing_code")
        if "trade_price" in fields:
            reason = reason.when(F.col("trade_price").isNull(), "missing_price")
        if "trade_timestamp" in fields:
            reason = reason.when(F.col("trade_timestamp").isNull(), "missing_time")
        out = out.withColumn("reason", reason).drop("_text", "_null", "_empty", "_utf8", "_obj")
        if not keep_value:
            out = out.drop("value")
    if dedupe:
        out = dedupe_records(out)
    return out


def is_valid(df: DataFrame | None = None) -> Column:
    return F.col("code").isNotNull() & F.col("trade_price").isNotNull() & F.col("trade_timestamp").isNotNull()


def valid_ticks(log: DataFrame, fields: list[str] = FULL_FIELDS, *, dedupe: bool = True) -> DataFrame:
    """Parsed records that are valid ticks."""
    need = list(dict.fromkeys(list(fields) + ["code", "trade_price", "trade_timestamp"]))
    return parse_records(log, need, dedupe=False).where(is_valid()).transform(
        lambda d: dedupe_records(d) if dedupe else d)


def normalize(ticks: DataFrame) -> DataFrame:
    """Live-store defaults: null becomes 0.0 and -0.0 becomes 0.0; NaN stays."""
    out = ticks
    for c in NORMALIZED_TO_ZERO:
        if c in ticks.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)) + F.lit(0.0))
    return out


def checked_records(log: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Every record once, with its typed fields and first failing reason; only rejected ones keep their raw value."""
    r = parse_records(log, FULL_FIELDS, with_reason=True, keep_value=True, dedupe=False)
    r = r.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return dedupe_records(r) if dedupe else r


def clean_ticks_frame(checked: DataFrame) -> DataFrame:
    """Typed valid ticks of `checked_records`: envelope, the twelve fields and the KST trade date."""
    fields = [F.col(MSG_TS).alias("timestamp") if f == "timestamp" else F.col(f) for f in FULL_FIELDS]
    return checked.where(F.col("reason").isNull()).select(
        "partition", "offset", F.col("timestamp").alias("log_time"), *fields,
        tc.local_date(F.col("trade_timestamp")).alias("trade_date"),
    )


def rejected_records(checked: DataFrame) -> DataFrame:
    """Non-valid records of `checked_records` with their raw value and first failing reason."""
    return checked.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("log_time"), "value", "reason")
