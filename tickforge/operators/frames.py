"""Producer-side data: raw socket frames and producer sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions import jsonparse as J
from tickforge.functions import timecols as tc
from tickforge.functions.schemas import FIELD_TYPES, struct_of
from tickforge.operators.quality import exact_percentiles

FRAME_FIELDS = ["type", "code", "trade_timestamp"]
FRAME_KINDS = ["empty", "not_utf8", "not_json", "array", "not_object", "error", "status", "ticker", "other_object"]


def dedupe_frames(frames: DataFrame) -> DataFrame:
    return frames.dropDuplicates(["session_id", "frame_no"])


def classify_frames(frames: DataFrame, dedupe: bool = True, keep_payload: bool = False) -> DataFrame:
    """Frames with `kind` and the strictly parsed type, code and trade_timestamp.

    Frames are classified first and deduplicated afterwards, so the dedup
    shuffle carries narrow rows; the payload is kept only on request. The
    parsed columns leave through a generator so later filters on them are not
    pushed into the JSON parse.
    """
    schema = struct_of(FRAME_FIELDS)
    keep = ["session_id", "frame_no", "received_at"] + (["payload"] if keep_payload else [])
    f = frames.select(*keep, *([] if keep_payload else ["payload"]), J.as_text(F.col("payload")).alias("_t"))
    f = f.select("*", J.object_array(F.col("_t"), schema).alias("_arr"))
    f = f.select(*keep, *([] if keep_payload else ["payload"]), "_t",
                 J.object_from_array(F.col("_arr"), F.col("_t")).alias("_o"))
    obj = F.col("_o")
    fields = [J.strict_field(obj, F.col("_t"), n, FIELD_TYPES[n]).alias(n) for n in FRAME_FIELDS]
    tx = F.col("_t")
    keys = F.json_object_keys(tx)
    kind = (F.when(F.length("payload") == 0, "empty")
            .when(tx.isNull(), "not_utf8")
            .when(obj.isNull(), F.when(~J.one_json_value(tx), "not_json")
                  .when(J.first_char(tx) == "[", "array").otherwise("not_object"))
            .when(F.array_contains(keys, "error"), "error")
            .when(F.array_contains(keys, "status") & ~F.array_contains(keys, "type"), "status")
            .when(fields[0] == "ticker", "ticker")
            .otherwise("other_object"))
    f = f.select(*keep, F.struct(*fields, kind.alias("kind")).alias("_p"))
    out = f.select(*keep, F.inline(F.array(F.col("_p"))))
    return dedupe_frames(out) if dedupe else out


def is_ticker() -> Column:
    """A frame is a ticker by its type alone, whatever other keys it has."""
    return F.coalesce(F.col("type") == "ticker", F.lit(False))


def frame_quality(frames: DataFrame) -> DataFrame:
    return classify_frames(frames).groupBy("session_id", "kind").agg(F.count(F.lit(1)).alias("frames"))


def subscriptions(sessions: DataFrame) -> DataFrame:
    """(session_id, code) for every market a session subscribed to at start."""
    return sessions.select("session_id", F.explode(F.array_distinct("codes")).alias("code")).where(
        F.col("code").isNotNull())


def session_uptime(sessions: DataFrame, frames: DataFrame) -> DataFrame:
    per = classify_frames(frames).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("frames"), F.count(F.when(is_ticker(), 1)).alias("ticker_frames"))
    s = sessions.select("session_id", "host", "started_at", "ended_at",
                        ((tc.ts_to_ms(F.col("ended_at")) - tc.ts_to_ms(F.col("started_at"))) / F.lit(1000.0)
                         ).alias("duration_s"),
                        F.size(F.array_distinct(F.filter("codes", lambda c: c.isNotNull()))).cast("long").alias(
                            "subscribed"))
    j = s.join(per, "session_id", "left")
    return j.select("session_id", "host", "started_at", "ended_at", "duration_s",
                    F.coalesce("frames", F.lit(0)).cast("long").alias("frames"),
                    F.coalesce("ticker_frames", F.lit(0)).cast("long").alias("ticker_frames"), "subscribed")


def ticker_frames(frames: DataFrame) -> DataFrame:
    return classify_frames(frames).where(_is_ticker_with_code())


def _is_ticker_with_code():
    return is_ticker() & F.col("code").isNotNull()


def subscription_mismatch(frames: DataFrame, sessions: DataFrame) -> DataFrame:
    """Ticker frames per (session, code) outside the session's subscription.

    Frames are counted per (session, code) before joining, so the join sides are
    bounded by sessions x markets, not by frames."""
    per = ticker_frames(frames).groupBy("session_id", "code").agg(F.count(F.lit(1)).alias("frames"))
    subs = subscriptions(sessions).withColumn("_sub", F.lit(True))
    known = sessions.select("session_id", F.lit(True).alias("in_session_table"))
    j = per.join(subs, ["session_id", "code"], "left").join(known, "session_id", "left")
    return j.where(F.col("_sub").isNull()).select(
        "session_id", "code", "frames", F.coalesce("in_session_table", F.lit(False)).alias("in_session_table"))


def ingest_latency(frames: DataFrame) -> DataFrame:
    t = classify_frames(frames).where(is_ticker() & F.col("trade_timestamp").isNotNull())
    lat = t.select("session_id", (tc.ts_to_ms(F.col("received_at")) - F.col("trade_timestamp")).alias("latency_ms"))
    p = exact_percentiles(lat, "session_id", "latency_ms", {"p50_ms": 50, "p99_ms": 99})
    return p.select("session_id", F.col("_total").alias("frames"), "p50_ms", "p99_ms", F.col("_max").alias("max_ms"))


def published_frames(frames: DataFrame, sessions: DataFrame) -> DataFrame:
    """Ticker frames whose code the frame's session subscribed to, payload unchanged."""
    t = classify_frames(frames, dedupe=False, keep_payload=True).where(_is_ticker_with_code())
    pub = dedupe_frames(t.join(subscriptions(sessions), ["session_id", "code"], "left_semi"))
    return pub.select("session_id", "frame_no", "code", F.col("payload").alias("value"))


def dropped_frame_counts(frames: DataFrame, sessions: DataFrame) -> DataFrame:
    """Frames the ingest drops, by cause (the frame kind, or why a ticker was refused)."""
    c = classify_frames(frames)
    subs = subscriptions(sessions).withColumn("_sub", F.lit(True))
    known = sessions.select("session_id", F.lit(True).alias("_known"))
    j = c.join(subs, ["session_id", "code"], "left").join(known, "session_id", "left")
    cause = (F.when(~is_ticker(), F.col("kind"))
             .when(F.col("code").isNull(), "no_code")
             .when(F.col("_known").isNull(), "no_session")
             .when(F.col("_sub").isNull(), "not_subscribed"))
    return j.select(cause.alias("cause")).where(F.col("cause").isNotNull()).groupBy("cause").agg(
        F.count(F.lit(1)).alias("frames"))
