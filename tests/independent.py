"""An independent, single-machine reading of the landed tables for tests.

Reads Parquet with pyarrow and parses payloads with the json module, so the
queries under test share no code with it.
"""

import json

import pandas as pd
import pyarrow.parquet as pq

from tickforge.functions.schemas import FIELD_TYPES

KST_MS = 9 * 3600 * 1000
FIELDS = ["type", "code", "trade_price", "acc_trade_volume_24h", "change_rate", "signed_change_rate",
          "acc_trade_price_24h", "high_price", "low_price", "timestamp", "trade_timestamp", "trade_volume",
          "stream_type", "acc_trade_volume"]


def strict_value(v, kind):
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "long":
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def load_object(value):
    """(reason-like kind, dict or None) for a payload."""
    if value is None:
        return "null_value", None
    if len(value) == 0:
        return "empty_value", None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", obj
    return None, obj


def records(path):
    """Landed records (copies once) with parsed fields, log_ms and reason."""
    t = pq.read_table(path).to_pandas()
    t = t.drop_duplicates(subset=["topic", "partition", "offset"]).reset_index(drop=True)
    rows = []
    for r in t.itertuples(index=False):
        kind, obj = load_object(r.value)
        d = {"partition": r.partition, "offset": r.offset, "value": r.value,
             "log_ms": int(pd.Timestamp(r.timestamp).value // 10**6)}
        for f in FIELDS:
            d[f] = strict_value(obj.get(f), FIELD_TYPES[f].typeName()) if isinstance(obj, dict) else None
            # pandas stores None as NaN in float columns; keep nulls apart from NaN.
            d[f + "__null"] = d[f] is None
        reason = kind
        if reason is None:
            for f, why in [("code", "missing_code"), ("trade_price", "missing_price"),
                           ("trade_timestamp", "missing_time")]:
                if d[f] is None:
                    reason = why
                    break
        d["reason"] = reason
        rows.append(d)
    df = pd.DataFrame(rows)
    return df.sort_values(["log_ms", "partition", "offset"]).reset_index(drop=True)


def valid(recs):
    v = recs[recs.reason.isna()].copy()
    v["trade_timestamp"] = v.trade_timestamp.astype("int64")
    return v


def kst_date(ms):
    return pd.to_datetime((ms + KST_MS) // 86400000, unit="D").dt.date
