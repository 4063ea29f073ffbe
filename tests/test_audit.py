"""The damage audit against a plain-Python classification of every record."""

import math
import os

import pytest

from tickforge.functions.schemas import FULL_FIELDS, FIELD_TYPES
from tickforge.plans import reports
from tests import independent as R


def _has_nan(x):
    if isinstance(x, float):
        return math.isnan(x)
    if isinstance(x, dict):
        return any(_has_nan(v) for v in x.values())
    if isinstance(x, list):
        return any(_has_nan(v) for v in x)
    return False


def flags(value):
    kind, obj = R.load_object(value)
    if kind in ("null_value", "empty_value", "not_json", "not_object"):
        return [kind]
    out = []
    if not any(k in obj for k in ("code", "trade_price", "trade_timestamp")):
        out.append("no_ticker_keys")
    if any(obj.get(f) is not None and R.strict_value(obj[f], FIELD_TYPES[f].typeName()) is None
           for f in FULL_FIELDS if f in obj):
        out.append("type_mismatch")
    if _has_nan(obj):
        out.append("nan_number")
    lower = {f.lower() for f in FULL_FIELDS}
    if any(k.lower() in lower and k not in FULL_FIELDS for k in obj):
        out.append("case_variant_key")
    code = obj.get("code")
    if isinstance(code, str) and code != code.strip(" ").upper():
        out.append("padded_or_lower_code")
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_malformed_audit(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    recs = R.records(os.path.join(d, "tick_log.parquet"))
    exp = {}
    for r in recs.itertuples():
        for f in flags(r.value):
            if f not in exp:
                exp[f] = [0, (r.partition, r.offset)]
            exp[f][0] += 1
    got = {r.flag: [r.records, (r.example_partition, r.example_offset)]
           for r in reports.malformed_payload_audit(spark, d).collect()}
    assert got == exp
