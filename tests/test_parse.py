"""Strict parsing and validation against a plain-Python reading of the same bytes."""

import json
import os

import pytest

from tickforge.functions.schemas import FIELD_TYPES, FULL_FIELDS
from tickforge.operators.ticks import MSG_TS, parse_records, valid_ticks
from tickforge.sources.tables import read_tick_log
from tests.helpers import same, tick_log


def plain_parse(value):
    """Reason and fields as the definition states them, with the json module."""
    if value is None:
        return "null_value", {}
    if len(value) == 0:
        return "empty_value", {}
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json", {}
    if not isinstance(obj, dict):
        return "not_object", {}
    out = {}
    for f in FULL_FIELDS:
        v = obj.get(f)
        kind = FIELD_TYPES[f].typeName()
        if kind == "string":
            out[f] = v if isinstance(v, str) else None
        elif kind == "long":
            out[f] = v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None
        else:
            out[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    for f, reason in [("code", "missing_code"), ("trade_price", "missing_price"), ("trade_timestamp", "missing_time")]:
        if out[f] is None:
            return reason, out
    return None, out


def _compare(spark, log):
    got = parse_records(log, FULL_FIELDS, with_reason=True, keep_value=True).collect()
    assert got
    for r in got:
        reason, fields = plain_parse(r["value"])
        assert r["reason"] == reason, (r["value"], r["reason"], reason)
        if reason in ("null_value", "empty_value", "not_json", "not_object"):
            continue
        for f in FULL_FIELDS:
            g = r[MSG_TS] if f == "timestamp" else r[f]
            assert same(g, fields[f]), (f, r["value"], g, fields[f])


# Payloads made up for the test, one per kind of damage.
ODD_PAYLOADS = [
    {"type": "ticker", "code": "KRW-BTC", "trade_price": 1.5, "trade_timestamp": 10, "timestamp": 11},
    '{"code":"KRW-BTC","trade_price":1.5,"trade_timestamp":10} junk',
    '{"code":"KRW-BTC","trade_price":1.5,"trade_timestamp":10}{"x":1}',
    '[{"code":"KRW-BTC","trade_price":1.5,"trade_timestamp":10}]',
    '{"code":5,"trade_price":1.0,"trade_timestamp":10}',
    '{"code":"A","trade_price":"NaN","trade_timestamp":10}',
    '{"code":"A","trade_price":NaN,"trade_timestamp":10,"trade_volume":-Infinity}',
    '{"code":"A","trade_price":"123.0","trade_timestamp":10}',
    '{"code":"A","trade_price":2,"trade_timestamp":10.5}',
    '{"Code":"A","Trade_Price":2,"trade_timestamp":10}',
    '{"code":"A","code":" krw-b ","trade_price":-0.0,"trade_timestamp":10}',
    '{"code":true,"trade_price":1,"trade_timestamp":1}',
    '{"code":{"a":1},"trade_price":1,"trade_timestamp":1}',
    '{}', '', b"\xff\xfe{}", '"str"', '5', 'null', '{"code":"A"', '{"a":1},{"b":2}', '{"code":"A"}]',
    '  {"code":"A","trade_price":3,"trade_timestamp":4}\n',
    None,
]


def test_odd_payloads_match_plain_json(spark):
    _compare(spark, tick_log(spark, ODD_PAYLOADS))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_whole_topic_matches_plain_json(spark, data_root, sf):
    _compare(spark, read_tick_log(spark, os.path.join(data_root, sf)))


def test_landing_copies_count_once(spark):
    log = tick_log(spark, [ODD_PAYLOADS[0]] * 2)
    copies = log.unionByName(log)
    assert parse_records(copies, FULL_FIELDS).count() == 2


# Payloads made up for the test: each breaks or keeps one rule of the strict reading.
TICK = '{"type":"ticker","code":%s,"trade_price":1.5,"trade_timestamp":%s%s}'


@pytest.mark.parametrize("value, reason", [
    ((TICK % ('"A"', 5, "") + " " * 100).encode(), None),
    ((" " * 100 + TICK % ('"A"', 5, "")).encode(), None),
    ((TICK % ('"A"', 5, "")).replace('"', "'").encode(), "not_json"),
    ((TICK % ('"A"', 5, ',"x":"?"')).encode().replace(b"?", b"\xff"), "not_json"),
    ((TICK % ("123", 5, ',"x":{"code":"A"}')).encode(), "missing_code"),
    ((TICK % ('"123"', 5, "")).encode(), None),
    ((TICK % ('"A"', 2**63 - 1, "")).encode(), "missing_time"),
])
def test_strict_rules_hold_with_and_without_reasons(spark, value, reason):
    from tickforge.operators.ticks import checked_records, clean_ticks_frame, rejected_records, valid_ticks
    log = spark.createDataFrame([(None, bytearray(value), "t", 0, 1)], "key binary, value binary, topic string, partition int, offset long")
    log = log.selectExpr("*", "timestamp_millis(0) as timestamp", "0 as timestampType")
    assert [r.reason for r in rejected_records(checked_records(log)).collect()] == ([reason] if reason else [])
    assert clean_ticks_frame(checked_records(log)).count() == valid_ticks(log).count() == (0 if reason else 1)


def test_only_the_objects_own_value_tells_the_type_of_a_code(spark):
    rest = '"trade_price":1,"trade_timestamp":1,"trade_volume":NaN'
    log = tick_log(spark, ['{"code":123,"x":{"code":"A"},' + rest + "}", '{"code":"123","x":{"code":4},' + rest + "}",
                           '{"code":"A","code":123,' + rest + "}", '{"code":123,"code":"124",' + rest + "}"])
    assert sorted(r.code for r in valid_ticks(log).collect()) == ["123", "124"]
