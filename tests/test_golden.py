"""Hand-checked edge cases for candles, series, snapshot and leaderboards.

Trade times are offsets from 2024-01-15 00:00 KST; arrival order is row order.
The rows are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from tickforge.functions.schemas import TRADE_FIELDS
from tickforge.operators import candles as C
from tickforge.operators import series as S
from tickforge.operators import snapshot as N
from tickforge.operators.ticks import parse_records, valid_ticks
from tests.helpers import BASE_MS, tick_log

# seq, code, offset_ms, trade_price, trade_volume, signed_change_rate, acc_trade_volume_24h
ROWS = [
    (0, "KRW-BTC", -1, 99, 1, 0, 10),
    (1, "KRW-BTC", 0, 100, 1, 0.125, 11),
    (2, "KRW-BTC", 30000, 105, 2, 0.25, 13),
    (3, "KRW-BTC", 30000, 104, 0.5, 0.25, 13.5),
    (4, "KRW-BTC", 59999, 102, 1, 0.125, 14.5),
    (5, "KRW-BTC", 10000, 98, 0.25, -0.125, 11.25),
    (6, "KRW-ETH", 60000, 50, 4, 0.5, 40),
    (7, "KRW-ETH", 60000, 50, 4, 0.5, 40),
    (8, "KRW-XRP", 32400000, 2, None, None, None),
    (9, "KRW-XRP", 32401000, None, 1, 0.25, 7),
    (10, "KRW-ETH", None, 51, 1, 0.25, 41),
    (11, "KRW-SOL", 86399999, 20, 3, 0.5, 40),
    (12, "KRW-ADA", 86400000, 1, 8, -0.25, 500),
]


def payloads():
    out = []
    for seq, code, off, price, vol, rate, acc in ROWS:
        d = {"type": "ticker", "code": code}
        for k, v in [("trade_price", price), ("trade_volume", vol), ("signed_change_rate", rate),
                     ("acc_trade_volume_24h", acc)]:
            if v is not None:
                d[k] = float(v)
        if off is not None:
            d["trade_timestamp"] = BASE_MS + off
        out.append(d)
    return out


@pytest.fixture(scope="module")
def log(spark):
    return tick_log(spark, payloads())


def test_archive_day_candles(log):
    recs = C.filter_trading_day(parse_records(log, TRADE_FIELDS), "2024-01-15")
    assert recs.count() == 10
    got = {r["code"]: r for r in C.with_partition_date(C.ohlcv_candles(recs)).collect()}
    assert set(got) == {"KRW-BTC", "KRW-ETH", "KRW-XRP", "KRW-SOL"}
    btc = got["KRW-BTC"]
    assert (btc.open, btc.high, btc.low, btc.close, btc.volume) == (100, 105, 98, 102, 4.75)
    assert str(btc.date) == "2024-01-15"
    eth = got["KRW-ETH"]
    assert (eth.open, eth.close, eth.volume) == (50, 50, 8)
    xrp = got["KRW-XRP"]
    assert (xrp.open, xrp.high, xrp.low, xrp.close, xrp.volume) == (2, 2, 2, None, 1)
    assert got["KRW-SOL"].volume == 3
    arrival = {r["code"]: r for r in C.ohlcv_candles(recs, order="arrival").collect()}
    assert arrival["KRW-BTC"].close == 98


def test_series_and_catalog(log):
    ticks = valid_ticks(log, S.SERIES_FIELDS, dedupe=False)
    assert S.to_metric_series(ticks).count() == 44
    series = S.series_from_ticks(ticks)
    assert series.count() == 36
    assert S.series_catalog(series).count() == 20
    v = series.where((F.col("code") == "KRW-BTC") & (F.col("ts_ms") == BASE_MS + 30000)
                     & (F.col("metric") == "price")).first()
    assert v.value == 104
    live = S.live_candles(series, "KRW-BTC").where(F.col("window_start") == F.timestamp_millis(F.lit(BASE_MS))).first()
    assert (live.open, live.high, live.low, live.close, live.volume) == (100, 104, 98, 102, 2.75)


def test_snapshot_and_boards(log):
    ticks = valid_ticks(log, N.SNAPSHOT_SOURCE, dedupe=False)
    snap = {r.code: r for r in N.latest_snapshot(ticks).collect()}
    assert snap["KRW-BTC"].trade_price == 98 and snap["KRW-ETH"].trade_price == 50
    assert snap["KRW-XRP"].acc_trade_volume_24h == 0.0 and snap["KRW-XRP"].trade_volume == 0.0
    by_event = {r.code: r for r in N.latest_snapshot(ticks, "event").collect()}
    assert by_event["KRW-BTC"].trade_price == 102
    boards = N.rank_boards(N.latest_snapshot(ticks)).collect()
    order = {b: [r.code.split("-")[1] for r in sorted([x for x in boards if x.board == b], key=lambda x: x.rank)]
             for b in N.BOARDS}
    assert order["volume_24h"] == ["ADA", "ETH", "SOL", "BTC", "XRP"]
    assert order["change_rate"] == ["ETH", "SOL", "XRP", "BTC", "ADA"]
    assert order["trade_value_24h"] == ["ETH", "BTC", "SOL", "ADA", "XRP"]


def test_rejects(log):
    r = parse_records(log, ["code", "trade_price", "trade_timestamp"], with_reason=True)
    reasons = {row.offset: row.reason for row in r.collect()}
    assert reasons[9] == "missing_price" and reasons[10] == "missing_time"
    assert sum(1 for v in reasons.values() if v is None) == 11


def test_event_time_and_utc_dates(log):
    recs = C.filter_trading_day(parse_records(log, TRADE_FIELDS), "2024-01-15")
    et = C.with_event_time(recs).where(F.col("offset") == 4).first().event_time
    assert (et.second, et.microsecond) == (59, 0)
    utc = {r.code: str(r.date) for r in C.with_partition_date(C.ohlcv_candles(recs), offset_ms=0).collect()}
    assert utc == {"KRW-BTC": "2024-01-14", "KRW-ETH": "2024-01-14", "KRW-XRP": "2024-01-15", "KRW-SOL": "2024-01-15"}
