"""Properties of candles and snapshots over generated ticks.

The ticks are made up for the test; volumes are multiples of 0.25 so sums are exact.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickforge.functions.schemas import TRADE_FIELDS
from tickforge.operators import candles as C
from tickforge.operators import snapshot as N
from tickforge.operators.ticks import parse_records, valid_ticks
from tests.helpers import BASE_MS, tick_log

tick = st.fixed_dictionaries({
    "type": st.just("ticker"),
    "code": st.sampled_from(["KRW-BTC", "KRW-ETH", "BTC-XRP", " krw-sol"]),
    "trade_timestamp": st.integers(BASE_MS - 120_000, BASE_MS + 600_000),
    "trade_price": st.integers(1, 1000).map(float),
    "trade_volume": st.integers(0, 40).map(lambda v: v / 4),
    "acc_trade_volume_24h": st.integers(0, 100).map(float),
})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(tick, min_size=1, max_size=60))
def test_candle_properties(spark, ticks):
    log = tick_log(spark, ticks)
    recs = parse_records(log, TRADE_FIELDS)
    candles = C.ohlcv_candles(recs).collect()
    for c in candles:
        assert c.low <= c.open <= c.high and c.low <= c.close <= c.high
    assert sum(c.volume for c in candles) == sum(t["trade_volume"] for t in ticks)
    shuffled = C.ohlcv_candles(parse_records(log.repartition(7), TRADE_FIELDS)).collect()
    assert sorted(map(tuple, shuffled)) == sorted(map(tuple, candles))
    wide = C.ohlcv_candles(recs, "1 hour").agg(F.sum("volume")).first()[0]
    assert wide == sum(t["trade_volume"] for t in ticks)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(tick, min_size=1, max_size=40))
def test_snapshot_is_last_arrival(spark, ticks):
    log = tick_log(spark, ticks)
    snap = {r.code: r for r in N.latest_snapshot(valid_ticks(log, N.SNAPSHOT_SOURCE, dedupe=False)).collect()}
    last = {}
    for t in ticks:
        last[t["code"]] = t
    assert set(snap) == set(last)
    for code, t in last.items():
        assert snap[code].trade_price == t["trade_price"] and snap[code].timestamp == t["trade_timestamp"]
    shuffled = N.latest_snapshot(valid_ticks(log.repartition(5), N.SNAPSHOT_SOURCE, dedupe=False)).collect()
    assert sorted(map(tuple, shuffled)) == sorted(map(tuple, snap.values()))
