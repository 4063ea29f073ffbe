"""Queries compared with direct pandas computations over the same parsed records."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickforge.functions.schemas import FULL_FIELDS
from tickforge.operators import analytics as A
from tickforge.operators import quality as Q
from tickforge.operators.ticks import parse_records
from tickforge.plans import archive, reports
from tickforge.sources.tables import read_tick_log

KST_MS = 9 * 3600 * 1000


@pytest.fixture(scope="module")
def recs(spark, sf001):
    r = parse_records(read_tick_log(spark, sf001), FULL_FIELDS)
    pdf = r.select("partition", "offset", F.unix_millis("timestamp").alias("log_ms"), "code", "trade_price",
                   "trade_volume", "trade_timestamp").toPandas()
    return pdf.sort_values(["log_ms", "partition", "offset"]).reset_index(drop=True)


@pytest.fixture(scope="module")
def valid(recs):
    v = recs[recs.code.notna() & recs.trade_price.notna() & recs.trade_timestamp.notna()].copy()
    v["trade_timestamp"] = v.trade_timestamp.astype("int64")
    return v.sort_values(["code", "trade_timestamp", "log_ms", "partition", "offset"]).reset_index(drop=True)


def _ms(ts):
    return ts.astype("datetime64[ms]").astype("int64") if hasattr(ts, "astype") else ts


def test_candles(spark, sf001, recs):
    got = archive.candles_frame(spark, sf001).toPandas()
    r = recs[recs.trade_timestamp.notna()].copy()
    r["m"] = (r.trade_timestamp // 60000 * 60000).astype("int64")
    r = r.sort_values(["trade_timestamp", "log_ms", "partition", "offset"])
    g = r.groupby([r.code.fillna("<null>"), "m"], sort=False)
    exp = pd.DataFrame({"open": g.trade_price.apply(lambda s: s.iloc[0]), "close": g.trade_price.apply(lambda s: s.iloc[-1]),
                        "high": g.trade_price.max(), "low": g.trade_price.min(),
                        "volume": g.trade_volume.apply(lambda s: s.sum(skipna=False) if s.notna().all() else
                                                       (s.dropna().sum() if s.notna().any() else np.nan))})
    assert len(got) == len(exp)
    got["m"] = pd.to_datetime(got.window_start).astype("datetime64[ms]").astype("int64")
    got.index = pd.MultiIndex.from_arrays([got.code.fillna("<null>"), got.m])
    for col in ["open", "close", "high", "low"]:
        a, b = got[col].sort_index(), exp[col].sort_index()
        assert np.allclose(a.to_numpy(float), b.to_numpy(float), equal_nan=True), col
    assert np.allclose(got.volume.sort_index().to_numpy(float), exp.volume.sort_index().to_numpy(float),
                       equal_nan=True, rtol=1e-9)


def test_price_jumps(spark, sf001, valid):
    got = reports.price_jumps(spark, sf001).toPandas()
    v = valid[valid.trade_price > 0].copy()
    v["prev"] = v.groupby("code").trade_price.shift()
    v["change"] = v.trade_price / v.prev - 1
    exp = v[v.prev.notna() & (v.change.abs() > 0.05)]
    assert sorted(zip(got.partition, got.offset)) == sorted(zip(exp.partition, exp.offset))


def test_max_drawdown(spark, sf001, valid):
    got = reports.max_drawdown(spark, sf001).toPandas().set_index(["code", "trade_date"]).sort_index()
    v = valid[valid.trade_price > 0].copy()
    v["trade_date"] = pd.to_datetime((v.trade_timestamp + KST_MS) // 86400000, unit="D").dt.date
    rows = {}
    for key, g in v.groupby(["code", "trade_date"], sort=False):
        peak = g.trade_price.cummax()
        dd = 1 - g.trade_price / peak
        i = int(np.argmax(dd.to_numpy()))
        rows[key] = (dd.iloc[i], peak.iloc[i], g.trade_price.iloc[i])
    assert len(rows) == len(got)
    for key, (d, p, t) in rows.items():
        r = got.loc[key]
        assert math.isclose(r.max_drawdown, d, abs_tol=1e-12) and r.peak_price == p and r.trough_price == t, key


def test_offset_gaps(spark, sf001):
    log = read_tick_log(spark, sf001)
    got = Q.offset_gaps(log).toPandas()
    offs = log.select("partition", "offset").distinct().toPandas().sort_values(["partition", "offset"])
    exp = []
    for p, g in offs.groupby("partition"):
        o = g.offset.to_numpy()
        for a, b in zip(o[:-1], o[1:]):
            if b - a > 1:
                exp.append((p, a + 1, b - 1))
    assert sorted(zip(got.partition, got.first_missing, got.last_missing)) == sorted(exp)


def test_broker_lag_percentiles(spark, sf001, recs):
    got = reports.broker_lag_percentiles(spark, sf001).toPandas().set_index("partition")
    r = recs[recs.trade_timestamp.notna()]
    for p, g in r.groupby("partition"):
        lags = np.sort((g.log_ms - g.trade_timestamp).astype("int64").to_numpy())
        n = len(lags)
        row = got.loc[p]
        assert row.records == n and row.min_lag_ms == lags[0] and row.max_lag_ms == lags[-1]
        assert row.p50_lag_ms == lags[math.ceil(0.5 * n) - 1]
        assert row.p99_lag_ms == lags[math.ceil(0.99 * n) - 1]


def test_empty_minute_gaps(spark, sf001, valid):
    got = reports.empty_minute_gaps(spark, sf001).toPandas()
    exp = 0
    for _, g in valid.groupby("code"):
        m = np.unique(g.trade_timestamp // 60000)
        exp += int(np.sum(np.diff(m) > 1))
    assert len(got) == exp


def test_candle_window_queries(spark, sf001):
    c = archive.candles_frame(spark, sf001).where(F.col("close").isNotNull()).toPandas()
    c = c.sort_values(["code", "window_start"])
    ema = A.ema_price(archive.candles_frame(spark, sf001)).toPandas().sort_values(["code", "window_start"])
    sma = A.moving_averages(archive.candles_frame(spark, sf001)).toPandas().sort_values(["code", "window_start"])
    a = 2 / 21
    for code, g in c.groupby("code"):
        e, out = None, []
        for x in g.close:
            e = x if e is None else a * x + (1 - a) * e
            out.append(e)
        assert np.allclose(ema[ema.code == code].ema.to_numpy(), out, rtol=1e-12)
        s5 = g.close.rolling(5).mean().to_numpy()
        assert np.allclose(sma[sma.code == code].sma_5.to_numpy(float), s5, equal_nan=True, rtol=1e-9)


def test_volume_spikes(spark, sf001):
    c = archive.candles_frame(spark, sf001).toPandas()
    c = c[c.volume.notna() & ~np.isnan(c.volume)].copy()
    c["ms"] = pd.to_datetime(c.window_start).astype("datetime64[ms]").astype("int64")
    exp = set()
    for code, g in c.groupby("code"):
        ms, vol = g.ms.to_numpy(), g.volume.to_numpy()
        for i in range(len(g)):
            base = vol[(ms >= ms[i] - 3600000) & (ms < ms[i])].sum() / 60
            if base > 0 and vol[i] > 5 * base:
                exp.add((code, ms[i]))
    got = A.volume_spikes(archive.candles_frame(spark, sf001)).toPandas()
    got_keys = {(r.code, int(pd.Timestamp(r.window_start).value // 10**6)) for r in got.itertuples()}
    assert got_keys == exp


def test_return_correlation_matches_pairwise(spark, sf001, data_root):
    # sf0.01 has few overlapping minutes; the minimum is lowered to exercise the pair sums.
    c = archive.candles_frame(spark, sf001)
    got = A.return_correlation(c, min_minutes=3).toPandas()
    r = A.minute_returns(c).toPandas()
    wide = r.pivot_table(index="_m", columns="code", values="r")
    checked = 0
    for row in got.itertuples():
        pair = wide[[row.code_a, row.code_b]].dropna()
        assert len(pair) == row.n
        x, y = pair.iloc[:, 0].to_numpy(), pair.iloc[:, 1].to_numpy()
        if x.std() > 0 and y.std() > 0 and row.corr is not None and not np.isnan(row.corr):
            assert math.isclose(row.corr, np.corrcoef(x, y)[0, 1], rel_tol=1e-6, abs_tol=1e-9)
            checked += 1
    assert all(a < b for a, b in zip(got.code_a, got.code_b))
