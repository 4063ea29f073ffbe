"""More queries checked against the independent single-machine reading."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tickforge.plans import live, reports
from tests import independent as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ddir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def recs(ddir):
    return R.records(os.path.join(ddir, "tick_log.parquet"))


@pytest.fixture(scope="module")
def valid(recs):
    return R.valid(recs)


def _ms(s):
    return pd.to_datetime(s).astype("datetime64[ms]").astype("int64")


def test_reject_reasons(spark, ddir, recs):
    got = reports.reject_reasons_report(spark, ddir).toPandas()
    bad = recs[recs.reason.notna()].copy()
    bad["log_date"] = R.kst_date(bad.log_ms)
    exp = bad.groupby(["log_date", "reason"]).size()
    got_map = {(r.log_date, r.reason): r.records for r in got.itertuples()}
    assert got_map == {k: v for k, v in exp.items()}


def test_latest_snapshot_and_event_snapshot(spark, ddir, valid):
    got = live.latest_snapshot(spark, ddir).toPandas().set_index("code")
    last = valid.groupby("code").tail(1).set_index("code")
    assert set(got.index) == set(last.index)
    for r in last.itertuples():
        g = got.loc[r.Index]
        assert g.trade_price == r.trade_price and g.timestamp == r.trade_timestamp
        for out, f in [("acc_trade_volume_24h", "acc_trade_volume_24h"), ("change_rate", "signed_change_rate"),
                       ("high_price", "high_price"), ("low_price", "low_price"), ("trade_volume", "trade_volume")]:
            exp = 0.0 if getattr(r, f + "__null") else getattr(r, f)
            assert (math.isnan(g[out]) and math.isnan(exp)) or g[out] == exp, (r.Index, out)
    ev = live.snapshot_by_event_time(spark, ddir).toPandas().set_index("code")
    order = valid.sort_values(["trade_timestamp", "log_ms", "partition", "offset"]).groupby("code").tail(1)
    for r in order.itertuples():
        assert ev.loc[r.code].timestamp == r.trade_timestamp and ev.loc[r.code].trade_price == r.trade_price


def test_daily_summary_and_vwap(spark, ddir, valid):
    v = valid.copy()
    v["trade_date"] = R.kst_date(v.trade_timestamp)
    got = reports.daily_symbol_summary(spark, ddir).toPandas().set_index(["code", "trade_date"])
    assert len(got) == v.groupby(["code", "trade_date"]).ngroups
    for (code, d), g in v.sort_values(["trade_timestamp", "log_ms", "partition", "offset"]).groupby(
            ["code", "trade_date"]):
        row = got.loc[(code, d)]
        assert row.ticks == len(g) and row.open == g.trade_price.iloc[0] and row.close == g.trade_price.iloc[-1]
        tv = g[g.trade_volume.notna()]
        if len(tv) and not tv.trade_volume.isna().any():
            assert math.isclose(row.turnover, float((tv.trade_price * tv.trade_volume).sum()), rel_tol=1e-9)
    vw = reports.vwap_by_minute(spark, ddir).toPandas()
    t = v[v.trade_volume.notna() & (v.trade_volume > 0)].copy()
    t["m"] = t.trade_timestamp // 60000 * 60000
    assert len(vw) == t.groupby(["code", "m"]).ngroups


def test_market_breadth(spark, ddir, valid):
    v = valid.copy()
    v["m"] = v.trade_timestamp // 60000 * 60000
    last = v.sort_values(["trade_timestamp", "log_ms", "partition", "offset"]).groupby(["m", "code"]).tail(1)
    r = last.signed_change_rate.astype(float)
    last = last.assign(k=np.select([r.isna(), r > 0, r < 0], ["unknown", "rising", "falling"], "flat"))
    exp = last.groupby(["m", "k"]).size().unstack(fill_value=0)
    got = reports.market_breadth(spark, ddir).toPandas()
    got["m"] = _ms(got.window_start)
    got = got.set_index("m")
    assert len(got) == len(exp)
    for m, row in exp.iterrows():
        for k in ["rising", "falling", "flat", "unknown"]:
            assert got.loc[m, k] == row.get(k, 0), (m, k)


def test_late_ticks(spark, ddir, recs):
    r = recs[recs.trade_timestamp.notna()].copy()
    r["trade_timestamp"] = r.trade_timestamp.astype("int64")
    r["d"] = R.kst_date(r.trade_timestamp)
    day_end = ((r.trade_timestamp + R.KST_MS) // 86400000 + 1) * 86400000 - R.KST_MS
    r["late"] = r.log_ms - day_end
    got = reports.late_tick_report(spark, ddir).toPandas().set_index("trade_date")
    for d, g in r.groupby("d"):
        row = got.loc[d]
        late = g[g.late >= 0]
        assert row.ticks == len(g) and row.late_ticks == len(late)
        assert row.snapshot_ticks == int((g.stream_type == "SNAPSHOT").sum())
        if len(late):
            assert row.max_late_ms == late.late.max()


def test_duplicates(spark, ddir, recs):
    import hashlib
    r = recs[recs.value.notna() & (recs.value.map(lambda v: v is not None and len(v) > 0))].copy()
    r["h"] = r.value.map(lambda v: hashlib.sha256(bytes(v)).hexdigest())
    exp = r.groupby("h").filter(lambda g: len(g) >= 2).groupby("h")
    got = reports.duplicate_messages_report(spark, ddir).toPandas().set_index("value_sha256")
    assert set(got.index) == set(exp.groups)
    for h, g in exp:
        row = got.loc[h]
        assert row.copies == len(g) and row.first_offset == g.offset.iloc[0]
        assert row.spread_ms == g.log_ms.max() - g.log_ms.min()


def test_minute_grid_and_sessions(spark, ddir, valid):
    v = valid.sort_values(["trade_timestamp", "log_ms", "partition", "offset"])
    code = "KRW-BTC"
    g = v[v.code == code]
    grid = reports.minute_price_grid(spark, ddir)
    got = grid.where(grid.code == code).toPandas()
    got["m"] = _ms(got.window_start)
    got = got.set_index("m").sort_index()
    lo, hi = g.trade_timestamp.min() // 60000 * 60000, g.trade_timestamp.max() // 60000 * 60000
    assert len(got) == (hi - lo) // 60000 + 1
    per_min = g.assign(m=g.trade_timestamp // 60000 * 60000).groupby("m").trade_price.last()
    filled = per_min.reindex(range(lo, hi + 1, 60000)).ffill()
    assert np.allclose(got.price.to_numpy(), filled.to_numpy())
    assert (got.filled.to_numpy() == ~pd.Index(range(lo, hi + 1, 60000)).isin(per_min.index)).all()
