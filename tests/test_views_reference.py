"""Dashboard and derived views against the independent reading."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tickforge.plans import archive, live, reports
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


def _z(row, f):
    if getattr(row, f + "__null"):
        return 0.0
    x = getattr(row, f)
    return 0.0 if x == 0.0 else x


def _snapshot(valid, cut=None):
    v = valid if cut is None else valid[valid.log_ms < cut]
    last = v.groupby("code").tail(1)
    return pd.DataFrame({"code": last.code.to_numpy(), "trade_price": last.trade_price.astype(float).to_numpy(),
                         "acc": [_z(r, "acc_trade_volume_24h") for r in last.itertuples()],
                         "rate": [_z(r, "signed_change_rate") for r in last.itertuples()]})


def _order(df, score):
    d = df.assign(_nan=df[score].isna())
    return d.sort_values(["_nan", score, "code"], ascending=[False, False, True]).reset_index(drop=True)


def _ms(s):
    return pd.to_datetime(s).astype("datetime64[ms]").astype("int64")


def test_boards_movers_card(spark, ddir, valid):
    s = _snapshot(valid)
    s["value"] = s.acc * s.trade_price
    boards = live.leaderboards(spark, ddir).toPandas()
    for board, col in [("volume_24h", "acc"), ("change_rate", "rate"), ("trade_value_24h", "value")]:
        exp = list(_order(s, col).code)
        got = list(boards[boards.board == board].sort_values("rank").code)
        assert got == exp, board
        assert sorted(boards[boards.board == board]["rank"]) == list(range(1, len(exp) + 1))
    movers = live.top_movers(spark, ddir).toPandas()
    assert len(movers) == 3 * min(3, len(s))
    card = live.symbol_card(spark, ddir).toPandas()
    if "KRW-BTC" in set(s.code):
        row = card.iloc[0]
        assert row.volume_rank == list(_order(s, "acc").code).index("KRW-BTC") + 1
        assert row.trade_value_rank == list(_order(s, "value").code).index("KRW-BTC") + 1


def test_volumes_and_turnover(spark, ddir, valid):
    s = _snapshot(valid)
    k = s[s.code.str.startswith("KRW-")].copy()
    vols = live.compare_volumes(spark, ddir).toPandas().sort_values("position")
    assert list(vols.code) == list(_order(k, "acc").code)
    k["tv"] = k.acc * k.trade_price
    share = live.turnover_share(spark, ddir).toPandas().set_index("code")
    total = k.tv.sum()
    for r in k.itertuples():
        assert math.isclose(share.loc[r.code].share, r.tv / total, rel_tol=1e-9)


def test_snapshot_as_of(spark, ddir, valid):
    cut = 1762700400000
    s = _snapshot(valid, cut).set_index("code")
    got = live.snapshot_as_of(spark, ddir).toPandas().set_index("code")
    assert set(got.index) == set(s.index)
    assert all(got.loc[c].trade_price == s.loc[c].trade_price for c in s.index)


def test_change_rate_columns_and_series_range(spark, ddir, valid):
    got = live.compare_change_rates(spark, ddir).toPandas()
    per = {}
    for code, col in [("KRW-BTC", "krw_btc"), ("KRW-USDT", "krw_usdt")]:
        v = valid[valid.code == code]
        last_ms = v.groupby("trade_timestamp").tail(1)
        b = last_ms.assign(m=last_ms.trade_timestamp // 60000 * 60000).sort_values("trade_timestamp")
        per[col] = {m: _z(r, "signed_change_rate") for m, r in zip(b.m, b.itertuples())}
    buckets = set(per["krw_btc"]) | set(per["krw_usdt"])
    assert set(_ms(got.bucket_start)) == buckets
    for r in got.itertuples():
        m = int(pd.Timestamp(r.bucket_start).value // 10**6)
        for col in ("krw_btc", "krw_usdt"):
            exp = per[col].get(m)
            val = getattr(r, col)
            assert (exp is None and (val is None or (isinstance(val, float) and math.isnan(val)))) or val == exp \
                or (math.isnan(val) and math.isnan(exp))
    rng = live.series_range(spark, ddir).toPandas()
    lo, hi = 1762268400000, 1762354800000
    v = valid[valid.code.isin(["KRW-BTC", "KRW-USDT"]) & (valid.trade_timestamp >= lo) & (valid.trade_timestamp < hi)]
    assert len(rng) == 2 * v.groupby(["code", "trade_timestamp"]).ngroups
    assert list(rng.itertuples(index=False)) == sorted(rng.itertuples(index=False), key=lambda r: (r[0], r[1], r[2]))


def test_live_candles_and_source_diff(spark, ddir, valid, recs):
    v = valid[valid.code == "KRW-BTC"].groupby("trade_timestamp").tail(1).sort_values("trade_timestamp")
    v = v.assign(m=v.trade_timestamp // 60000 * 60000)
    got = live.live_candles(spark, ddir).toPandas()
    got["m"] = _ms(got.window_start)
    got = got.set_index("m")
    assert len(got) == v.m.nunique()
    for m, g in v.groupby("m"):
        row = got.loc[m]
        assert row.open == g.trade_price.iloc[0] and row.close == g.trade_price.iloc[-1]
        vol = sum(_z(r, "trade_volume") for r in g.itertuples())
        assert (math.isnan(vol) and math.isnan(row.volume)) or math.isclose(row.volume, vol, rel_tol=1e-9)
    diff = live.candle_source_diff(spark, ddir).toPandas()
    assert diff.columns.tolist()[:2] == ["code", "window_start"]
    day = diff[_ms(diff.window_start).between(1762268400000, 1762354800000 - 1)]
    assert len(day) == len(diff)


def test_profiles_and_rankings(spark, ddir, valid):
    v = valid.copy()
    vol = v[~v.trade_volume__null & ~v.trade_volume.astype(float).isna()].copy()
    vol["h"] = ((vol.trade_timestamp + R.KST_MS) % 86400000) // 3600000
    prof = reports.intraday_volume_profile(spark, ddir).toPandas().set_index(["code", "hour_of_day"])
    exp = vol.groupby(["code", "h"]).trade_volume.sum()
    assert len(prof) == len(exp)
    tot = vol.groupby("code").trade_volume.sum()
    for (c, h), x in exp.items():
        assert math.isclose(prof.loc[(c, h)].volume, x, rel_tol=1e-9, abs_tol=1e-12)
        if tot[c] != 0:
            assert math.isclose(prof.loc[(c, h)].share, x / tot[c], rel_tol=1e-9, abs_tol=1e-12)
    rate = reports.tick_rate_per_minute(spark, ddir).toPandas()
    m = v.assign(m=v.trade_timestamp // 60000 * 60000).groupby(["code", "m"])
    assert len(rate) == m.ngroups and int(rate.ticks.sum()) == len(v)
    assert int(rate.distinct_trade_ms.sum()) == int(m.trade_timestamp.nunique().sum())
    rank = reports.daily_turnover_ranking(spark, ddir).toPandas()
    assert rank.groupby("trade_date")["rank"].max().max() <= 10
    hl = v[~v.high_price__null & ~v.low_price__null]
    p, lo, hi = hl.trade_price.astype(float), hl.low_price.astype(float), hl.high_price.astype(float)
    n_bad = int(((p > hi) | (p < lo) | (lo > hi)).sum())
    assert reports.price_band_violations(spark, ddir).count() == n_bad


def test_volatility_and_hourly(spark, ddir, recs):
    c = archive.candles_frame(spark, ddir).toPandas()
    c = c[c.close.notna() & (c.close > 0)].copy()
    c["ms"] = _ms(c.window_start)
    c["d"] = R.kst_date(c.ms)
    got = reports.realized_volatility(spark, ddir).toPandas().set_index(["code", "date"])
    n = 0
    for (code, d), g in c.sort_values("ms").groupby(["code", "d"]):
        if len(g) < 2:
            continue
        r = np.log(g.close.to_numpy()[1:] / g.close.to_numpy()[:-1])
        row = got.loc[(code, d)]
        assert row.returns == len(r) and math.isclose(row.realized_vol, math.sqrt((r * r).sum()), rel_tol=1e-9,
                                                      abs_tol=1e-15)
        n += 1
    assert len(got) == n
    hourly = archive.hourly_candles(spark, ddir)
    r = recs[recs.trade_timestamp.notna()]
    assert hourly.count() == r.assign(h=r.trade_timestamp.astype("int64") // 3600000).groupby(
        [r.code.fillna("<null>"), "h"]).ngroups
