"""Lead-lag and implied cross rates against pandas, on the larger sample."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tickforge.operators import analytics as A
from tickforge.plans import archive


@pytest.fixture(scope="module")
def candles(spark, data_root):
    return archive.candles_frame(spark, os.path.join(data_root, "sf0.1")).cache()


def _returns(c):
    c = c[c.close.notna() & (c.close > 0)].copy()
    c["m"] = pd.to_datetime(c.window_start).astype("datetime64[ms]").astype("int64")
    prev = c[["code", "m", "close"]].assign(m=c.m + 60000).rename(columns={"close": "prev"})
    r = c.merge(prev, on=["code", "m"])
    r["r"] = np.log(r.close / r.prev)
    return r[["code", "m", "r"]]


def test_implied_cross_rates(candles):
    got = A.implied_cross_rates(candles).toPandas()
    c = candles.where("close is not null").toPandas()
    c["m"] = pd.to_datetime(c.window_start)
    krw = c[c.code.str.startswith("KRW-")].assign(base=lambda d: d.code.str[4:])
    btc = c[c.code.str.startswith("BTC-")].assign(base=lambda d: d.code.str[4:])
    kb = c[c.code == "KRW-BTC"][["m", "close"]].rename(columns={"close": "kb"})
    j = krw.merge(btc, on=["base", "m"], suffixes=("", "_btc")).merge(kb, on="m")
    assert len(got) == len(j)
    if len(j):
        exp = j.close / (j.close_btc * j.kb) - 1
        assert np.allclose(np.sort(got.premium.to_numpy()), np.sort(exp.to_numpy()), rtol=1e-9)


@pytest.mark.parametrize("min_minutes", [30, 5])
def test_lead_lag_pairs(candles, min_minutes):
    got = A.lead_lag_pairs(candles, min_minutes=min_minutes).toPandas().set_index("code")
    r = _returns(candles.toPandas())
    lead = r[r.code == "KRW-BTC"].set_index("m").r
    exp = {}
    for code, g in r[r.code != "KRW-BTC"].groupby("code"):
        s = g.set_index("m").r
        best = None
        for lag in range(-5, 6):
            x = lead.reindex(s.index - lag * 60000).to_numpy()
            ok = ~np.isnan(x)
            xs, ys = x[ok], s.to_numpy()[ok]
            if len(xs) < min_minutes or xs.std() == 0 or ys.std() == 0:
                continue
            c = np.corrcoef(xs, ys)[0, 1]
            key = (abs(c), -abs(lag), -lag)
            if best is None or key > best[0]:
                best = (key, lag, c, len(xs))
        if best:
            exp[code] = best[1:]
    assert set(got.index) == set(exp)
    for code, (lag, c, n) in exp.items():
        row = got.loc[code]
        assert row.best_lag == lag and row.n == n and math.isclose(row.best_corr, c, rel_tol=1e-6, abs_tol=1e-9)


def test_lead_lag_leaves_out_symbols_whose_price_stands_still(spark):
    flat = spark.sql("""select code, timestamp_millis(60000 * id) as window_start, case code when 'KRW-STILL' then 5D else 10D + id * id % 7 end as close
                        from range(60) cross join values ('KRW-BTC'), ('KRW-STILL'), ('KRW-MOVES') as t(code)""")
    got = A.lead_lag_pairs(flat).collect()
    assert [(r.code, r.best_lag, r.n) for r in got] == [("KRW-MOVES", 0, 59)] and math.isclose(got[0].best_corr, 1)


def test_return_correlation_default_minimum(candles):
    got = A.return_correlation(candles).toPandas()
    r = _returns(candles.toPandas())
    wide = r.pivot_table(index="m", columns="code", values="r")
    exp = {}
    codes = sorted(wide.columns)
    counts = wide.notna().astype(int)
    shared = counts.T @ counts
    for i, a in enumerate(codes):
        for b in codes[i + 1:]:
            if shared.loc[a, b] >= 30:
                pair = wide[[a, b]].dropna()
                x, y = pair[a].to_numpy(), pair[b].to_numpy()
                exp[(a, b)] = (len(pair), np.corrcoef(x, y)[0, 1] if x.std() > 0 and y.std() > 0 else None)
    assert {(r.code_a, r.code_b) for r in got.itertuples()} == set(exp)
    for r in got.itertuples():
        n, c = exp[(r.code_a, r.code_b)]
        assert r.n == n
        assert (c is None and (r.corr is None or np.isnan(r.corr))) or math.isclose(r.corr, c, rel_tol=1e-6)
