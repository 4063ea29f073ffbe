"""Source diff, series catalog and turnover ranking against the independent reading."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tickforge.plans import live, reports
from tests import independent as R

DAY_START, DAY_END = 1762268400000, 1762354800000  # 2025-11-05 KST


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ddir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def recs(ddir):
    return R.records(os.path.join(ddir, "tick_log.parquet"))


def _z(row, f):
    if getattr(row, f + "__null"):
        return 0.0
    x = getattr(row, f)
    return 0.0 if x == 0.0 else x


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and a == b


def _archive(recs):
    r = recs[recs.trade_timestamp.notna()].copy()
    r["trade_timestamp"] = r.trade_timestamp.astype("int64")
    r = r[(r.trade_timestamp >= DAY_START) & (r.trade_timestamp < DAY_END)]
    r["m"] = r.trade_timestamp // 60000 * 60000
    r = r.sort_values(["trade_timestamp", "log_ms", "partition", "offset"])
    out = {}
    for (code, m), g in r.groupby([r.code.fillna("\0null"), "m"], sort=False):
        prices = [None if n else p for p, n in zip(g.trade_price, g.trade_price__null)]
        vols = [v for v, n in zip(g.trade_volume, g.trade_volume__null) if not n]
        nn = [p for p in prices if p is not None]
        out[(None if code == "\0null" else code, m)] = (
            prices[0], max(nn) if nn else None, min(nn) if nn else None, prices[-1], sum(vols) if vols else None)
    return out


def _live(recs):
    v = R.valid(recs)
    last = v.groupby(["code", "trade_timestamp"]).tail(1).sort_values("trade_timestamp")
    last = last.assign(m=last.trade_timestamp // 60000 * 60000)
    last = last[(last.m >= DAY_START) & (last.m < DAY_END)]
    out = {}
    for (code, m), g in last.groupby(["code", "m"]):
        p = list(g.trade_price)
        out[(code, m)] = (p[0], max(p), min(p), p[-1], sum(_z(r, "trade_volume") for r in g.itertuples()))
    return out


def test_candle_source_diff(spark, ddir, recs):
    a, b = _archive(recs), _live(recs)
    exp = set()
    for k in set(a) | set(b):
        if k not in a or k not in b:
            exp.add(k)
        else:
            va, vb = a[k], b[k]
            if not all(_same(x, y) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-12))
                       for x, y in zip(va, vb)):
                exp.add(k)
    got = live.candle_source_diff(spark, ddir).toPandas()
    got_keys = {(c, int(pd.Timestamp(w).value // 10**6)) for c, w in zip(got.code, got.window_start)}
    assert got_keys == exp


def test_series_catalog(spark, ddir, recs):
    v = R.valid(recs)
    got = live.series_catalog(spark, ddir).toPandas().set_index(["code", "metric"])
    per = v.groupby("code").trade_timestamp.agg(["nunique", "min", "max"])
    assert len(got) == 4 * len(per)
    for code, row in per.iterrows():
        for metric in ["price", "change_rate", "trade_volume", "acc_trade_volume_24h"]:
            g = got.loc[(code, metric)]
            assert g.points == row["nunique"] and g.first_ts_ms == row["min"] and g.last_ts_ms == row["max"]
            assert g.series_key == f"ts:{code}:{metric}"


def test_turnover_ranking_order(spark, ddir):
    summary = reports.daily_symbol_summary(spark, ddir).toPandas()
    got = reports.daily_turnover_ranking(spark, ddir).toPandas()
    for d, g in summary.groupby("trade_date"):
        s = g.assign(_nan=g.turnover.isna() & g.turnover.notna(), _null=g.turnover.isna())
        t = np.where(s._null, -np.inf, s.turnover.fillna(0).to_numpy())
        s = s.assign(_t=t)
        nan_rows = s[[isinstance(x, float) and math.isnan(x) for x in g.turnover]]
        exp = list(s.sort_values(["_t", "code"], ascending=[False, True]).code)[:10]
        have = list(got[got.trade_date == d].sort_values("rank").code)
        if len(nan_rows) == 0:
            assert have == exp, d
