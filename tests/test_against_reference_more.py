"""Further queries against the independent reading, including the error bounds
of the approximate ones."""

import bisect
import math
import os

import numpy as np
import pandas as pd
import pytest

from tickforge.plans import live, reports
from tickforge.streaming import queries as streams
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


def _norm(row, f):
    """Live-store default of field f: null -> 0.0, -0.0 -> 0.0, NaN kept."""
    if getattr(row, f + "__null"):
        return 0.0
    x = getattr(row, f)
    return 0.0 if x == 0.0 else x


def test_series_backfill(spark, ddir, valid):
    got = live.series_frame(spark, ddir).toPandas()
    last = valid.groupby(["code", "trade_timestamp"]).tail(1)  # records are in arrival order
    assert len(got) == 4 * len(last)
    g = got.set_index(["code", "metric", "ts_ms"]).value
    for r in last.head(500).itertuples():
        for metric, v in [("price", r.trade_price), ("change_rate", _norm(r, "signed_change_rate")),
                          ("trade_volume", _norm(r, "trade_volume")),
                          ("acc_trade_volume_24h", _norm(r, "acc_trade_volume_24h"))]:
            x = g.loc[(r.code, metric, r.trade_timestamp)]
            assert (math.isnan(x) and math.isnan(v)) or x == v


def test_leaderboard_history(spark, ddir, recs, valid):
    got = live.leaderboard_history(spark, ddir).toPandas()
    lo, hi = recs.log_ms.min(), recs.log_ms.max()
    first = lo - lo % 3600000 + 3600000
    last = hi if hi % 3600000 == 0 else hi - hi % 3600000 + 3600000
    hours = list(range(first, last + 1, 3600000))
    assert got.hour_end.nunique() <= len(hours)
    for h in hours[:: max(1, len(hours) // 12)]:
        snap = valid[valid.log_ms < h].groupby("code").tail(1)
        score = pd.Series([_norm(r, "acc_trade_volume_24h") for r in snap.itertuples()], dtype=float)
        s = pd.DataFrame({"code": snap.code.to_numpy(), "score": score.to_numpy()})
        s["nan"] = s.score.isna()
        s = s.sort_values(["nan", "score", "code"], ascending=[False, False, True]).head(10)
        g = got[pd.to_datetime(got.hour_end).astype("datetime64[ms]").astype("int64") == h].sort_values("rank")
        assert list(g.code) == list(s.code), h


def test_activity_sessions(spark, ddir, valid):
    got = streams.stream_activity_sessions(spark, ddir).toPandas()
    exp = set()
    for code, g in valid.groupby("code"):
        ts = np.sort(g.trade_timestamp.to_numpy())
        start, n = ts[0], 1
        for a, b in zip(ts[:-1], ts[1:]):
            if b - a >= 300000:
                exp.add((code, int(start), int(a) + 300000, n))
                start, n = b, 0
            n += 1
        exp.add((code, int(start), int(ts[-1]) + 300000, n))
    ms = lambda t: int(pd.Timestamp(t).value // 10**6)
    assert {(r.code, ms(r.session_start), ms(r.session_end), r.ticks) for r in got.itertuples()} == exp


def test_replay_and_unlisted(spark, ddir, recs, valid):
    stop = 1762700400000  # 2025-11-10 00:00 KST
    got = reports.replay_offset_range(spark, ddir).toPandas().set_index("partition")
    for p, g in recs.groupby("partition"):
        before = g[g.log_ms < stop]
        committed = before.offset.max() if len(before) else None
        rep = g if committed is None else g[g.offset > committed]
        if len(rep) == 0:
            assert p not in got.index
            continue
        row = got.loc[p]
        assert row.records == rep.offset.nunique() and row.first_offset == rep.offset.min()
        assert row.valid_ticks == int(rep.reason.isna().sum())
    got_u = reports.unlisted_symbol_ticks(spark, ddir).toPandas()
    listed = set(reports.krw_markets(spark, ddir).toPandas().market)  # a subset of all listed markets
    assert not set(got_u.code) & listed
    counts = valid.groupby("code").size()
    for r in got_u.itertuples():
        assert r.ticks == counts[r.code]


def test_stale_symbols(spark, ddir, valid):
    last = valid.groupby("code").trade_timestamp.max()
    market = last.max()
    exp = {c: (market - t) / 60000 for c, t in last.items() if market - t > 3600000}
    got = {r.code: r.minutes_behind for r in reports.stale_symbols(spark, ddir).collect()}
    assert got.keys() == exp.keys()
    assert all(math.isclose(got[c], exp[c]) for c in exp)


def _rank_ok(values, got, p, n):
    """got is a value whose ascending rank is within 1% of n (at least 1) of ceil(p n)."""
    target = math.ceil(p * n)
    tol = max(1, int(0.01 * n))
    lo_rank = bisect.bisect_left(values, got) + 1
    hi_rank = bisect.bisect_right(values, got)
    return lo_rank <= hi_rank and lo_rank - tol <= target <= hi_rank + tol


def test_approximate_bounds(spark, ddir, recs, valid):
    v = valid[valid.trade_volume.notna()]
    v = v[~v.trade_volume.astype(float).isna()]
    q = reports.approx_trade_size_quantiles(spark, ddir).toPandas().set_index("code")
    for code, g in v.groupby("code"):
        vals = sorted(g.trade_volume.astype(float))
        row = q.loc[code]
        assert row.n == len(vals)
        for col, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert _rank_ok(vals, row[col], p, len(vals)), (code, col)
    r = recs[recs.trade_timestamp.notna()]
    lq = reports.approx_broker_lag_quantiles(spark, ddir).toPandas().set_index("partition")
    for part, g in r.groupby("partition"):
        lags = sorted((g.log_ms - g.trade_timestamp.astype("int64")).tolist())
        assert _rank_ok(lags, lq.loc[part].p50_lag_ms, 0.5, len(lags))
        assert _rank_ok(lags, lq.loc[part].p99_lag_ms, 0.99, len(lags))
    d = reports.approx_distinct_messages(spark, ddir).toPandas().set_index("log_date")
    rr = recs.assign(log_date=R.kst_date(recs.log_ms))
    for day, g in rr.groupby("log_date"):
        vals = {bytes(x) for x in g.value if x is not None and len(x) > 0}
        assert d.loc[day].records == len(g)
        assert abs(d.loc[day].distinct_estimate - len(vals)) <= 0.05 * len(vals)
    hh = {r.code: r.est_ticks for r in reports.heavy_hitter_symbols(spark, ddir).collect()}
    counts = valid.groupby("code").size()
    n = len(valid)
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(hh)
    assert all(counts[c] >= 0.009 * n and abs(hh[c] - counts[c]) <= 0.001 * n for c in hh)
