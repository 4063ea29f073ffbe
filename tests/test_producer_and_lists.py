"""Frames, sessions, market lists and progress reports against plain-Python readings."""

import json
import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tickforge.plans import reports
from tests import independent as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ddir(request, data_root):
    return os.path.join(data_root, request.param)


def frame_kind(payload):
    if len(payload) == 0:
        return "empty", None
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if isinstance(obj, list):
        return "array", None
    if not isinstance(obj, dict):
        return "not_object", None
    if "error" in obj:
        return "error", obj
    if "status" in obj and "type" not in obj:
        return "status", obj
    if obj.get("type") == "ticker":
        return "ticker", obj
    return "other_object", obj


@pytest.fixture(scope="module")
def frames(ddir):
    f = pq.read_table(os.path.join(ddir, "ws_frames.parquet")).to_pandas()
    f = f.drop_duplicates(subset=["session_id", "frame_no"]).reset_index(drop=True)
    kinds = [frame_kind(p) for p in f.payload]
    f["kind"] = [k for k, _ in kinds]
    f["obj"] = [o for _, o in kinds]
    f["code"] = [R.strict_value(o.get("code"), "string") if o else None for o in f.obj]
    f["trade_timestamp"] = [R.strict_value(o.get("trade_timestamp"), "long") if o else None for o in f.obj]
    f["recv_ms"] = [int(pd.Timestamp(t).value // 10**6) for t in f.received_at]
    return f


@pytest.fixture(scope="module")
def sessions(ddir):
    return pq.read_table(os.path.join(ddir, "producer_sessions.parquet")).to_pandas()


def test_frame_quality(spark, ddir, frames):
    got = {(r.session_id, r.kind): r.frames for r in reports.frame_quality_report(spark, ddir).collect()}
    exp = frames.groupby(["session_id", "kind"]).size().to_dict()
    assert got == exp


def test_session_uptime(spark, ddir, frames, sessions):
    got = reports.session_uptime(spark, ddir).toPandas().set_index("session_id")
    assert len(got) == len(sessions)
    for s in sessions.itertuples():
        row = got.loc[s.session_id]
        fs = frames[frames.session_id == s.session_id]
        assert row.frames == len(fs) and row.ticker_frames == int((fs.kind == "ticker").sum())
        assert row.subscribed == len(set(s.codes))


def _subscribed(sessions):
    return {s.session_id: set(s.codes) for s in sessions.itertuples()}


def test_subscription_mismatch_and_ingest(spark, ddir, frames, sessions):
    subs = _subscribed(sessions)
    t = frames[(frames.kind == "ticker") & frames.code.notna()]
    out = t[[not (sid in subs and c in subs[sid]) for sid, c in zip(t.session_id, t.code)]]
    exp = out.groupby(["session_id", "code"]).size().to_dict()
    got = {(r.session_id, r.code): r.frames for r in reports.subscription_mismatch(spark, ddir).collect()}
    assert got == exp
    pub = t[[sid in subs and c in subs[sid] for sid, c in zip(t.session_id, t.code)]]
    got_pub = reports.ticker_ingest(spark, ddir).toPandas()
    assert sorted(zip(got_pub.session_id, got_pub.frame_no)) == sorted(zip(pub.session_id, pub.frame_no))
    by_key = dict(zip(zip(pub.session_id, pub.frame_no), pub.payload))
    assert all(bytes(v) == bytes(by_key[(s, n)]) for s, n, v in zip(got_pub.session_id, got_pub.frame_no,
                                                                    got_pub.value))


def test_ingest_latency(spark, ddir, frames):
    t = frames[(frames.kind == "ticker") & frames.trade_timestamp.notna()]
    got = reports.ingest_latency(spark, ddir).toPandas().set_index("session_id")
    for sid, g in t.groupby("session_id"):
        lat = sorted(int(a) - int(b) for a, b in zip(g.recv_ms, g.trade_timestamp))
        n = len(lat)
        row = got.loc[sid]
        assert row.frames == n and row.max_ms == lat[-1]
        assert row.p50_ms == lat[math.ceil(0.5 * n) - 1] and row.p99_ms == lat[math.ceil(0.99 * n) - 1]


def _responses(ddir):
    m = pq.read_table(os.path.join(ddir, "market_lists.parquet")).to_pandas()
    m = m[m.status == 200].drop_duplicates(subset=["fetched_at", "status", "body"])
    out = []
    for r in m.itertuples():
        try:
            items = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(items, list) and all(isinstance(i, dict) for i in items):
            out.append((r.fetched_at, items))
    # Responses fetched at the same instant count as one.
    merged = {}
    for f, items in out:
        merged.setdefault(f, []).extend(items)
    return sorted(merged.items(), key=lambda x: x[0])


def test_krw_markets_and_changes(spark, ddir):
    resp = _responses(ddir)
    fetched, items = resp[-1]
    exp = {i["market"] for i in items if isinstance(i.get("market"), str) and i["market"].startswith("KRW-")}
    got = reports.krw_markets(spark, ddir).toPandas()
    assert set(got.market) == exp
    changes = set()
    for (pf, pi), (cf, ci) in zip(resp[:-1], resp[1:]):
        a = {i.get("market") for i in pi if isinstance(i.get("market"), str)}
        b = {i.get("market") for i in ci if isinstance(i.get("market"), str)}
        changes |= {(pd.Timestamp(cf).value, m, "listed") for m in b - a}
        changes |= {(pd.Timestamp(cf).value, m, "delisted") for m in a - b}
    got = reports.market_list_changes(spark, ddir).toPandas()
    got_set = {(pd.Timestamp(f).tz_localize("UTC").value if pd.Timestamp(f).tzinfo is None else pd.Timestamp(f).value,
                m, c) for f, m, c in zip(got.fetched_at, got.market, got.change)}
    assert got_set == changes


def test_progress_metrics_and_restarts(spark, ddir):
    p = pq.read_table(os.path.join(ddir, "progress_events.parquet")).to_pandas()
    latest = {}
    for r in p.itertuples():
        e = json.loads(r.event)
        key = (e.get("runId"), e.get("batchId"))
        if key not in latest or r.logged_at > latest[key][0]:
            latest[key] = (r.logged_at, e)
    got = reports.stream_progress_metrics(spark, ddir).toPandas().set_index(["run_id", "batch_id"])
    assert len(got) == len(latest)
    for key, (_, e) in latest.items():
        row = got.loc[key]
        assert row.input_rows_per_s == (e.get("inputRowsPerSecond") or 0.0)
        assert row.processed_rows_per_s == (e.get("processedRowsPerSecond") or 0.0)
        assert row.batch_latency_ms == ((e.get("durationMs") or {}).get("triggerExecution") or 0)
    runs = {}
    for (run, batch), (_, e) in latest.items():
        runs.setdefault(run, []).append(batch)
    restarts = reports.stream_restarts(spark, ddir).toPandas().set_index("run_id")
    for run, batches in runs.items():
        assert restarts.loc[run].first_batch == min(batches) and restarts.loc[run].last_batch == max(batches)
        assert restarts.loc[run].batches == len(set(batches))
