import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from tests.helpers import tick_log
from tests.independent import records, valid
from tickforge.operators.downtime import down_periods, downtime_losses
from tickforge.plans import reports

TYPES = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object", int: "integer", float: "decimal"}


def fields_by_definition(log):
    """(field, json_type) -> (records, first_seen, last_seen), from (key, value, timestamp) of each record."""
    found = {}
    for value, at in log:
        try:
            pairs = json.loads(bytes(value or b"").decode(), object_pairs_hook=lambda p: Pairs(p))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(pairs, Pairs):
            for key in {(k, "object" if isinstance(v, Pairs) else TYPES[type(v)]) for k, v in pairs.items}:
                n, first, last = found.get(key, (0, at, at))
                found[key] = n + 1, min(first, at), max(last, at)
    return found


class Pairs:
    def __init__(self, items):
        self.items = items


def profile(frame):
    return {(r.field, r.json_type): (r.records, r.first_seen, r.last_seen) for r in frame.collect()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_field_profile_of_the_topic(spark, data_root, sf):
    t = pq.read_table(os.path.join(data_root, sf, "tick_log.parquet")).to_pandas().drop_duplicates(["topic", "partition", "offset"])
    log = [(r.value, r.timestamp.to_pydatetime().replace(tzinfo=None)) for r in t.itertuples()]
    found = profile(reports.message_field_profile(spark, os.path.join(data_root, sf)))
    assert found == fields_by_definition(log) and len(found) > 25


def at(second):
    return dt.datetime(2025, 1, 1) + dt.timedelta(seconds=second)


def report(run, query, second, **more):
    return json.dumps({"id": query, "runId": run, "timestamp": at(second).isoformat() + ".000Z", **more})


def test_down_periods(spark):
    events = [report("r1", "q1", 10), report("r1", "q1", 50), report("r2", "q1", 40), report("r2", "q1", 60), report("r3", "q2", 60),
              report("r4", "q2", 100), report("r5", "q3", 100), report("r6", "q4", 200), json.dumps({"runId": "r7"}),
              json.dumps({"timestamp": at(150).isoformat()}), "broken", None]
    frame = spark.createDataFrame([(e,) for e in events], "event string")
    found = {tuple(r) for r in down_periods(frame).collect()}
    assert found == {(None, at(10), False), (at(60), at(100), True), (at(100), at(200), False), (at(200), None, None)}
    assert [tuple(r) for r in down_periods(frame.limit(0)).collect()] == [(None, None, None)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_downtime_losses_of_the_topic(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    runs = {}
    for event in pq.read_table(os.path.join(folder, "progress_events.parquet"))["event"].to_pylist():
        e = json.loads(event)
        if e.get("runId") and e.get("timestamp"):
            runs.setdefault(e["runId"], (e["id"], []))[1].append(dt.datetime.fromisoformat(e["timestamp"]).replace(tzinfo=None))
    spans = sorted((min(times), max(times), query) for query, times in runs.values())
    recs = records(os.path.join(folder, "tick_log.parquet"))
    ok = set(valid(recs).index)
    expected = {}
    log = pq.read_table(os.path.join(folder, "tick_log.parquet")).to_pandas().drop_duplicates(["topic", "partition", "offset"])
    when = {(r.partition, r.offset): r.timestamp.to_pydatetime().replace(tzinfo=None) for r in log.itertuples()}
    for r in recs.itertuples():
        t = when[r.partition, r.offset]
        if any(lo <= t <= hi for lo, hi, _ in spans):
            continue
        key = max((hi for lo, hi, _ in spans if hi < t), default=None), min((lo for lo, _, _ in spans if lo > t), default=None)
        counts = expected.setdefault(key, [0, 0, set()])
        counts[0] += 1
        if r.Index in ok:
            counts[1] += 1
            counts[2].add(r.code)
    resumed = lambda up: up and any(lo == up and any(q == q2 and lo2 < lo for lo2, _, q2 in spans) for lo, _, q in spans)
    found = {(r.down_from, r.up_at): tuple(r)[2:] for r in reports.live_downtime_losses(spark, folder).collect()}
    assert found == {k: (n, v, len(codes), resumed(k[1])) for k, (n, v, codes) in expected.items()} and found


def test_downtime_of_an_empty_topic(spark):
    events = spark.createDataFrame([(report("r", "q", 1),)], "event string")
    assert downtime_losses(tick_log(spark, ["{}"]).limit(0), events).count() == 0
