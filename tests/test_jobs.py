"""Job-level behaviour: archive reruns, store export and plan shape."""

import os
import tempfile

import pytest

from tickforge.operators.ticks import valid_ticks
from tickforge.operators import snapshot as N
from tickforge.plans import archive, live, reports
from tickforge.sources.tables import read_tick_log
from tests.helpers import BASE_MS, RecordingStore, tick_log


def _ticks(spark, codes, start_ms=BASE_MS):
    return tick_log(spark, [{"code": c, "trade_price": 1.0, "trade_volume": 1.0, "trade_timestamp": start_ms}
                            for c in codes])


def test_sample_shows_distinct_records(spark):
    log = _ticks(spark, list("ABCDEFG"))
    sample = archive.sample_ticks(log.unionByName(log).unionByName(log)).collect()
    assert [r.code for r in sample] == list("ABCDE") and sample[0].trade_time == "2024-01-14 15:00:00.000"


@pytest.mark.parametrize("query", [live.symbol_card, live.leaderboard_history, live.candle_source_diff,
                                   reports.max_drawdown, reports.minute_price_grid, reports.replay_offset_range])
def test_payloads_are_parsed_once(spark, sf001, query):
    assert query(spark, sf001)._jdf.queryExecution().executedPlan().toString().count("from_json") == 1


def _store_state(folder):
    import json
    state = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            for kind, key, field, value, text in json.load(f):
                state[(kind, key, field)] = (value, text)
    return state


def test_store_export_is_idempotent(spark, sf001):
    records = live.serving_records_export(spark, sf001)
    folder = tempfile.mkdtemp(prefix="tickforge-store-")
    live.export_serving_records(records, lambda: RecordingStore(folder), chunk=100)
    once = _store_state(folder)
    live.export_serving_records(records, lambda: RecordingStore(folder), chunk=100)
    assert _store_state(folder) == once
    assert len(once) == records.count()
    snap = N.latest_snapshot(valid_ticks(read_tick_log(spark, sf001), N.SNAPSHOT_SOURCE, dedupe=False))
    assert sum(1 for k in once if k[0] == "hash") == 8 * snap.count()


def test_main_plans_stay_in_the_jvm(spark, sf001):
    for df in [archive.candles_frame(spark, sf001), live.latest_snapshot(spark, sf001),
               live.series_frame(spark, sf001)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert plan.count("from_json") == 1
