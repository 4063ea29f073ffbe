import os

import pyarrow.parquet as pq
import pytest

from tests.independent import kst_date
from tests.helpers import BASE_MS, tick_log
from tickforge.plans import distinct


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_every_range_is_close_to_the_exact_count(spark, data_root, sf):
    log = pq.read_table(os.path.join(data_root, sf, "tick_log.parquet"), columns=["topic", "partition", "offset", "timestamp", "value"])
    log = log.to_pandas().drop_duplicates(["topic", "partition", "offset"])
    log["date"] = kst_date(log.timestamp.astype("datetime64[ms, UTC]").astype("int64"))
    found = distinct.distinct_messages_any_range(spark, os.path.join(data_root, sf)).collect()
    days = sorted(set(log.date))
    assert {(r.from_date, r.to_date) for r in found} == {(a, b) for a in days for b in days if a <= b} and len(found) > 50
    for r in found:
        part = log[(log.date >= r.from_date) & (log.date <= r.to_date)]
        exact = part.value[part.value.str.len() > 0].nunique()
        assert r.records == len(part)
        assert abs(r.distinct_estimate - exact) <= 0.05 * exact


def test_only_days_with_new_records_are_summarised(spark, tmp_path):
    path, day = str(tmp_path / "days"), 86_400_000
    files = lambda: {f.parent.name: f.stat().st_mtime_ns for f in (tmp_path / "days").glob("date=*/*.parquet")}
    first = tick_log(spark, ["a", "b", None, ""]).union(tick_log(spark, ["a"], partition=1, start_ms=BASE_MS + day))
    distinct.summarise_days(first, path)
    before = files()
    more = first.union(first).union(tick_log(spark, ["c"], partition=2, start_ms=BASE_MS + day)).union(
        tick_log(spark, ["d"], partition=2, start_offset=5, start_ms=BASE_MS + 2 * day))
    distinct.summarise_days(more, path)
    after = files()
    assert len(after) == 3 and [d for d in before if after[d] == before[d]] == ["date=2024-01-15"]
    found = {(r.from_date.day, r.to_date.day): tuple(r)[2:] for r in distinct.distinct_in_ranges(spark, path).collect()}
    assert found == {(15, 15): (4, 2), (15, 16): (6, 3), (15, 17): (7, 4), (16, 16): (2, 2), (16, 17): (3, 3), (17, 17): (1, 1)}
    distinct.summarise_days(more, path)
    assert files() == after
