"""Results do not depend on the session time zone."""

import pytest

from tickforge.plans import archive, live, reports


@pytest.mark.parametrize("query", [archive.candles_frame, reports.late_tick_report, reports.progress_rollup,
                                   reports.stream_restarts, reports.daily_symbol_summary,
                                   reports.intraday_volume_profile, live.snapshot_as_of])
def test_same_rows_in_any_session_zone(spark, sf001, query):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, query(spark, sf001).collect()), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        kst = sorted(map(tuple, query(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == kst
