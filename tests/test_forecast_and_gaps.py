import datetime as dt
import os

from pyspark.sql import functions as F
from tickforge.functions import timecols as tc
from tickforge.operators.forecast import forecast_ranges
from tickforge.plans import archive

SPLIT = tc.local_midnight_ms("2025-11-14")


def by_hour(frame):
    return {(r.code, r.window_start): (r.actual_range, r.predicted_range) for r in frame.collect()}


def test_forecasts_beat_the_mean_and_do_not_see_the_future(spark, data_root):
    hours = archive.hourly_candles(spark, os.path.join(data_root, "sf0.1")).persist()
    found = by_hour(forecast_ranges(hours, SPLIT))
    usable = hours.where("low > 0 and high < double('inf')").withColumn("range", (F.col("high") - F.col("low")) / F.col("low"))
    past = tc.ts_to_ms(F.col("window_start")) < SPLIT
    mean = usable.where(past).agg(F.avg("range")).first()[0]
    assert len(found) == usable.where(~past).count() > 1000
    error = lambda forecast: sum(abs(a - forecast(p)) for a, p in found.values()) / len(found)
    assert error(lambda p: p) <= error(lambda p: mean)
    assert all(0 <= p < float("inf") for _, p in found.values())
    cut = dt.datetime(2025, 11, 15, 3)
    changed = hours.withColumn("high", F.when(F.col("window_start") >= cut, F.col("high") * 3).otherwise(F.col("high")))
    after = by_hour(forecast_ranges(changed, SPLIT))
    same = [k for k in found if k[1] <= cut]
    assert same and all(abs(after[k][1] - found[k][1]) < 1e-9 for k in same)


def test_forecast_without_past_hours(spark):
    hours = spark.createDataFrame([(None, dt.datetime(2025, 11, 20), 2.0, 1.0), ("A", dt.datetime(2025, 11, 20), 2.0, 0.0)],
                                  "code string, window_start timestamp, high double, low double")
    assert [tuple(r)[2:] for r in forecast_ranges(hours, SPLIT).collect()] == [(1.0, 0.0)]
