"""Fitted-model queries: structural guarantees of their output."""

import pandas as pd

from tickforge.operators import analytics as A
from tickforge.operators import models as M
from tickforge.plans import archive


def test_regime_segments_partition_the_return_minutes(spark, sf001):
    candles = archive.candles_frame(spark, sf001)
    seg = M.price_regime_segments(candles).toPandas()
    returns = A.minute_returns(candles).toPandas()
    assert set(seg.regime) <= {"calm", "volatile"}
    assert int(seg.minutes.sum()) == len(returns)
    for code, g in seg.groupby("code"):
        g = g.sort_values("segment_start")
        starts, ends = pd.to_datetime(g.segment_start), pd.to_datetime(g.segment_end)
        assert (starts.iloc[1:].to_numpy() >= ends.iloc[:-1].to_numpy()).all()
        assert (((ends - starts).dt.total_seconds() / 60).astype(int) == g.minutes).all()


def test_clusters_cover_every_symbol_with_candles(spark, sf001):
    candles = archive.candles_frame(spark, sf001)
    got = M.symbol_clusters(candles, k=3).toPandas()
    assert sorted(got.code) == sorted(r.code for r in candles.where("code is not null").select("code").distinct().collect())
    assert got.cluster.between(0, 2).all()


def test_clusters_do_not_read_the_candles_again(spark):
    made = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize([(c, m, 1.0 + (m * k) % 5) for k, c in enumerate("ABCDEF") for m in range(20)], 2)
    candles = rows.map(lambda r: made.add(1) or r).toDF("code string, m long, close double").selectExpr(
        "code", "timestamp_millis(60000 * m) as window_start", "close")
    clusters = M.symbol_clusters(candles, k=2)
    before = made.value
    assert len(clusters.collect()) == 6 and made.value == before > 0


def test_a_single_return_is_a_calm_segment(spark):
    candles = spark.sql("""select 'A' as code, timestamp_millis(60000 * id) as window_start, timestamp_millis(60000 * id + 60000) as window_end,
                           1D + id as open, 1D + id as high, 1D + id as low, 1D + id as close, 1D as volume from range(2)""")
    assert [r.regime for r in M.price_regime_segments(candles).collect()] == ["calm"]
