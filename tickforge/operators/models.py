"""Fitted models over minute returns: volatility regimes and symbol clusters.

Both fit with Spark ML estimators (EM for the Gaussian mixture, k-means||), so
training is distributed; features are per (symbol, minute) or per symbol and
never leave the cluster.
"""

from __future__ import annotations

from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions import timecols as tc
from tickforge.operators.analytics import minute_returns

_EPS = 1e-12


def regime_features(candles: DataFrame) -> DataFrame:
    """(code, _m, r, x): x is log |return| standardized within the symbol, so one
    model fits symbols of very different volatility."""
    r = minute_returns(candles).withColumn("_la", F.log(F.abs(F.col("r")) + F.lit(_EPS)))
    per = Window.partitionBy("code")
    r = r.withColumn("_mu", F.avg("_la").over(per)).withColumn("_sd", F.stddev_pop("_la").over(per))
    x = F.when(F.col("_sd") > 0, (F.col("_la") - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0))
    return r.select("code", "_m", "r", x.alias("x"))


def price_regime_segments(candles: DataFrame, seed: int = 7) -> DataFrame:
    """Runs of consecutive return minutes per symbol in the calm or volatile regime.

    A two-component Gaussian mixture on standardized log absolute returns
    labels each minute; the component with the larger mean is 'volatile'."""
    feats = regime_features(candles)
    if feats.limit(2).count() < 2:  # a mixture of two needs two returns
        labelled = feats.select("code", "_m", "r", F.lit("calm").alias("regime"))
    else:
        data = VectorAssembler(inputCols=["x"], outputCol="features").transform(feats)
        model = GaussianMixture(k=2, seed=seed, maxIter=50).fit(data)
        means = [float(g.mean[0]) for g in model.gaussians]
        volatile = int(max(range(len(means)), key=lambda i: means[i]))
        labelled = model.transform(data).select(
            "code", "_m", "r", F.when(F.col("prediction") == volatile, "volatile").otherwise("calm").alias("regime"))
    w = Window.partitionBy("code").orderBy("_m")
    prev = F.lag("regime").over(w)
    gap = F.col("_m") - F.lag("_m").over(w)
    new = F.coalesce((prev != F.col("regime")) | (gap != tc.MINUTE_MS), F.lit(True)).cast("int")
    s = labelled.withColumn("_new", new).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = s.groupBy("code", "_sid", "regime").agg(
        F.min("_m").alias("_lo"), F.max("_m").alias("_hi"), F.count(F.lit(1)).alias("minutes"),
        F.avg(F.abs("r")).alias("mean_abs_return"))
    return g.select("code", "regime", tc.ms_to_ts(F.col("_lo")).alias("segment_start"),
                    tc.ms_to_ts(F.col("_hi") + tc.MINUTE_MS).alias("segment_end"), "minutes", "mean_abs_return")


def symbol_clusters(candles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster symbols by their intraday profile: mean return and mean absolute
    return in each KST hour of day (48 standardized features).

    Every symbol with a candle is clustered; hours without returns count as still.
    The features are stored, as fitting reads them several times."""
    r = minute_returns(candles).withColumn("hour", tc.local_hour(F.col("_m")))
    per = r.groupBy("code", "hour").agg(F.avg("r").alias("m"), F.avg(F.abs("r")).alias("a"))
    hours = list(range(24))
    wide = per.groupBy("code").pivot("hour", hours).agg(F.first("m").alias("m"), F.first("a").alias("a")).fillna(0.0)
    counts = r.groupBy("code").agg(F.count(F.lit(1)).alias("returns"))
    symbols = candles.select("code").where(F.col("code").isNotNull()).distinct()
    wide = symbols.join(wide, "code", "left").join(counts, "code", "left").fillna(0.0)
    wide = wide.withColumn("returns", F.coalesce("returns", F.lit(0)))
    cols = [f"{h}_{s}" for h in hours for s in ("m", "a")]
    for c in cols:
        if c not in wide.columns:
            wide = wide.withColumn(c, F.lit(0.0))
    wide = wide.checkpoint()
    n = wide.count()
    if n < 2:
        return wide.select("code", F.lit(0).alias("cluster"), "returns")
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(wide)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=min(k, n), seed=seed).fit(scaled)
    return model.transform(scaled).select("code", F.col("prediction").cast("int").alias("cluster"), "returns")
