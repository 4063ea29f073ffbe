"""Forecast of the price range of each symbol's next hour, by a linear model fitted on past hours."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions import timecols as tc

FEATURES = ["last", "day", "usual"]
MIN_HOURS = 100  # fewer hours to learn from give the median range instead of a model
WIDEST = 1e3  # ranges beyond it teach no more than this


def forecast_ranges(hours: DataFrame, split_ms: int) -> DataFrame:
    """(code, window_start, actual_range, predicted_range) for every hourly candle from `split_ms` on.

    A range is (high - low) / low. The model learns from the hours before `split_ms` only, and an hour's features
    are ranges of the symbol's earlier hours: the last one, the mean of up to 24, and the mean of all. A symbol
    without earlier hours has the median of all learned ranges for each. The Huber loss keeps single wild
    hours from deciding the fit. Hours without positive, finite prices are left out.
    """
    high, low = F.col("high"), F.col("low")
    ranges = hours.where((low > 0) & (high < float("inf"))).select("code", "window_start", ((high - low) / low).alias("actual_range"))
    known = F.least("actual_range", F.lit(WIDEST))
    earlier = Window.partitionBy("code").orderBy("window_start")  # one row an hour
    rows = ranges.select("*", known.alias("label"), F.lag(known).over(earlier).alias("last"),
                         F.avg(known).over(earlier.rowsBetween(-24, -1)).alias("day"),
                         F.avg(known).over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("usual"))
    is_past = tc.ts_to_ms(F.col("window_start")) < split_ms
    rows = rows.withColumn("is_past", is_past).checkpoint()
    past = rows.where("is_past")
    n, middle, spread = past.agg(F.count("label"), F.percentile_approx("label", 0.5), F.stddev("label")).first()
    coming = rows.where(~F.col("is_past"))
    if n < MIN_HOURS or not spread:
        return coming.select("code", "window_start", "actual_range", F.lit(middle or 0.0).alias("predicted_range"))
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LinearRegression(loss="huber", maxIter=50).fit(gather.transform(past.na.fill(middle, FEATURES)))
    return model.transform(gather.transform(coming.na.fill(middle, FEATURES))).select(
        "code", "window_start", "actual_range", F.greatest("prediction", F.lit(0.0)).alias("predicted_range"))
