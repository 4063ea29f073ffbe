"""The stored series table, and its upkeep: old days become 1-minute candles.

    points/side=a, points/side=b    the points; the side that was written whole last counts
    points/side=a/part=added        points that were added to that side since
    candles/until=<ms>              candles of the points before that time, from one run

Spark marks a finished write with a `_SUCCESS` file, and readers use finished folders only.
So the candles of a run take the place of its points in one step: before it readers see
all points, after it none of the replaced ones. The rest only tidies up. It writes the
points that are left, in few files, to the other side, while readers still use the first.
A run that breaks off at any time loses nothing, and the next one does what is left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions import timecols as tc
from tickforge.operators.series import live_candles
from tickforge.sources.sinks import path_exists

SERIES = "code string, metric string, ts_ms long, value double"
POINT = ["code", "metric", "ts_ms", "value"]
CANDLE_METRICS = ["open", "high", "low", "close", "volume"]


def _finished(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Folders of finished writes, with the time each was finished."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    marks = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found) or []
    return {mark.getPath().getParent().toString(): mark.getModificationTime() for mark in marks}


def _side(spark: SparkSession, root: str) -> str:
    sides = _finished(spark, f"{root}/points/side=*")
    return max(sides, key=sides.get)[-1] if sides else "a"


def _points(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{root}/points/side={_side(spark, root)}"
    files = spark.read.schema(SERIES).option("recursiveFileLookup", True)
    stored = files.parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], SERIES)
    return stored.select(*POINT)


def _candles(spark: SparkSession, root: str) -> dict[int, str]:
    """Folders of candles by the time that they reach to."""
    return {int(folder.rsplit("=", 1)[1]): folder for folder in _finished(spark, f"{root}/candles/until=*")}


def add_points(points: DataFrame, root: str) -> None:
    """Add rows of (code, metric, ts_ms, value), as each batch of a stream does. Not while `compact_series` runs."""
    points.select(*POINT).write.mode("append").parquet(f"{root}/points/side={_side(points.sparkSession, root)}/part=added")


def read_series(spark: SparkSession, root: str) -> DataFrame:
    """All points, and five rows for each candle that took the place of older ones: open, high, low, close and volume."""
    candles = _candles(spark, root)
    points = _points(spark, root)
    if not candles:
        return points
    return points.where(F.col("ts_ms") >= max(candles)).union(spark.read.schema(SERIES).parquet(*candles.values()))


def compact_series(spark: SparkSession, root: str, today: dt.date | str | None = None, keep_days: int = 7) -> None:
    """Keep the points of the last `keep_days` KST days before `today` (default: the current one), and of today.

    Points that are added later for a time before that have no effect and go with the next run.
    """
    day = dt.datetime.now(tc.KST).date() if today is None else tc.as_date(today)
    cutoff = tc.local_midnight_ms(day - dt.timedelta(days=keep_days))
    done = max(_candles(spark, root), default=None)
    at, points = F.col("ts_ms"), _points(spark, root)
    old = points.where(at < cutoff) if done is None else points.where((at >= done) & (at < cutoff))
    if (done is None or done < cutoff) and not old.isEmpty():
        rows = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in CANDLE_METRICS]))
        made = live_candles(old).select("code", tc.ts_to_ms(F.col("window_start")).alias("ts_ms"), rows)
        made.select(*POINT).write.mode("overwrite").parquet(f"{root}/candles/until={cutoff}")
        done = cutoff
    side = _side(spark, root)
    replaced = done is not None and not points.where(at < done).isEmpty()
    if replaced or path_exists(spark, f"{root}/points/side={side}/part=added"):
        kept = points if done is None else points.where(at >= done)
        (kept.repartitionByRange("metric", "code", "ts_ms").sortWithinPartitions("metric", "code", "ts_ms")
         .write.mode("overwrite").parquet(f"{root}/points/side={'b' if side == 'a' else 'a'}"))
