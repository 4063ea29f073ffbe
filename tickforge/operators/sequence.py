"""Ordered per-key computations that stay parallel when one key is hot.

A window partitioned by symbol alone sends every tick of a symbol to one task;
a symbol holding a third of all rows would then serialize a third of the job.
These helpers partition by (key, segment), where the segment is a coarse time or
offset bucket, and stitch segment boundaries with a small per-segment summary
that is bounded by keys x segments rather than by rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def segmented_lag(df: DataFrame, keys: list[str], order: list[str], segment: Column, cols: list[str]) -> DataFrame:
    """Add `prev_<c>`: the value of c on the previous row of the same key in `order`.

    The previous row of a segment's first row is the last row of the key's
    previous non-empty segment.
    """
    d = df.withColumn("_seg", segment)
    w = Window.partitionBy(*keys, "_seg").orderBy(*order)
    wd = Window.partitionBy(*keys, "_seg").orderBy(*[F.col(o).desc() for o in order])
    d = d.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
                 F.row_number().over(w).alias("_rn"), F.row_number().over(wd).alias("_rn_desc"))
    lasts = d.where(F.col("_rn_desc") == 1).select(*keys, "_seg", F.struct(*cols).alias("_last"))
    carry = lasts.select(*keys, "_seg", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_seg")).alias("_carry"))
    d = d.join(carry, [*keys, "_seg"], "left")
    for c in cols:
        d = d.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_carry").getField(c)).otherwise(F.col(f"prev_{c}")))
    return d.drop("_seg", "_rn", "_rn_desc", "_carry")


def segmented_running_max(df: DataFrame, keys: list[str], order: list[str], segment: Column, col: str,
                          out: str = "running_max") -> DataFrame:
    """Add the running maximum of `col` per key (inclusive of the current row)."""
    d = df.withColumn("_seg", segment)
    w = Window.partitionBy(*keys, "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.max(col).over(w))
    seg_max = d.groupBy(*keys, "_seg").agg(F.max(col).alias("_smax"))
    ws = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = seg_max.select(*keys, "_seg", F.max("_smax").over(ws).alias("_carry"))
    d = d.join(carry, [*keys, "_seg"], "left")
    return d.withColumn(out, F.greatest(F.col("_local"), F.col("_carry"))).drop("_seg", "_local", "_carry")


def segmented_last(df: DataFrame, keys: list[str], order: list[str], segment: Column, value: Column, out: str) -> DataFrame:
    """Add `out`: the last value that is not null, per key, up to and including the current row."""
    w = Window.partitionBy(*keys, "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumn("_seg", segment).withColumn("_local", F.last(value, ignorenulls=True).over(w))
    ends = d.groupBy(*keys, "_seg").agg(F.max_by("_local", F.struct(*order)).alias("_end"))
    before = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*keys, "_seg", F.last("_end", ignorenulls=True).over(before).alias("_carry"))
    return d.join(carry, [*keys, "_seg"], "left").withColumn(out, F.coalesce("_local", "_carry")).drop("_seg", "_local", "_carry")
