"""Exact percentiles across many small value blocks, against numpy."""

import math
import random

from tickforge.operators.quality import exact_percentiles


def test_percentiles_across_blocks(spark):
    rng = random.Random(3)
    rows = [(g, rng.randint(-500, 500)) for g in range(4) for _ in range(rng.randint(1, 300))]
    rows += [(9, 7)]  # a single-value group
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: r for r in exact_percentiles(df, "g", "v", {"p50": 50, "p99": 99, "p1": 1}, block=8).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        r = got[g]
        assert r._total == n and r._min == vals[0] and r._max == vals[-1]
        for name, p in [("p50", 50), ("p99", 99), ("p1", 1)]:
            assert r[name] == vals[math.ceil(p / 100 * n) - 1], (g, name)
