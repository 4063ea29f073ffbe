"""Small builders shared by the tests."""

import datetime as dt
import json
import math
import os
import uuid

from pyspark.sql import SparkSession

from tickforge.functions.schemas import TICK_LOG_SCHEMA

BASE_MS = 1705244400000  # 2024-01-15 00:00 KST


def tick_log(spark: SparkSession, values, partition: int = 0, start_offset: int = 0, start_ms: int = BASE_MS):
    """A landed topic from payloads (bytes, str or dict); arrival order is list order."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v).encode()
        elif isinstance(v, str):
            v = v.encode()
        ts = dt.datetime.fromtimestamp((start_ms + i * 1000) / 1000, dt.timezone.utc)
        rows.append((None, v, "market_ticks", partition, start_offset + i, ts, 0))
    return spark.createDataFrame(rows, TICK_LOG_SCHEMA)


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return a == b or abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    return a == b


class RecordingStore:
    """In-memory stand-in for a key-value store, shared through a folder of chunk files."""

    def __init__(self, folder):
        self.folder = folder

    def write(self, rows):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            json.dump(rows, f)
