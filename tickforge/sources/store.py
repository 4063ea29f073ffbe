"""A key-value store kept as files, for jobs that have no store server and for tests.

A store is anything with `write(rows)`, where a row is (kind, key, field, value, text)
and sets one entry. `FolderStore` adds one Parquet file per write to a folder that the
cluster shares; an entry's value is the one that its latest batch wrote.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = ["kind", "key", "field"]
ROWS = pa.schema([("kind", pa.string()), ("key", pa.string()), ("field", pa.string()), ("value", pa.float64()),
                  ("text", pa.string()), ("batch", pa.int64())])


class FolderStore:
    def __init__(self, folder: str, batch_id: int = 0):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.batch_id = batch_id

    def write(self, rows: list[tuple]) -> None:
        self.files.create_dir(self.folder)
        table = pa.table(list(zip(*[(*row, self.batch_id) for row in rows])), schema=ROWS)
        pq.write_table(table, f"{self.folder}/{uuid.uuid4().hex}.parquet", filesystem=self.files)


def stored_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The whole content of a `FolderStore`, one row per entry."""
    schema = "kind string, key string, field string, value double, text string, batch bigint"
    return (spark.read.schema(schema).parquet(folder).groupBy(*ENTRY)
            .agg(F.max_by(F.struct("value", "text"), "batch").alias("_v")).select(*ENTRY, "_v.value", "_v.text"))
