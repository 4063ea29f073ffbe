"""Corpus-wide token ids in compact files, written in document order.

A file row is a segment: up to `TEXTS_AT_ONCE` whole documents with their ids packed in blocks of
`BLOCK_IDS`. A block stores its minimum, and each id less that minimum in as many
bits as `PERCENTILE` percent of them need (patched frame of reference). The few
ids that need more are exceptions: their places and full values follow the packed
bits. `start` is the number of ids before the segment in its shard, the part of the
corpus that one task wrote. `block_starts` holds the byte at which each block of the segment begins, so
a reader can go straight to one.

Files are Parquet, so that Spark's own commit protocol covers lost executors and
any shared file system holds them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.pretokens import TEXTS_AT_ONCE, library_encodings

BLOCK_IDS = 4096
PERCENTILE = 98

SEGMENTS = ("shard int, start long, n_ids long, doc_ids array<long>, sizes array<long>, "
            "block_starts array<long>, blocks binary")
_HEAD = np.dtype([("base", "<u4"), ("ids", "<u2"), ("exceptions", "<u2"), ("width", "<u2")])


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to `BLOCK_IDS` unsigned 32-bit ids."""
    base = ids.min()
    rest = ids - base
    rank = (len(rest) - 1) * PERCENTILE // 100
    width = int(np.partition(rest, rank)[rank]).bit_length()
    odd = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    head = np.array([(base, len(ids), len(odd), width)], _HEAD)
    exceptions = odd.astype("<u2").tobytes() + rest[odd].astype("<u4").tobytes()
    return head.tobytes() + _pack(rest, width) + exceptions


def unpack_block(data: memoryview) -> np.ndarray:
    """The ids of the block that starts at the first byte of `data`."""
    base, n, odd, width = np.frombuffer(data, _HEAD, 1)[0].tolist()
    at = _HEAD.itemsize
    end = at + (n * width + 7) // 8
    ids = _unpack(np.frombuffer(data[at:end], np.uint8), n, width)
    places = np.frombuffer(data[end:end + 2 * odd], "<u2")
    ids[places] = np.frombuffer(data[end + 2 * odd:end + 6 * odd], "<u4")
    return ids + np.uint32(base)


def _pack(values: np.ndarray, width: int) -> bytes:
    """The lowest `width` bits of each value, one after the other."""
    kind, size = ("<u2", 16) if width <= 16 else ("<u4", 32)
    values = values.astype(kind)
    if width == size:
        return values.tobytes()
    bits = np.unpackbits(values.view(np.uint8).reshape(len(values), -1), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def _unpack(data: np.ndarray, n: int, width: int) -> np.ndarray:
    kind, size = ("<u2", 16) if width <= 16 else ("<u4", 32)
    if width == size:
        return data.view(kind).astype(np.uint32)
    bits = np.zeros((n, size), np.uint8)
    bits[:, :width] = np.unpackbits(data, count=n * width, bitorder="little").reshape(n, width)
    return np.packbits(bits, axis=1, bitorder="little").view(kind).reshape(n).astype(np.uint32)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Write the token ids of all texts to `path`, in ascending doc_id order, `end_id` after each document.

    Null and empty texts hold the end id only. Null doc_ids come first; rows that share a doc_id
    follow each other in the order of their texts. An empty table gives files without segments.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(lambda batches: _segments(batches, tokenizer_file, end_id), SEGMENTS)
     .write.option("compression", "none").parquet(path))


def _segments(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    known, start = library_encodings(tokenizer_file), 0
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            ids, ends = known.encode(part.column(1))
            sizes = np.diff(ends, prepend=0) + 1
            yield _segment(start, part.column(0), np.insert(ids, ends, end_id), sizes)
            start += int(sizes.sum())


def _segment(start: int, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    blocks = [pack_block(ids[at:at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_arrays(
        [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([start], pa.int64()), pa.array([len(ids)], pa.int64()),
         one(doc_ids), one(pa.array(sizes, pa.int64())), one(pa.array(starts, pa.int64())), pa.array([b"".join(blocks)])],
        ["shard", "start", "n_ids", "doc_ids", "sizes", "block_starts", "blocks"])


def segment_ids(block_starts: np.ndarray, blocks: bytes) -> np.ndarray:
    """All ids of a segment, from its blocks."""
    view = memoryview(blocks)
    return np.concatenate([unpack_block(view[at:]) for at in block_starts])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) for each document in the files at `path`, read from the packed ids.

    `start` is the number of ids before the document in the whole corpus. Shards are in document order, so it
    follows from the shards' totals, one row for each task that wrote.
    """
    files = spark.read.schema(SEGMENTS).parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = shards.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    return files.join(F.broadcast(before), "shard").mapInPandas(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            ids = segment_ids(row.block_starts, row.blocks).astype("<u4")
            ends = np.cumsum(row.sizes)
            starts = ends - row.sizes
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "start": row.before + row.start + starts,
                                "n_tokens": row.sizes, "ids_crc32": crcs})
