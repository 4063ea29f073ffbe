"""Token counts of documents without encoding each document.

Most words of a corpus repeat, so each distinct pre-token is encoded once and
only its number of tokens is kept:

1. Blocks of documents list their distinct pre-tokens with the documents and
   frequencies each occurs at, dealt to buckets by the pre-token's hash.
2. A bucket holds all occurrences of its pre-tokens. It counts the tokens of each
   distinct one once, joins the counts to the frequencies and sums by document.
3. The sums of all buckets are added for each block.

A frequent pre-token adds one entry for each document, so no bucket is hot, and no
token ids are kept. Blocks are numbered by task and order, so `docs` must come from
files or a checkpoint, whose order does not change when a task is run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.pretokens import load_tokenizer, stretches

BLOCK_DOCS = 2048
KNOWN_PRETOKENS = 1_000_000

FREQUENCIES = "block string, bucket int, size int, pretokens string, spread binary, owners binary, times binary, docs binary"
PARTIALS = "block string, sums binary, docs binary"


def token_counts(docs: DataFrame, tokenizer_file: str, buckets: int | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of `docs`; other columns are ignored.

    `tokenizer_file` is a JSON tokenizer that drops white space. Special tokens that
    occur as text count as the tokenizer counts them. Null and empty texts have no
    bytes and no tokens; repeated rows are counted each; an empty table gives none.
    `buckets` defaults to the session's shuffle partitions.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequencies = listed.mapInArrow(lambda batches: _frequencies(batches, buckets), FREQUENCIES)
    partials = frequencies.repartition(buckets, "bucket").mapInPandas(
        lambda batches: _weigh(batches, tokenizer_file), PARTIALS)
    return partials.groupBy("block").applyInPandas(_add_up, "doc_id long, n_bytes long, n_tokens long")


def _frequencies(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    task, block = TaskContext.get().partitionId(), 0
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_DOCS):
            part = batch.slice(at, BLOCK_DOCS)
            rows = _block_rows(part.column(0), part.column(1), buckets)
            yield pa.RecordBatch.from_pylist([{"block": f"{task}-{block}", **r} for r in rows], _SCHEMA)
            block += 1


_SCHEMA = pa.schema([("block", pa.string()), ("bucket", pa.int32()), ("size", pa.int32()), ("pretokens", pa.string()),
                     ("spread", pa.binary()), ("owners", pa.binary()), ("times", pa.binary()), ("docs", pa.binary())])


def _block_rows(ids: pa.Array, texts: pa.Array, buckets: int) -> Iterator[dict]:
    """One row for each bucket in use; the first row also carries the documents' ids and sizes."""
    distinct, codes, counts = stretches(texts)
    distinct = distinct.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), counts)
    # Each (pre-token, document) pair once, ordered by bucket and pre-token.
    bucket = (pd.util.hash_array(distinct, categorize=False) % buckets).astype(np.int64) if len(distinct) else np.zeros(0, np.int64)
    order = np.argsort(bucket, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    pairs, times = np.unique(place[codes] * BLOCK_DOCS + owner, return_counts=True)
    at, owners = pairs // BLOCK_DOCS, (pairs % BLOCK_DOCS).astype("<u2")
    spread = np.bincount(at, minlength=len(order)).astype("<u2")
    used, first = np.unique(bucket[order], return_index=True)
    ends = [*first[1:], len(order)]
    pair_ends = np.concatenate([[0], np.cumsum(spread, dtype=np.int64)])
    listed = distinct[order]
    sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
    docs = pa.table({"doc_id": ids, "n_bytes": sizes})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema) as out:
        out.write_table(docs)
    yield {"bucket": 0, "size": len(texts), "pretokens": "", "spread": b"", "owners": b"", "times": b"",
           "docs": sink.getvalue().to_pybytes()}
    for b, lo, hi in zip(used.tolist(), first.tolist(), ends):
        p, q = pair_ends[lo], pair_ends[hi]
        yield {"bucket": b, "size": len(texts), "pretokens": " ".join(listed[lo:hi]), "spread": spread[lo:hi].tobytes(),
               "owners": owners[p:q].tobytes(), "times": times[p:q].astype("<u4").tobytes(), "docs": None}


def _weigh(batches: Iterator[pd.DataFrame], tokenizer_file: str) -> Iterator[pd.DataFrame]:
    tokenizer, known = load_tokenizer(tokenizer_file), {}
    for batch in batches:
        sums = []
        for row in batch.itertuples():
            words = row.pretokens.split(" ") if row.spread else []
            fresh = [w for w in words if w and w not in known]
            if len(known) + len(fresh) > KNOWN_PRETOKENS:
                known.clear()
                fresh = [w for w in words if w]
            known.update(zip(fresh, map(len, tokenizer.encode_batch_fast(fresh, add_special_tokens=False))))
            pieces = np.array([known[w] if w else 0 for w in words], np.int64)
            weights = np.repeat(pieces, np.frombuffer(row.spread, "<u2")) * np.frombuffer(row.times, "<u4")
            total = np.bincount(np.frombuffer(row.owners, "<u2"), weights, minlength=row.size)
            sums.append(total.astype("<i8").tobytes())
        yield pd.DataFrame({"block": batch.block, "sums": sums, "docs": batch.docs})


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(s, "<i8") for s in group.sums)
    docs = pa.ipc.open_stream(group.docs.dropna().iloc[0]).read_pandas()
    return docs.assign(n_tokens=total)
