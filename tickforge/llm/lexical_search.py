"""Ranked lexical search by the Best Position Algorithm.

Documents are dealt to segments, each small enough for one task. For every term
that a query holds, a segment has an impact list: its documents, by falling share
that the term adds to their score. A query reads all its lists from the top and
looks each document it meets up in the others, so positions further down become
known as well. A list's best position is the last one before which every position
is known. A document not met so far lies behind the best position of every list,
so it scores no more than the impacts there add up to. The search of a segment ends
when that sum is strictly below the k-th score found, which keeps ties whole.

Segments, not terms, are dealt to tasks, so a term that most documents hold makes
no task longer than others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.sources.workdir import fresh_dir

SEPARATORS = r"[\x00-/:-@\[-`{-\x7f]+"  # all of ASCII but digits and letters
TEXTS_AT_ONCE = 1024
SEGMENT_POSTINGS = 2_000_000
BLOCK_TERMS = 1_000_000  # terms of all queries that are searched in one pass over the documents
FIRST_READ = 64  # positions of each list read at first; every further read is twice as long
NO_ID = -(1 << 63)

SEGMENT = "doc_ids binary, sizes binary, terms binary, spread binary, owners binary, times binary"
FOUND = "item_id long, doc_id long, score long"


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts, one after the other, and the number of the text that each is from.

    Terms are runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased. Null texts have none.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    owners = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    terms = lists.flatten()
    real = pc.not_equal(terms, "")
    return terms.filter(real), owners[real.to_numpy(zero_copy_only=False)]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the `k` best documents for each query, ties by ascending doc_id.

    `docs` has doc_id and text, `queries` has item_id and text; other columns are ignored. Only
    documents with a score above 0 are found. Rows of `queries` that share an item_id are one query
    with the terms of all its different texts. Each row of `docs` is a document, repeated rows too; a
    null doc_id comes before all others. Null and empty texts, in either table, find nothing and are
    not found, and an empty table gives no rows.

    A document's score adds up, over the query's terms, a weight that falls with the number of
    documents that hold the term, times a share that rises with its occurrences in the document and
    falls with the document's length. Queries are searched in blocks of a bounded number of terms.
    """
    found = [_search_block(docs, block, k) for block in _blocks(queries)]
    result = found[0] if found else docs.sparkSession.createDataFrame([], FOUND)
    for more in found[1:]:
        result = result.union(more)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (result.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def _blocks(queries: DataFrame) -> Iterator[dict[int | None, Counter]]:
    """The queries' terms by item_id; no item is in two blocks."""
    block: dict[int | None, Counter] = {}
    size = 0
    rows = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().orderBy("item_id")
    for row in rows.toLocalIterator():
        if size > BLOCK_TERMS and row.item_id not in block:
            yield block
            block, size = {}, 0
        terms = terms_of(pa.array([row.text], pa.string()))[0].to_pylist()
        block.setdefault(row.item_id, Counter()).update(terms)
        size += len(terms)
    if block:
        yield block


def _search_block(docs: DataFrame, queries: dict[int | None, Counter], k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*queries.values()))
    path = fresh_dir(spark, "search")
    listed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.col("text").cast("string"))
    listed.mapInArrow(lambda batches: _segments(batches, vocabulary), SEGMENT).write.parquet(path)
    segments = spark.read.schema(SEGMENT).parquet(path)
    holders = np.zeros(len(vocabulary), np.int64)
    n_docs = n_terms = 0
    for row in segments.mapInArrow(lambda batches: _statistics(batches, len(vocabulary)),
                                   "docs long, terms long, holders binary").toLocalIterator():
        n_docs, n_terms = n_docs + row.docs, n_terms + row.terms
        holders += np.frombuffer(row.holders, np.int64)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()]
    code = {term: i for i, term in enumerate(vocabulary)}
    weighed = {item: {code[t]: times * weights[code[t]] for t, times in terms.items() if weights[code[t]] > 0}
               for item, terms in queries.items()}
    return segments.mapInArrow(lambda batches: _best_of_task(batches, weighed, n_docs, n_terms, k), FOUND)


def _segments(batches: Iterator[pa.RecordBatch], vocabulary: list[str]) -> Iterator[pa.RecordBatch]:
    """Segments of documents, with those of their terms that are in the vocabulary."""
    known = pa.array(vocabulary, pa.string())
    ids, sizes, pairs, times, n_docs, held = [], [], [], [], 0, 0
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            terms, owners = terms_of(part.column(1))
            codes = pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy()
            wanted = codes >= 0
            found = np.unique(codes[wanted].astype(np.int64) << 32 | owners[wanted] + n_docs, return_counts=True)
            ids.append(part.column(0).to_numpy())
            sizes.append(np.bincount(owners, minlength=part.num_rows))
            pairs.append(found[0])
            times.append(found[1])
            n_docs, held = n_docs + part.num_rows, held + len(found[0])
            if held >= SEGMENT_POSTINGS:
                yield _segment(ids, sizes, pairs, times)
                ids, sizes, pairs, times, n_docs, held = [], [], [], [], 0, 0
    if ids:
        yield _segment(ids, sizes, pairs, times)


def _segment(ids: list, sizes: list, pairs: list, times: list) -> pa.RecordBatch:
    """One row. `pairs` hold a term's code above a document's place; `spread` is the length of each term's list."""
    found = np.concatenate(pairs)
    order = np.argsort(found, kind="stable")
    terms, spread = np.unique(found >> 32, return_counts=True)
    values = [np.concatenate(ids), np.concatenate(sizes), terms, spread, found[order] & 0xFFFFFFFF,
              np.concatenate(times)[order]]
    names = [c.split()[0] for c in SEGMENT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v.astype(np.int64).tobytes()], pa.binary()) for v in values], names)


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield [np.frombuffer(batch.column(c)[row].as_buffer(), np.int64) for c in range(batch.num_columns)]


def _statistics(batches: Iterator[pa.RecordBatch], n_vocabulary: int) -> Iterator[pa.RecordBatch]:
    """Of each task's documents: how many hold any term, their terms, and how many hold each term."""
    docs = terms = 0
    holders = np.zeros(n_vocabulary, np.int64)
    for _, sizes, codes, spread, _, _ in _arrays(batches):
        docs, terms = docs + np.count_nonzero(sizes), terms + sizes.sum()
        holders[codes] += spread
    yield pa.RecordBatch.from_pydict({"docs": [int(docs)], "terms": [int(terms)], "holders": [holders.tobytes()]})


def _best_of_task(batches: Iterator[pa.RecordBatch], queries: dict[int | None, dict[int, int]], n_docs: int,
                  n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of all segments of a task, for each query."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    best = dict.fromkeys(queries, nothing)
    for ids, sizes, codes, spread, owners, times in _arrays(batches):
        # Python's integers hold any product.
        length = np.array([25 + 75 * n * n_docs // n_terms for n in sizes.tolist()] if n_terms else [], np.int64)
        impacts = 1_000_000_000 * times // (1000 * times + 8 * length[owners])
        ends = np.cumsum(spread)
        lists = {code: ImpactList(owners[end - size:end], impacts[end - size:end])
                 for code, size, end in zip(codes.tolist(), spread.tolist(), ends.tolist())}
        for item, weights in queries.items():
            scores, found = best[item]
            least = int(scores[-1]) if len(scores) == k else 1
            weighed = [(lists[code], weight) for code, weight in weights.items() if code in lists]
            docs, fresh = best_positions(weighed, len(ids), k, least)
            scores, found = np.concatenate([scores, fresh]), np.concatenate([found, ids[docs]])
            order = np.lexsort((found, -scores))[:k]
            best[item] = scores[order], found[order]
    for item, (scores, found) in best.items():
        if len(scores):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(scores), pa.int64()), pa.array(found), pa.array(scores)],
                ["item_id", "doc_id", "score"])


class ImpactList:
    """Documents by falling impact, with direct access to a document's position. `docs` come in ascending order."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray):
        self.docs = docs
        self.order = np.argsort(-impacts, kind="stable")
        self.impacts = impacts[self.order]
        self.positions = np.empty_like(self.order)
        self.positions[self.order] = np.arange(len(docs))

    def read(self, start: int, end: int) -> np.ndarray:
        return self.docs[self.order[start:end]]

    def look_up(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of `docs` the list holds, and their positions."""
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        held = self.docs[at] == docs
        return held, self.positions[at[held]]


def best_positions(lists: list[tuple[ImpactList, int]], n_docs: int, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents, numbered below `n_docs`, and their scores: all that can be among the `k` best and reach `least`.

    `lists` pairs each list with its weight, above 0. Every document that ties with the k-th is included.
    """
    met = np.zeros(n_docs, bool)
    scores = np.zeros(n_docs, np.int64)
    known = [np.zeros(len(a.docs) + 1, bool) for a, _ in lists]  # the last one stays unknown: it marks the end
    best = [0] * len(lists)  # positions before it are all known
    size = FIRST_READ
    while True:
        read = np.unique(np.concatenate([a.read(b, b + size) for (a, _), b in zip(lists, best)] or [np.zeros(0, int)]))
        fresh = read[~met[read]]
        met[fresh] = True
        limit = 0
        for i, (impact_list, weight) in enumerate(lists):
            held, positions = impact_list.look_up(fresh)
            scores[fresh[held]] += weight * impact_list.impacts[positions]
            known[i][positions] = True
            best[i] += int(np.argmin(known[i][best[i]:]))
            if best[i] < len(impact_list.docs):
                limit += weight * int(impact_list.impacts[best[i] - 1])
        reached = np.flatnonzero(scores >= least)
        if len(reached) >= k:
            kth = np.partition(scores[reached], len(reached) - k)[len(reached) - k]
            reached = reached[scores[reached] >= kth]
            least = max(least, int(kth))
        if limit < least:
            return reached, scores[reached]
        size *= 2
