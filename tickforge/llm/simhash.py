"""Near-duplicate documents by SimHash, with a table of distances to reference fingerprints.

Two 64-bit fingerprints that differ in at most three bits have equal distances, up to
three, to any third one. Candidates are compared by this first:

1. The bits are cut into five parts. Fingerprints within three bits agree in two
   parts at least, so each distinct fingerprint is listed under its ten pairs of parts.
2. The fingerprints of a pair of parts come sorted by distance to the first reference.
   Each is compared only with those up to three further on, so a group is read as a
   stream and never held as all its pairs.
3. Pairs whose distances to any reference differ by more than three are discarded;
   the bits of the others are counted.

Groups give each fingerprint's smallest linked one instead of all links, and equal
fingerprints count as one throughout, so copies in thousands add no work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import components

HASH_SEED = 42
PARTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit, number of bits
REFERENCES = np.random.default_rng(7).integers(0, 2**64, 16, np.uint64, endpoint=False)
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """SimHash over shingles of `words` words: a bit is 1 if it is set in over half of the shingles' hashes."""
    listed = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: A-Z and ASCII white space only
    if not listed:
        return 0
    shingles = map(b" ".join, zip(*(listed[k:] for k in range(words)))) if len(listed) >= words else [b" ".join(listed)]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        bits = np.unpackbits(hashes[at:at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, bits long) for each row; texts without words, null ones included, have the fingerprint zero."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, words) for t in batch.text], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch.doc_id, "bits": bits})

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .mapInPandas(run, "doc_id long, bits long"))


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): for distinct `bits`, links that connect all fingerprints within `max_bits` (3 at most) of each other."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two of five parts agree only up to three differing bits")
    part = lambda k: F.shiftrightunsigned("bits", PARTS[k][0]).bitwiseAND((1 << PARTS[k][1]) - 1)
    keys = [F.shiftleft(F.shiftleft(part(i), 13).bitwiseOR(part(j)), 4).bitwiseOR(F.lit(n))
            for n, (i, j) in enumerate(combinations(range(len(PARTS)), 2))]
    first = int(REFERENCES[:1].view(np.int64)[0])
    listed = distinct.select("bits", F.bit_count(F.col("bits").bitwiseXOR(F.lit(first))).alias("away"), F.explode(F.array(*keys)).alias("key"))
    return (listed.repartition("key").sortWithinPartitions("key", "away")
            .mapInPandas(lambda batches: _links(batches, max_bits), "a long, b long"))


def _links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch])
        key, away, bits = (rows[c].to_numpy() for c in ("key", "away", "bits"))
        least = _group_minima(key, away, bits.view(np.uint64), max_bits)
        moved = least != np.arange(len(rows))
        yield pd.DataFrame({"a": bits[moved], "b": bits[least[moved]]})
        # Later rows of the last group can only link to those within reach of its end.
        rest = rows[(key == key[-1]) & (away >= away[-1] - max_bits)]


def _group_minima(key: np.ndarray, away: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row the first row that links lead to; rows are sorted by key and distance to the first reference."""
    n = len(key)
    group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
    order = group * 128 + away
    reach = np.searchsorted(order, order + max_bits, "right")
    table = np.bitwise_count(bits[:, None] ^ REFERENCES).astype(np.int8)
    label, step, found = np.arange(n), 1, False
    at = np.flatnonzero(reach > np.arange(n) + step)
    while len(at):
        near = at[np.abs(table[at] - table[at + step]).max(axis=1) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        if len(near):
            label, found = _joined(label, near, near + step), True
        step += 1
        at = at[reach[at] > at + step]
        if found and step & (step - 1) == 0:
            # A group that is one component already needs no more links.
            low, high = np.full(group[-1] + 1, n), np.zeros(group[-1] + 1, np.int64)
            np.minimum.at(low, group, label)
            np.maximum.at(high, group, label)
            at, found = at[(low != high)[group[at]]], False
    return label


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking rows a to rows b: the smallest row of each component."""
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == label[b]).all():
            return label
        label = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `docs`.

    `fingerprint` has 16 hex digits; `component_id` is the smallest doc_id that links of at most `max_bits`
    differing bits lead to, its own included. Texts without words all have the fingerprint zero and link.
    Repeated rows are each returned; null doc_ids are never the smallest, and an empty table gives none.
    """
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    linked = components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "bits")
    groups = distinct.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    found = groups.join(smallest, "component").select("bits", "component_id")
    return prints.join(found, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """`docs` with one row for each group of near-duplicates: the one of the smallest doc_id.

    Repeated rows leave one. Rows without a doc_id stay only where their whole group has none, one for each text.
    """
    groups = near_duplicates(docs, words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_key"))
    first = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["id", "text_key"])
    return first.select("row.*")
