"""Frequent phrases by sorted stretches of words (suffix sorting), and how strongly their words belong together.

Every phrase that starts at a word is a beginning of the stretch of `max_words` words
there, so one stretch for each word of a text is enough to count phrases of all lengths:

1. Count single words and number the frequent ones. A phrase with a rare word is rare,
   so stretches end at rare words as they do at marks and line ends.
2. Write the stretch at each word as numbers, the commonest words in one byte. Stretches
   that begin with the same two words meet in one group, of which there are as many as
   the texts need.
3. Sort each group. Equal beginnings now follow each other and are counted in one pass.

What is shuffled grows with the texts, whatever share of their phrases is frequent.
Equal stretches of a part of the texts are sent once, with their count. Pairs of the
commonest words are spread by their third word too, and their counts added up, so no
pair makes one group much larger than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.pretokens import slices
from tickforge.sources.workdir import fresh_dir

BLOCK_BYTES = 4 << 20
WORDS_AT_ONCE = 1 << 18
GROUP_WORDS = 1 << 18
COMMONEST = 100  # words whose pairs are spread over tasks
PIECE_END = "\n"
MARKS = r"[.,;:!?\n-\r]"
BLANKS = r"[ \t]+"

BROADCAST_BYTES = 64 << 20
ROW_BYTES = 64  # of a row in memory, beside its phrase

OCCURRENCES = "block long, lang string, phrase string, at array<int>"
STRETCHES = "group long, times long, stretches binary"


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of each language.

    `docs` has text and lang; other columns are ignored. A null lang counts as `und`, null and empty
    texts have no words, and repeated rows count each. An empty table gives no rows.

    Only A-Z are lower-cased. Phrases have 2 to `max_words` words of one piece and occur `a` times, at
    least `min_count`. A language has `n` words. Cut in two, a phrase's parts occur `l` and `r` times, and
    its score is 1000 a n / (l r), rounded down: how much more often the parts meet than by chance. The
    cut with the lowest score counts, the first of them if several do. Phrases that never occur outside
    one longer phrase of the table are left out. Ties go to the more frequent phrase, then by its bytes.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "collocations")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{path}/{name}")

    listed = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string"))
    found = listed.mapInArrow(_words, OCCURRENCES)
    counted = found.groupBy("lang", "phrase").agg(F.sum(F.size("at").cast("long")).alias("a"))
    # The rare words of a language share one row without a phrase.
    counted = stored(counted.groupBy("lang", F.when(F.col("a") >= min_count, F.col("phrase")).alias("phrase")).agg(F.sum("a").alias("a")), "words")
    totals = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    words = stored(_numbered(counted.where("phrase is not null")), "numbered")
    phrases = stored(_frequent(found, words, max_words, min_count), "phrases")
    every = words.select("lang", "phrase", "a").union(phrases)
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(_free_standing(every), every, totals).withColumn("rank", F.row_number().over(best_first).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _numbered(words: DataFrame) -> DataFrame:
    """The words of all languages with a number each, from 1 for the commonest."""
    ordered = words.select("lang", "phrase", "a").orderBy(F.desc("a"), "lang", "phrase")
    return words.sparkSession.createDataFrame(ordered.rdd.zipWithIndex().map(_with_number), "lang string, phrase string, a long, word int")


def _with_number(row: tuple) -> tuple:
    return *row[0], row[1] + 1


def _frequent(found: DataFrame, words: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """(lang, phrase, a): phrases of 2 to `max_words` of the numbered words that occur at least `min_count` times."""
    size = words.agg(F.sum("a").alias("words"), F.sum(F.octet_length("phrase") + ROW_BYTES).alias("bytes")).first()
    small = (size.bytes or 0) <= BROADCAST_BYTES
    words = F.broadcast(words) if small else words
    placed = found.join(words.select("lang", "phrase", "word"), ["lang", "phrase"]).select("block", "word", "at")
    if not small:  # a broadcast join leaves the rows of a block together, others do not
        placed = placed.repartition("block").sortWithinPartitions("block")
    groups = (size.words or 0) // GROUP_WORDS + 1
    stretches = placed.mapInArrow(partial(_stretches, max_words=max_words, groups=groups), STRETCHES)
    counts = stretches.groupBy("group").applyInArrow(_beginnings(max_words, min_count), "words array<int>, a long")
    often = counts.groupBy("words").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)
    spelled = often.select("words", "a", F.posexplode("words").alias("place", "word")).join(words.select("word", "lang", "phrase"), "word")
    in_order = F.sort_array(F.collect_list(F.struct("place", "phrase")))
    return (spelled.groupBy("words", "a").agg(F.first("lang").alias("lang"), F.array_join(in_order["phrase"], " ").alias("phrase"))
            .select("lang", "phrase", "a"))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word of a block in each language, with its positions."""
    block = TaskContext.get().partitionId() << 33
    for part in slices(batches, BLOCK_BYTES):
        marked = pc.replace_substring_regex(pc.ascii_lower(part.column(1)), MARKS, f" {PIECE_END} ")
        lists = pc.split_pattern_regex(marked, BLANKS)
        owners = np.repeat(np.arange(part.num_rows), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
        words = lists.flatten().dictionary_encode()
        distinct, codes = words.dictionary, words.indices.to_numpy()
        langs = part.column(0).dictionary_encode()
        keys = langs.indices.to_numpy()[owners].astype(np.int64) * len(distinct) + codes
        real = ~pc.is_in(distinct, pa.array(["", PIECE_END])).to_numpy(zero_copy_only=False)[codes]
        found, at = _grouped(keys[real], (np.arange(len(codes)) + owners)[real])
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(block, pa.int64()), len(found)), langs.dictionary.take(pa.array(found // len(distinct))),
             distinct.take(pa.array(found % len(distinct))), at], ["block", "lang", "phrase", "at"])
        block += 1


def _grouped(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """Each distinct key once, with its positions in the order given."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))  # keys are never negative
    return keys[starts], pa.ListArray.from_arrays(np.append(starts, len(keys)).astype(np.int32), at[order].astype(np.int32))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, which follow each other."""
    held = []
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))  # blocks are never negative
        for start, end in zip(starts, np.append(starts[1:], len(blocks)), strict=True):
            if held and held[0].column(0)[0].as_py() != blocks[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _stretches(batches: Iterator[pa.RecordBatch], max_words: int, groups: int) -> Iterator[pa.RecordBatch]:
    """The numbers of up to `max_words` words from each word on, if another follows it; zeros fill the rest.

    A row holds the stretches of one group that occur equally often in a part of a block."""
    for block in _blocks(batches):
        lists = block["at"].combine_chunks()
        at = lists.flatten().to_numpy()
        line = np.zeros(at.max() + max_words, np.int64)
        line[at] = np.repeat(block["word"].to_numpy(), pc.list_value_length(lists).to_numpy())
        windows = np.lib.stride_tricks.sliding_window_view(line, max_words)
        for start in range(0, len(windows), WORDS_AT_ONCE):
            rows = windows[start:start + WORDS_AT_ONCE]
            rows = rows[(rows[:, :2] > 0).all(axis=1)]
            if not len(rows):
                continue
            rows *= np.logical_and.accumulate(rows > 0, axis=1)
            rows, times = _distinct(rows)
            spread = (rows[:, :2] <= COMMONEST).all(axis=1)
            third = rows[:, 2] * spread if max_words > 2 else 0
            keys = (_mixed(rows[:, 0], rows[:, 1], third) % groups) * (WORDS_AT_ONCE + 1) + times
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            data, sizes = _packed(rows[order])
            firsts = np.flatnonzero(np.diff(keys, prepend=-1))
            ends = np.append(0, np.cumsum(sizes))[np.append(firsts, len(keys))].astype(np.int32)
            held = pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            group, times = np.divmod(keys[firsts], WORDS_AT_ONCE + 1)
            yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(times), held], ["group", "times", "stretches"])


def _mixed(*columns: np.ndarray) -> np.ndarray:
    """A number from 0 to 2^31 - 1 for each row, the same for equal rows."""
    mixed = 0
    for column in columns:
        mixed = (mixed * 1_000_003 + column) % 2_147_483_647
    return mixed * 48_271 % 2_147_483_647


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted by their first words, equal rows once with their number. A few may stay apart."""
    rows = rows[np.argsort(rows[:, 0] << 40 ^ rows[:, 1] << 16 ^ _mixed(*rows.T[2:]) % 65_536)]
    firsts = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
    return rows[firsts], np.diff(firsts, append=len(rows))


def _packed(rows: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The numbers in as many bytes of seven bits as each needs, the last one marked, and the bytes of each row."""
    shifts = np.arange(int(rows.max()).bit_length() // 7 * 7, -1, -7, np.int32)
    left = rows.astype(np.int32)[:, :, None] >> shifts
    used = left > 0
    used[:, :, -1] = True
    digits = (left & 127).astype(np.uint8)
    digits[:, :, -1] |= 128
    return digits[used].tobytes(), used.sum(axis=(1, 2))


def _unpacked(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that `_packed` wrote, and where each one ends."""
    ends = np.flatnonzero(data > 127)
    sizes, numbers = np.diff(ends, prepend=-1), data[ends].astype(np.int64) & 127
    for k in range(1, sizes.max()):
        longer = np.flatnonzero(sizes > k)
        numbers[longer] |= data[ends[longer] - k].astype(np.int64) << 7 * k
    return numbers, ends


def _beginnings(max_words: int, min_count: int):
    """How often a group's stretches begin with each phrase, if at least `min_count` times; pairs of the commonest words always."""
    def counted(group: pa.Table) -> pa.Table:
        held = group["stretches"].to_pylist()
        numbers, ends = _unpacked(np.frombuffer(b"".join(held), np.uint8))
        owners = np.searchsorted(np.cumsum([len(x) for x in held]), ends[::max_words], "right")
        rows, times = numbers.reshape(-1, max_words), group["times"].to_numpy()[owners]
        order = np.lexsort(rows.T[::-1])
        rows, times = rows[order], times[order]
        new = np.logical_or.accumulate(np.append(np.ones((1, max_words), bool), rows[1:] != rows[:-1], axis=0), axis=1)
        phrases, counts = [], []
        for size in range(2, max_words + 1):
            firsts = np.flatnonzero(new[:, size - 1])
            found, a = rows[firsts, :size], np.add.reduceat(times, firsts)
            kept = (a >= min_count) | ((size == 2) & (found <= COMMONEST).all(axis=1))
            kept &= found[:, -1] > 0
            phrases.append(pa.FixedSizeListArray.from_arrays(pa.array(found[kept].ravel().astype(np.int32)), size).cast(pa.list_(pa.int32())))
            counts.append(a[kept])
        return pa.table({"words": pa.concat_arrays(phrases), "a": np.concatenate(counts)})

    return counted


def _free_standing(phrases: DataFrame) -> DataFrame:
    """Phrases of several words that occur more often than any longer one around them.

    A phrase that is always part of a longer one is always part of one with a single word more."""
    words = F.split("phrase", " ")
    size = F.size(words)
    inner = F.explode(F.array(_joined(words, 1, size - 1), _joined(words, 2, size - 1)))
    around = phrases.where(size > 2).select("lang", inner.alias("phrase"), "a").distinct()
    return phrases.where(size > 1).select("lang", "phrase", "a").join(around, ["lang", "phrase", "a"], "left_anti")


def _joined(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _scored(chosen: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    words = F.split("phrase", " ")
    cuts = (chosen.select("*", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", _joined(F.col("words"), 1, F.col("cut")).alias("left"),
                    _joined(F.col("words"), F.col("cut") + 1, F.size("words")).alias("right")))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    counted = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"({exact('1000 * a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("least")
    return counted.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "least.*")
