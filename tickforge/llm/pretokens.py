"""Splitting text where a word-level tokenizer never joins.

A tokenizer that drops white space treats every stretch between white space on
its own, so a stretch can be encoded once and its result reused wherever it
occurs again. White space is Unicode's, without the four information separators
that Python's `str.split` would also split at.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from string import punctuation
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXTS_AT_ONCE = 2048
SLOT_BYTES = 100  # of an entry in a dictionary, beside its key and value
KNOWN_BYTES = 40 << 20  # of encoded words in each Python worker
SPACE = re.compile(r"[^\S\x1c-\x1f]+")
LATIN_END = chr(0x250)  # letters before it are Latin, and normal forms leave them as they are
SEPARATORS = "[\x1c-\x1f]"


def stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct stretches of all texts, the position of each one in order, and how many each text has.

    Null texts have none. An empty stretch may stand at a text's ends.
    """
    if pc.any(pc.match_substring_regex(texts, SEPARATORS)).as_py():
        lists = pa.array([SPACE.split(t or "") for t in texts.to_pylist()], pa.list_(texts.type))
    else:
        lists = pc.utf8_split_whitespace(texts)
    found = lists.flatten().dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of `values` with these starts and sizes, one after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


def load_tokenizer(path: str):
    """The tokenizer of a JSON file, as it is: no truncation or padding, one thread in each task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def latin_spelling(tokenizer) -> dict[int, str]:
    """How the tokenizer's byte alphabet writes Latin letters, for `str.translate`."""
    letters = [chr(c) for c in range(ord(LATIN_END)) if chr(c).isalpha()]
    return str.maketrans({c: tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})


def is_plain(stretch: str) -> bool:
    """Whether a stretch is lower-case Latin letters only, and so one pre-token that is normalised already."""
    return stretch.isalpha() and stretch.islower() and max(stretch) < LATIN_END


def slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows in slices with up to `size` bytes of text, which is the second column; a longer text has its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


class Remembered(dict):
    """Results by key, computed on first use, in about `limit` bytes at most. When they are full, all are dropped.

    Spark keeps Python workers for later stages, so what one stage remembers takes memory from the next.
    """

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit, self.held = compute, limit, 0

    def __missing__(self, key):
        found = self.compute(key)
        self.held += getsizeof(key) + getsizeof(found) + SLOT_BYTES
        if self.held > self.limit:
            self.clear()
            self.held = 0
        self[key] = found
        return found


class Encodings(Remembered):
    """Token ids of words, as bytes, for tokenizers that lower case and keep letters apart from marks.

    `special` tokens are recognised in their own spelling only.
    """

    def __init__(self, compute, special: list[str]):
        super().__init__(compute, KNOWN_BYTES)
        self.special = special

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, one after the other, and where each text's ids end."""
        lowered = pc.ascii_lower(texts)
        if any(pc.any(pc.match_substring(lowered, s.lower())).as_py() for s in self.special):
            distinct, codes, counts = stretches(texts)
            words, marks = distinct, pa.repeat("", len(distinct))
        else:
            # Marks at the end of a stretch are looked up apart, so that a word is encoded once whatever follows it.
            distinct, codes, counts = stretches(lowered)
            words = pc.ascii_rtrim(distinct, punctuation)
            cut = pc.match_substring_regex(words, r"[0-9a-z\x{e0}-\x{f6}]$")
            words = pc.if_else(cut, words, distinct)
            marks = pc.if_else(cut, pc.replace_substring_regex(distinct, r"(?s)^.*[^[:punct:]]", ""), "")
        parts = pa.chunked_array([words, marks]).combine_chunks().dictionary_encode()
        ids = [self[s] if s else b"" for s in parts.dictionary.to_pylist()]
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        starts = np.cumsum(sizes) - sizes
        parts = parts.indices.to_numpy().reshape(2, -1).T[codes]
        ends = np.concatenate([[0], np.cumsum(sizes[parts].sum(axis=1))])[np.cumsum(counts, dtype=np.int64)]
        return gathered(np.frombuffer(b"".join(ids), "<u4"), starts[parts].ravel(), sizes[parts].ravel()), ends


@cache
def library_encodings(tokenizer_file: str) -> Encodings:
    """Encodings by the tokenizers library, kept in each Python worker for its next tasks."""
    tokenizer = load_tokenizer(tokenizer_file)
    model, spelling = tokenizer.model, latin_spelling(tokenizer)

    def encode(stretch: str) -> bytes:
        if is_plain(stretch):
            ids = [t.id for t in model.tokenize(stretch.translate(spelling))]
        else:
            ids = tokenizer.encode(stretch, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    return Encodings(encode, [t.content for t in tokenizer.get_added_tokens_decoder().values()])
